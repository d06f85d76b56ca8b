"""Rows as the files of a stream."""

import glob
import os
import time


def write_files(spark, rows, schema, root, per_file):
    """One Parquet file per chunk of ``per_file`` rows, oldest first; later calls add newer files."""
    os.makedirs(root, exist_ok=True)
    before = len(os.listdir(root))
    base = time.time() - 10_000
    for i in range(0, len(rows), per_file):
        at = before + i // per_file
        d = f"{root}_stage/chunk{at:06d}"
        spark.createDataFrame(rows[i:i + per_file], schema).coalesce(1).write.parquet(d)
        for f in glob.glob(f"{d}/part-*"):
            target = f"{root}/part-{at:06d}.parquet"
            os.rename(f, target)
            os.utime(target, (base + at, base + at))
    return root
