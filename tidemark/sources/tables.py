"""Declared schemas of the event tables and a reader that never infers.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reading with the declared schema keeps types fixed however the files
were written, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "readings": (
        "seq BIGINT, sensor_id STRING, ts_ms BIGINT, temperature DOUBLE, "
        "channel STRING, received_at TIMESTAMP"
    ),
    "sensor_lines": "line_id BIGINT, channel STRING, received_at TIMESTAMP, value STRING",
    "message_lines": "line_id BIGINT, channel STRING, received_at TIMESTAMP, value STRING",
    "payloads": "payload_id BIGINT, device_id STRING, received_at TIMESTAMP, body STRING",
    "transactions": "txn_id BIGINT, account_id BIGINT, ts_ms BIGINT, amount DOUBLE",
    "user_actions": "action_id BIGINT, user_id STRING, action STRING, ts_ms BIGINT",
    "action_rules": "rule_id BIGINT, action1 STRING, action2 STRING, valid_from BIGINT",
    "equipment_rows": (
        "row_id BIGINT, id BIGINT, description1 STRING, description2 STRING, "
        "description3 STRING, updated_at TIMESTAMP"
    ),
    "gate_passages": (
        "day STRING, number_plate STRING, gate_post_code STRING, dev_name STRING, "
        "direct STRING, in_out_time TIMESTAMP_NTZ, car_img STRING, plate_img STRING, "
        "car_color STRING, parking_car_color STRING, dt STRING"
    ),
}

# The ten record columns of a gate passage, without the arrival folder ``dt``.
GATE_RECORD_COLUMNS = [
    "day", "number_plate", "gate_post_code", "dev_name", "direct",
    "in_out_time", "car_img", "plate_img", "car_color", "parking_car_color",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
