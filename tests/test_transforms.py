"""Row-wise transforms, text sources and the per-key ordinal."""

from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_ordinal
from tidemark.operators.transforms import co_map, filter_keyword, filter_rows, key_by, project, tokenize, union_all
from tidemark.sources.text import read_lines, read_lines_stream
from tidemark.streaming.io import await_done


def test_project_filter_key_by(spark):
    df = spark.createDataFrame([(1, "a", 25), (2, "b", 41), (3, "a", None)], "seq long, name string, age int")
    assert [r[0] for r in project(df, (F.col("age") + 10).alias("x")).orderBy("seq").collect()] == [35, 51, None]
    assert [r["seq"] for r in filter_rows(df, F.col("age") > 25).collect()] == [2]
    keyed = key_by(df, "name", partitions=3)
    assert keyed.rdd.getNumPartitions() == 3 and keyed.count() == 3


def test_keyword_and_tokens(spark):
    # Made-up text lines for the test.
    df = spark.createDataFrame([(1, "ALERT now"), (2, "alert"), (3, None), (4, "Zöla_x ŞİR 12ab")],
                               "line_id long, value string")
    assert [r["line_id"] for r in filter_keyword(df, "value", "ALERT").collect()] == [1]
    toks = [(r["line_id"], r["pos"], r["token"]) for r in tokenize(df, "value").orderBy("line_id", "pos").collect()]
    # Lower-casing comes first: the dotted capital I becomes "i" plus a
    # combining dot, which then splits like any other non-ASCII character.
    assert [t for t in toks if t[0] == 4] == [(4, 1, "z"), (4, 2, "la_x"), (4, 3, "i"), (4, 4, "r"), (4, 5, "12ab")]
    assert all(t[0] != 3 for t in toks)


def test_union_and_co_map(spark):
    a = spark.createDataFrame([(1, "s")], "id long, k string")
    b = spark.createDataFrame([(1, "s")], "id long, k string")
    assert union_all(a, b, a).count() == 3
    out = co_map(a, b, [F.col("id"), F.lit("warning").alias("status")], [F.col("id")])
    assert sorted((r["id"], r["status"] or "") for r in out.collect()) == [(1, ""), (1, "warning")]


def test_read_lines_keeps_every_line(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("a,1\n\n  \nb,2\na,1\n")
    assert [r["value"] for r in read_lines(spark, str(path)).collect()] == ["a,1", "", "  ", "b,2", "a,1"]
    stream = read_lines_stream(spark, str(tmp_path), files_per_batch=1)
    q = stream.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    await_done(q, 120)
    assert spark.table("lines_probe").count() == 5


def test_keyed_ordinal(spark):
    df = spark.createDataFrame([(5, "a"), (9, "b"), (12, "a"), (20, "a")], "seq long, k string")
    for rpb in (10**9, 1):
        got = sorted(tuple(r) for r in keyed_ordinal(df, ["k"], "seq", rows_per_block=rpb).collect())
        assert got == [(5, "a", 1), (9, "b", 1), (12, "a", 2), (20, "a", 3)]


def test_split_keeps_a_newline_after_the_last_separator(spark):
    from tidemark.operators.transforms import split_fragments

    df = spark.createDataFrame([("a_\n",), ("a__",)], "id string").select(split_fragments("id", "_").alias("p"))
    assert [r["p"] for r in df.collect()] == [["a", "\n"], ["a"]]


def test_user_functions_see_values_as_they_are(spark):
    from tidemark.operators.udfs import flat_map_udf, map_udf

    df = spark.createDataFrame([(9007199254740993, float("nan")), (None, None)], "n long, x double")
    assert {r["value"] for r in map_udf(df, lambda n, x: f"{n} {x}", "string", ["n", "x"]).collect()} == {
        "9007199254740993 nan", "None None"
    }
    out = flat_map_udf(df, lambda r: [(str(r["n"]), r["n"])], "s string, n long")
    assert {tuple(r) for r in out.collect()} == {("9007199254740993", 9007199254740993), ("None", None)}
