"""JDBC range scans and upserts on an embedded in-memory Derby database (no
server), CSV day folders, payload decoding and sensor-line parsing."""

import base64
import datetime as dt
import uuid

import pytest
from tidemark.sources.lines import parse_readings
from tidemark.sources.payloads import decode_payloads
from tidemark.sources.tables import SCHEMAS

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
EQUIP = SCHEMAS["equipment_rows"]


def _url():
    return f"jdbc:derby:memory:t_{uuid.uuid4().hex[:8]};create=true"


def _equipment(spark):
    # Made-up equipment rows for the test.
    t = dt.datetime(2026, 2, 1, 12, 0, 0, 123000)
    rows = [
        (1, 10, "pump A", "hall 1 ", "note", t),
        (2, 11, "fan", None, "x" * 3000, t),
        (3, 10, None, "hall 2", None, t),
        (4, 12, "relais Größe", "hall 3", "n", t),
        (5, 11, "fan 2", "hall 9", "y", t),
        (6, None, "no key", None, None, t),
    ]
    return spark.createDataFrame(rows, EQUIP)


def _gate_rows():
    # Made-up gate passages; the plates are invented.
    t = dt.datetime(2026, 2, 3, 8, 15, 1, 250000)
    return [
        ("2026-02-03", "AB-1234C ", "GP-01", "cam1", "in", t, None, "p.jpg", "unknown", None, "2026-02-03"),
        ("2026-02-03", "AB-1234C ", "GP-01", "cam1", "in", t, None, "p.jpg", "unknown", None, "2026-02-03"),
        ("2026-02-02", "ab-1234c", "GP-02", "cam2", "OUT", t, "c.jpg", "", "red", "red", "2026-02-03"),
        ("2026-02-04", "ZZ, \"9\"", "GP-03", "cam3", None, t, "c.jpg", None, "", None, "2026-02-04"),
    ]


# Made-up payloads for the test: valid, padded, illegal characters, broken
# padding, bytes that are not UTF-8, empty and null bodies.
PAYLOADS = [
    base64.b64encode("sensor_1,1,2.5".encode()).decode(),
    base64.b64encode("{\"t\": \"°C\"}".encode()).decode(),
    base64.b64encode(b"\xff\xfeok\xe2\x82").decode(),
    "",
    None,
    "QUJD!",
    "QUJ",
    "QU=J",
    "QQ==QQ==",
    "QUJD\n",
]


def test_payload_decode_against_python(spark):
    df = spark.createDataFrame([(i, "d", p) for i, p in enumerate(PAYLOADS)], "payload_id long, device_id string, body string")
    got = {r["payload_id"]: (r["text"], r["reason"]) for r in decode_payloads(df).collect()}
    for i, p in enumerate(PAYLOADS):
        try:
            ok = p is not None and len(p) % 4 == 0 and base64.b64decode(p, validate=True) is not None \
                and "=" not in p.rstrip("=")
        except Exception:
            ok = False
        if ok:
            assert got[i] == (base64.b64decode(p).decode("utf-8", "replace"), None), p
        else:
            assert got[i][0] is None and got[i][1] is not None, p


# Made-up raw sensor lines, clean and malformed.
LINES = [
    "sensor_1,1000,20.5", " sensor_1 ,\t1000\t, -3 ", "s,1,2.0,extra", "s,1", "", "   ", None,
    "s,１０,1.0", "s,10,warm", "s,10,NaN", "s,10,nan", ",10,1.0", "s,99999999999999999999,1.0",
    "s,-5,+7.25", "s,5.0,1", "Ünï_id__,7,1.5", "s,7,1.", "s,7,1.0\n", "s,7\n,1.0",
]


def test_parse_lines(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id long, value string")
    rows = {r["line_id"]: r for r in parse_readings(df).collect()}
    ok = {i for i, r in rows.items() if r["reason"] is None}
    assert ok == {0, 1, 2, 9, 13, 15}
    assert (rows[1]["sensor_id"], rows[1]["ts_ms"], rows[1]["temperature"]) == ("sensor_1", 1000, -3.0)
    assert rows[9]["temperature"] != rows[9]["temperature"]
    assert rows[15]["sensor_id"] == "Ünï_id__"
    assert len(rows) == len(LINES)


@pytest.mark.parametrize("sep,value,want", [("_", "a__b__", ["a", "", "b"]), ("-", "-x", ["", "x"])])
def test_split_fragments(spark, sep, value, want):
    from tidemark.operators.transforms import split_fragments

    got = spark.createDataFrame([(value,)], "v string").select(split_fragments("v", sep).alias("f")).first()["f"]
    assert got == want
