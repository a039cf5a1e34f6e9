"""File ledger: a plain-Python reading of the rules, applied to every
landed file, must agree with the Spark classification."""

import json
import os
import re

import pytest
from wearlytics.operators.envelopes import read_envelopes
from wearlytics.operators.ledger import file_ledger
from wearlytics.sources.tables import load

TOKENS = {"RrInterval": 2, "MotionAccelerometer": 5, "MotionGyroscope": 4}
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?")
NUM_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def valid_time(tok):
    import datetime as dt

    if not TIME_RE.fullmatch(tok):
        return False
    try:
        dt.datetime.strptime(tok[:19], "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def python_ledger(body):
    """(status, reason, n_rows) by the rules, with Python's strict JSON."""
    try:
        doc = json.loads(body)
    except ValueError:
        return ("quarantined", "unreadable", 0)
    if not isinstance(doc, dict):
        return ("quarantined", "unreadable", 0)
    data = doc.get("data")
    if not all(isinstance(doc.get(k), str) for k in ("type", "user", "device_address")) or not (
            isinstance(data, list) and all(isinstance(s, str) for s in data)):
        return ("quarantined", "missing_field", 0)
    t = doc["type"]
    if t not in TOKENS:
        return ("quarantined", "unknown_type", 0)
    n_full = TOKENS[t]
    ok = True
    for s in data:
        toks = s.split(" ")
        if len(toks) > n_full or (t == "RrInterval" and len(toks) != 2) or not valid_time(toks[0]):
            ok = False
            break
        for i, tok in enumerate(toks[1:], start=1):
            if t == "MotionAccelerometer" and i == 4:
                continue
            if not NUM_RE.fullmatch(tok):
                ok = False
        if not ok:
            break
    if ok and data and not any(len(s.split(" ")) == n_full for s in data):
        ok = False
    return ("written", None, len(data)) if ok else ("quarantined", "bad_sample", 0)


# Made-up bodies for the test: each breaks one rule.
EDGE_BODIES = [
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-03-02T00:00:00.000 800"]}',
    '  {"type":"RrInterval","user":"u1","device_address":"d","data":[]}\n',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-03-02T00:00:00 800"]} junk',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-03-02T00:00:00 800"]}}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":[]},0] junk',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":[]},0',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":[]}, "a": 0} junk',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":[]}]',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":[]},{"type":"RrInterval","user":"u1","device_address":"d","data":[]}',
    "{'type':'RrInterval','user':'u1','device_address':'d','data':[]}",
    '[{"type":"RrInterval","user":"u1","device_address":"d","data":[]}]',
    '',
    '{"type":"RrInterval","user":5,"device_address":"d","data":[]}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["a", null]}',
    '{"type":"MotionMagnetometer","user":"u1","device_address":"d","data":[]}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-02-30T00:00:00 800"]}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["10:00:00 800"]}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-03-02T00:00:00 8e2"]}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-03-02T00:00:00 80x"]}',
    '{"type":"RrInterval","user":"u1","device_address":"d","data":["2026-03-02T00:00:00 800 1"]}',
    '{"type":"MotionGyroscope","user":"u1","device_address":"d","data":["2026-03-02T00:00:00.1234567891 1 2"]}',
    '{"type":"MotionGyroscope","user":"u1","device_address":"d","data":["2026-03-02T00:00:00.123456789 1 2", "2026-03-02T00:00:01 1 2 3"]}',
    '{"type":"MotionAccelerometer","user":"u1","device_address":"d","data":["2026-03-02T00:00:00.5 1 2 3 "]}',
    '{"type":"MotionAccelerometer","user":"u1","device_address":"d","data":["2026-03-02T00:00:00.5  2 3 4G"]}',
]


def test_edge_bodies(spark):
    rows = [(f"f{i}", None, b) for i, b in enumerate(EDGE_BODIES)]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")
    got = {r.file_name: (r.status, r.reason, r.n_rows) for r in file_ledger(df).collect()}
    for i, b in enumerate(EDGE_BODIES):
        assert got[f"f{i}"] == python_ledger(b), b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_landed_file(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    up = load(spark, path, "upload_files")
    got = {r.file_name: (r.status, r.reason, r.n_rows) for r in file_ledger(up).collect()}
    want = {r.file_name: python_ledger(r.body) for r in up.collect()}
    assert got == want
    assert {s for s, _, _ in got.values()} == {"written", "quarantined"}


def _body(kind, sample):
    return json.dumps({"type": kind, "user": "u1", "device_address": "d", "data": [sample]})


# Made-up uploads that are wrong in one place only.
FAULTY = {
    "text behind the object": (_body("RrInterval", "2026-03-02T10:00:00.000 800") + ',"x":1', "unreadable"),
    "second value": (_body("RrInterval", "2026-03-02T10:00:00.000 800") + ",5", "unreadable"),
    "closing bracket": (_body("RrInterval", "2026-03-02T10:00:00.000 800") + "]", "unreadable"),
    "empty file": ("", "unreadable"),
    "line break behind a number": (_body("RrInterval", "2026-03-02T10:00:00.000 800\n"), "bad_sample"),
    "line break behind a time": (_body("MotionGyroscope", "2026-03-02T10:00:00.000\n 1 2 3"), "bad_sample"),
    "year 9999": (_body("MotionGyroscope", "9999-01-01T00:00:00.000 1 2 3"), "bad_sample"),
    "year 1": (_body("RrInterval", "0001-01-01T00:00:00.000 800"), "bad_sample"),
    "endless interval": (_body("RrInterval", "2026-03-02T10:00:00.000 1e14"), "bad_sample"),
}


def test_one_faulty_file_is_set_aside_alone(spark):
    rows = [(name, body) for name, (body, _) in FAULTY.items()] + [("good", _body("RrInterval", "2026-03-02T10:00:00.000 800"))]
    uploads = spark.createDataFrame(rows, "file_name string, body string").selectExpr("file_name", "timestamp'2026-03-02 11:00:00' landed_at", "body")
    got = {r["file_name"]: r["reason"] for r in file_ledger(uploads).collect()}
    assert got == {**{name: reason for name, (_, reason) in FAULTY.items()}, "good": None}
