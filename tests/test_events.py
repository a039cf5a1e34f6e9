"""Landed logs and metrics, their routing, and reports that put sources side by side.

All log lines, events and uploads here are made up for the tests.
"""

import datetime as dt
import json

from wearlytics.operators.events import  mixed_events
from wearlytics.operators.ledger import classify_files, quarantine_report
from wearlytics.operators.quality import heart_rate_variability
from wearlytics.sources.landing import read_container_logs, read_container_metrics, read_log_lines

LINE = "Mar 05 2026, 10:00:00.123 : monitoring-rri-input : 5"


def land(tmp_path):
    for name in ("lines", "logs", "metrics"):
        (tmp_path / name).mkdir(exist_ok=True)
    (tmp_path / "lines" / "a-json.log").write_text(f"{LINE}\n\nno\rise\n")
    (tmp_path / "lines" / "a-json.log.1").write_text("rotated away\n")
    log = {"ts": "2026-03-06T01:02:03.000004Z", "container_id": "c", "stream": "stderr", "message": f" {LINE}\nmore ", "beat": "b", "version": "1"}
    (tmp_path / "logs" / "1.json").write_text(f"{json.dumps(log)}\n{json.dumps(log)}\n")
    metric = {"ts": "2026-03-07T00:00:00Z", "metricset": "cpu", "cpu_pct": 0.1, "beat": "m", "version": "2"}
    (tmp_path / "metrics" / "1.json").write_text(json.dumps(metric))


def events(spark, tmp_path, streaming=False):
    return mixed_events(read_log_lines(spark, str(tmp_path / "lines"), streaming=streaming),
                        read_container_logs(spark, str(tmp_path / "logs"), streaming),
                        read_container_metrics(spark, str(tmp_path / "metrics"), streaming))


def summary(rows):
    return sorted((r.index_name, r.type, r.message or "", r.parsed, r.n_rows or 0) for r in rows.collect())


def upload(kind, *data):
    return json.dumps({"type": kind, "user": "u", "device_address": "d", "data": data})


T = "2026-03-05T10:00:00.000"


def test_quarantine_report(spark):
    bodies = [upload("RrInterval", f"{T} 800", f"{T} 800 1", "x 1"), upload("MotionGyroscope", f"{T} 1"), "{", upload("RrInterval", f"{T} 800")]
    rows = spark.createDataFrame([(f"f{i}", dt.datetime(2026, 3, 5, 11), b) for i, b in enumerate(bodies)], "file_name string, landed_at timestamp, body string")
    got = sorted(tuple(r) for r in quarantine_report(classify_files(rows)).collect())
    assert got == [("f0", "bad_sample", "RrInterval", "u", 3, 2, 1, f"{T} 800 1"), ("f1", "bad_sample", "MotionGyroscope", "u", 1, 0, None, None),
                   ("f2", "unreadable", None, None, None, None, None, None)]


def test_variability_pairs_only_successive_beats(spark):
    beats = [(0, 800.0), (1, 810.0), (2, 5000.0), (3, 790.0), (7, 800.0), (8, None), (9, 300.0)]
    rows = [("u", "d", s * 1_000_000_000, rr) for s, rr in beats]
    (r,) = heart_rate_variability(spark.createDataFrame(rows, "user_id string, device_address string, ts_ns long, rr_ms double")).collect()
    assert (r.n_beats, r.mean_rr_ms, r.n_pairs, r.rmssd_ms) == (5, 700.0, 1, 10.0)
