"""Log-line parsing and range rules on small made-up inputs."""

import datetime as dt
from wearlytics.operators.quality import daily_outliers, outlier_totals_rr


def test_strict_bounds(spark):
    rows = [("u", "d", dt.datetime(2026, 3, 2), i, v) for i, v in enumerate([299.0, 300.0, 2000.0, 2001.0, None])]
    rr = spark.createDataFrame(rows, "user_id string, device_address string, ts timestamp, ts_ns long, rr_ms double")
    assert [tuple(r) for r in outlier_totals_rr(rr).collect()] == [("u", 2)]


def test_empty_days_are_filled(spark):
    rows = [("u", dt.datetime(2026, 3, 1, 5), 100.0), ("u", dt.datetime(2026, 3, 3, 5), 5000.0),
            ("w", dt.datetime(2026, 3, 2, 5), 800.0)]
    rr = spark.createDataFrame(rows, "user_id string, ts timestamp, rr_ms double")
    out = daily_outliers(rr, "rr", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 4, 23, 59, 59))
    got = sorted((r.user_id, r.day.day, r.n_outliers) for r in out.collect())
    assert got == [("u", 1, 1), ("u", 2, 0), ("u", 3, 1), ("u", 4, 0)]
