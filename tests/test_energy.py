"""Motion energy: the worked case, window edges and gap rule."""

import datetime as dt

from wearlytics.operators.energy import energy_windows, motion_steps

MS = 1_000_000
SCHEMA = ("user_id string, device_address string, ts timestamp, ts_ns long, x_acm double, y_acm double, "
          "z_acm double, sensibility string, source_file string, pos int")


def acc_frame(spark, samples, user="u1"):
    rows = [(user, "d1", dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t), t * MS, float(x), float(y), float(z),
             "2G", "f1", i) for i, (t, x, y, z) in enumerate(samples)]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up samples (ms, x, y, z) for the test.
WORKED = [(4000, 0, 0, 0), (4400, 3, 4, 0), (4800, 3, 4, 12), (5000, 4, 6, 14), (5500, 9, 9, 9), (5600, 9, 9, 11)]


def windows(spark, samples, widths):
    out = energy_windows(acc_frame(spark, samples), widths=widths).collect()
    return sorted((r.width, r.window_end.replace(tzinfo=None), r.n_steps, round(r.energy, 9)) for r in out)


def test_worked_case_5s(spark):
    got = windows(spark, WORKED, [("5s", 5_000_000_000, 1)])
    epoch = dt.datetime(1970, 1, 1)
    assert got == [("5s", epoch + dt.timedelta(seconds=5), 2, 17.0), ("5s", epoch + dt.timedelta(seconds=10), 2, 5.0)]
    assert windows(spark, WORKED, [("5s", 5_000_000_000, 2)]) == []


def test_worked_case_1min(spark):
    got = windows(spark, WORKED, [("5s", 5_000_000_000, 1000), ("1min", 60_000_000_000, 3)])
    assert got == [("1min", dt.datetime(1970, 1, 1, 0, 1), 4, 22.0)]


def test_steps_cross_a_minute_edge(spark):
    samples = [(59_800, 0, 0, 0), (60_100, 0, 3, 4), (61_000, 0, 0, 0)]
    steps = motion_steps(acc_frame(spark, samples)).collect()
    assert [(r.ts_ns // MS, r.gap_ns // MS, r.step) for r in steps] == [(60_100, 300, 5.0)]


def test_incomplete_samples_are_dropped_before_differencing(spark):
    samples = [(0, 0, 0, 0), (100, 1, 1, None), (200, 3, 4, 0)]
    rows = [("u", "d", dt.datetime(1970, 1, 1), t * MS, float(x), float(y), None if z is None else float(z),
             "2G", "f", i) for i, (t, x, y, z) in enumerate(samples)]
    steps = motion_steps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.ts_ns // MS, r.step) for r in steps] == [(200, 5.0)]
