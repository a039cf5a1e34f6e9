"""Store: field-wise last write wins, write chunks, overwrite counts."""

import random

from wearlytics.operators.store import assign_batches, current_view, point_overwrites

SCHEMA = "user_id string, device_address string, ts_ns long, x double, y double, source_file string, pos int"


def test_omitted_fields_survive(spark):
    rows = [("u", "d", 1, 1.0, 2.0, "a", 0), ("u", "d", 1, 5.0, None, "b", 0)]
    out = current_view(spark.createDataFrame(rows, SCHEMA), ["x", "y"], carry=("source_file", "pos")).collect()
    assert [(r.x, r.y, r.source_file) for r in out] == [(5.0, 2.0, "b")]


def test_view_does_not_depend_on_row_order(spark):
    rows = [("u", "d", k % 5, float(k), None if k % 3 else float(k), f"f{k % 4}", k) for k in range(40)]
    rows += rows[:7]
    views = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, SCHEMA).repartition(3)
        views.append(sorted(tuple(r) for r in current_view(df, ["x", "y"], carry=("source_file", "pos")).collect()))
    assert views[0] == views[1] == views[2]


def test_never_written_field_is_null(spark):
    rows = [("u", "d", 1, None, 2.0, "a", 0)]
    out = current_view(spark.createDataFrame(rows, SCHEMA), ["x", "y"], carry=("source_file", "pos")).collect()
    assert (out[0].x, out[0].y) == (None, 2.0)


def test_balanced_chunks(spark):
    df = spark.range(10001).selectExpr("'u' AS user_id", "'d' AS device_address", "id * 1000000 AS ts_ns")
    sizes = sorted(((r.chunk, r["count"]) for r in assign_batches(df).groupBy("chunk").count().collect()))
    assert sizes == [(0, 3334), (1, 3334), (2, 3333)]


def test_overwrite_counts(spark):
    rows = [("u", "d", "2026-03-02", 1, 1.0, 0.0, 0.0, "2G", "a", 0), ("u", "d", "2026-03-02", 1, 1.0, 0.0, 0.0, "2G", "a", 0),
            ("u", "d", "2026-03-02", 2, 1.0, 0.0, 0.0, "2G", "a", 1), ("u", "d", "2026-03-02", 2, 1.0, None, 0.0, "2G", "b", 1),
            ("u", "d", "2026-03-02", 3, 1.0, 0.0, 0.0, "2G", "a", 2), ("u", "d", "2026-03-02", 3, 1.0, -0.0, 0.0, "2G", "b", 2)]
    acc = spark.createDataFrame(rows, "user_id string, device_address string, ts string, ts_ns long, x_acm double, "
                                      "y_acm double, z_acm double, sensibility string, source_file string, pos int")
    out = point_overwrites({"accelerometer": acc}).collect()
    assert [(r.n_keys, r.n_rewritten, r.n_conflicting) for r in out] == [(3, 3, 1)]
