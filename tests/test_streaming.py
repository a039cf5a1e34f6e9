"""Streams fed in several runs on one checkpoint equal the batch result."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from wearlytics.operators.energy import energy_windows
from wearlytics.operators.quality import daily_field_counts, daily_outliers
from wearlytics.sources.tables import load
from wearlytics.streaming import rollups

PARTS = 4


def land_in_parts(df, folder, part):
    """Write the part-th slice of df's rows (in row order) as new files in folder."""
    sliced = df.withColumn("_i", F.monotonically_increasing_id())
    lo, hi = sliced.agg(F.min("_i"), F.max("_i")).first()
    step = (hi - lo + 1) / PARTS
    chunk = sliced.filter((F.col("_i") >= lo + part * step) & (F.col("_i") < lo + (part + 1) * step)).drop("_i")
    chunk.coalesce(1).write.mode("append").parquet(folder)


def test_coverage_keys_are_dealt_out_by_their_number(spark, monkeypatch):
    """A task groups about as many keys however large the batch is, and a key's known fields do not come back."""
    monkeypatch.setattr(rollups, "ROWS_PER_TASK", 100)
    # Invented keys: each comes twice, with other fields; every third one was seen with field 1.
    keys = spark.range(4000).selectExpr("date'2026-03-02' as day", "'u' as user_id", "'d' as device_address", "id % 2000 as ts_ns", "cast(1 + id div 2000 as int) as fields")
    seen = spark.range(0, 2000, 3).selectExpr("'u' as user_id", "'d' as device_address", "id as ts_ns", "1 as fields", "date'2026-03-02' as day", "0L as epoch")
    rows = rollups.new_fields(keys, seen, 4667).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.ts_ns, r.fields) for r in rows) == [(i, 3 if i % 3 else 2) for i in range(2000)]
    assert max(Counter(r.task for r in rows).values()) <= 200
