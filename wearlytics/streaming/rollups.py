"""Streaming daily coverage rollups.

Points of the three signal tables stream in (in arrival order, possibly
days late).  A key (user_id, device_address, ts_ns) counts once per field
when any of its writes has the field non-null.  Each micro-batch keeps
only the fields that a key did not have before: it meets the key log of
earlier epochs, restricted to the days the batch touches (the log is
partitioned by day, so only those days are read).  The keys' new fields and
their per-(user, day, field) counts are written under the epoch, and the
rollup is the sum of the epochs' counts.

Nearly every key is new, so grouping them takes memory for each row.  The
number of tasks follows the number of rows, which bounds what one task holds.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import utc_date
from wearlytics.operators.quality import NUMERIC_FIELDS
from wearlytics.operators.store import KEY
from wearlytics.streaming.sources import read_days, read_epochs, write_days, write_epoch

FIELDS = [f for fields in NUMERIC_FIELDS.values() for f in fields]
# ``fields`` has a bit for each of FIELDS, by its place there.
KEY_SCHEMA = "user_id string, device_address string, ts_ns long, fields int"
COUNT_SCHEMA = "user_id string, day date, field string, n long"
ROWS_PER_TASK = 500_000


def field_keys(points: DataFrame, signal: str) -> DataFrame:
    """(day, user_id, device_address, ts_ns, fields) for each row with a non-null field."""
    bits = [F.when(F.col(f).isNotNull(), 1 << FIELDS.index(f)).otherwise(0) for f in NUMERIC_FIELDS[signal]]
    rows = points.select(utc_date(F.col("ts")).alias("day"), *KEY, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fields"))
    return rows.where("fields <> 0 and day is not null")


def new_fields(batch: DataFrame, seen: DataFrame, n_rows: int) -> DataFrame:
    """The batch's keys with the fields that ``seen`` lacks; ``n_rows`` is the size of both."""
    key, none = ["day", *KEY], F.lit(0)
    rows = batch.select(*key, "fields", none.alias("known")).union(seen.select(*key, none, "fields"))
    n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    # Ranges start with the day, so that a task writes files of few days.
    found = rows.repartitionByRange(n_tasks, *key).groupBy(*key).agg(F.bit_or("fields").alias("fields"), F.bit_or("known").alias("known"))
    return found.select(*key, F.col("fields").bitwiseAND(F.bitwise_not("known")).alias("fields")).where("fields <> 0")


def daily_counts_stream(streams: dict[str, DataFrame], out: str, checkpoint: str, trigger: dict | None = None):
    """Start the rollup over signal streams (signal name -> stream)."""
    keys = reduce(DataFrame.unionByName, [field_keys(s, signal) for signal, s in streams.items()])
    key_log, count_log = os.path.join(out, "keys"), os.path.join(out, "counts")

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        sizes = {r["day"]: r["count"] for r in batch.groupBy("day").count().collect()}  # no longer than the calendar
        seen = read_days(spark, key_log, KEY_SCHEMA, list(sizes), before=epoch)
        write_days(new_fields(batch, seen, sum(sizes.values()) + seen.count()), key_log, epoch)
        written = read_days(spark, key_log, KEY_SCHEMA, list(sizes), before=epoch + 1).where(F.col("epoch") == epoch)
        counts = written.groupBy("user_id", "day").agg(*[F.count_if(F.col("fields").bitwiseAND(1 << i) != 0).alias(f) for i, f in enumerate(FIELDS)])
        write_epoch(counts.unpivot(["user_id", "day"], FIELDS, "field", "n").where("n > 0"), count_log, epoch)

    w = keys.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The rollup: one row per (user_id, day, field)."""
    counts = read_epochs(spark, os.path.join(out, "counts"), COUNT_SCHEMA)
    return counts.groupBy("user_id", "day", "field").agg(F.sum("n").cast("long").alias("n"))
