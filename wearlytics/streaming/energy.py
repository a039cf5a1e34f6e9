"""Streaming motion energy, repaired as late or rewritten points arrive.

Every micro-batch appends its accelerometer writes to a raw log
partitioned by UTC day, works out which (user, minute) partitions the new
points touch (a point in a minute's last half second also touches the
next minute, where it may be a predecessor), recomputes energy for just
those minutes from all writes so far, and records the touched minutes
with the recomputed windows under the epoch.  The store's current state
is, per (user, minute), the windows of the latest epoch that touched it,
so windows that stop passing their threshold disappear.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import floor_div, utc_date
from wearlytics.operators.energy import PART_NS, energy_windows, partitioned_samples, steps_from_partitioned
from wearlytics.settings import MAX_STEP_GAP_NS, NS_PER_DAY
from wearlytics.streaming.sources import days_in, latest_by_key, read_days, read_epochs, write_days, write_epoch

ACC_SCHEMA = ("user_id string, device_address string, ts timestamp, ts_ns long, x_acm double, y_acm double, "
              "z_acm double, sensibility string, source_file string, pos int")
WINDOW_SCHEMA = "user_id string, _part long, width string, window_end timestamp, n_steps long, energy double"
TOUCH_SCHEMA = "user_id string, _part long"


def _touched(points: DataFrame, max_gap_ns: int) -> DataFrame:
    part = floor_div(F.col("ts_ns"), PART_NS)
    tail = F.pmod(F.col("ts_ns"), F.lit(PART_NS)) >= F.lit(PART_NS - max_gap_ns)
    parts = F.when(tail, F.array(part, part + 1)).otherwise(F.array(part))
    return points.select("user_id", F.explode(parts).alias("_part")).distinct()


def energy_stream(acc: DataFrame, out: str, checkpoint: str, max_gap_ns: int = MAX_STEP_GAP_NS,
                  trigger: dict | None = None):
    """Start the energy stream over accelerometer writes."""
    raw_log, win_log, touch_log = (os.path.join(out, n) for n in ("raw", "windows", "touched"))

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_days(batch.withColumn("day", utc_date(F.col("ts"))), raw_log, epoch)
        write_epoch(_touched(batch, max_gap_ns), touch_log, epoch)
        touched = spark.read.parquet(os.path.join(touch_log, f"epoch={epoch}"))
        # Days holding the touched minutes and their half second of look-back.
        start_ns = F.col("_part") * F.lit(PART_NS)
        days = touched.select(F.explode(F.array(floor_div(start_ns, NS_PER_DAY),
                                                floor_div(start_ns - F.lit(max_gap_ns), NS_PER_DAY))).alias("_d")) \
            .select(F.date_from_unix_date(F.col("_d").cast("int")).alias("day"))
        writes = read_days(spark, raw_log, ACC_SCHEMA, days_in(days), before=epoch + 1)
        # Writes of a key are ordered by (source_file, pos), as in the store's
        # current view, whatever order they arrived in.
        samples = partitioned_samples(writes, max_gap_ns).join(touched, ["user_id", "_part"], "left_semi")
        steps = steps_from_partitioned(samples, max_gap_ns)
        windows = energy_windows(None, steps=steps, max_gap_ns=max_gap_ns).withColumn(
            "_part", floor_div(F.unix_micros("window_end") * F.lit(1000) - F.lit(1), PART_NS))
        write_epoch(windows.select("user_id", "_part", "width", "window_end", "n_steps", "energy"), win_log, epoch)

    w = acc.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_energy(spark: SparkSession, out: str) -> DataFrame:
    """The energy store: user_id, width, window_end, n_steps, energy."""
    windows = read_epochs(spark, os.path.join(out, "windows"), WINDOW_SCHEMA)
    touched = read_epochs(spark, os.path.join(out, "touched"), TOUCH_SCHEMA)
    return latest_by_key(windows, touched, ["user_id", "_part"]).select(
        "user_id", "width", "window_end", "n_steps", "energy")
