"""Daily energy job: bring every user's stored energy up to date.

The energy store remembers how many appends of the signal store it covers.  The
summaries of later ones name the users and days with new points, whether these
are recent, landed late or correct earlier ones.  The job recomputes those days
of those users (and the day after, whose first step may start from the last
sample before midnight), so the result always equals a full recomputation.  It
reads no points of other days.

Each run writes the touched days of all users into new folders and then
switches to them; a stopped run leaves the store as it was.  A run without new
points writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import utc_date
from wearlytics.operators.energy import energy_windows, partitioned_samples, steps_from_partitioned, window_start
from wearlytics.operators.joins import lookup
from wearlytics.settings import MAX_STEP_GAP_NS
from wearlytics.sources.commits import DayTable
from wearlytics.sources.signal_store import SignalStore, signal_rows

ENERGY_COLUMNS = ["user_id", "width", "window_end", "n_steps", "energy"]
ENERGY_SCHEMA = "user_id string, width string, window_end timestamp, n_steps long, energy double"
ONE_DAY = dt.timedelta(days=1)


def read_energy_store(spark: SparkSession, root: str) -> DataFrame:
    """The current windows of an energy store (none if it is new)."""
    return DayTable(spark, root, ENERGY_SCHEMA).rows().select(*ENERGY_COLUMNS)


def recomputed_windows(points: DataFrame, days: DataFrame, max_gap_ns: int = MAX_STEP_GAP_NS) -> DataFrame:
    """Energy windows of current points, with their ``day``, for the (user_id, day) rows in ``days``."""
    # A day's samples, and those at the end of the day before from which its first step may start.
    wanted = days.select("user_id", F.explode(F.array(
        F.struct(F.col("day").alias("_day"), F.lit(True).alias("whole")),
        F.struct(F.date_sub("day", 1).alias("_day"), F.lit(False).alias("whole")))).alias("d")) \
        .groupBy("user_id", "d._day").agg(F.max("d.whole").alias("_whole"))
    at_end = utc_date(F.timestamp_micros(F.unix_micros("ts") + F.lit(max_gap_ns // 1000))) > F.col("_day")
    samples = points.withColumn("_day", utc_date(F.col("ts"))) \
        .join(lookup(wanted), ["user_id", "_day"]).where(F.col("_whole") | at_end).drop("_day", "_whole")
    steps = steps_from_partitioned(partitioned_samples(samples, max_gap_ns, resolve=False), max_gap_ns)
    windows = energy_windows(None, max_gap_ns=max_gap_ns, steps=steps)
    return windows.withColumn("day", utc_date(window_start(F.col("width"), F.col("window_end")))) \
        .join(lookup(days), ["user_id", "day"], "left_semi")


def refresh_energy(store: SignalStore, root: str, max_gap_ns: int = MAX_STEP_GAP_NS) -> DataFrame:
    """Bring the energy store under ``root`` up to date with ``store`` and return its windows."""
    table = DayTable(store.spark, root, ENERGY_SCHEMA)
    n_appends = store.n_appends()
    changed = store.summary(after=table.state().get("appends", 0)).where("signal = 'accelerometer'")
    days = changed.select("user_id", F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct()
    touched = sorted(r["day"] for r in days.select("day").distinct().collect())  # no longer than the calendar
    if touched:
        points = signal_rows(store.current("accelerometer", {d - back for d in touched for back in (dt.timedelta(0), ONE_DAY)}), "accelerometer")
        kept = table.rows(touched).join(lookup(days), ["user_id", "day"], "left_anti")
        columns = [*ENERGY_COLUMNS, "day"]
        table.replace(kept.select(columns).unionByName(recomputed_windows(points, days, max_gap_ns).select(columns)), touched, appends=n_appends)
    return read_energy_store(store.spark, root)
