"""Streaming counts of out-of-range values per user, field and day.

A later write of a point may correct a value, so a count can fall as well as
rise.  Each batch adds its writes to a signal store, counts the days that they
touch anew from the current points there, and replaces those days' rows.  The
new rows and the progress of the stream are published together, so a repeated
batch changes nothing.  Days without new points are neither read nor written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wearlytics.operators.quality import daily_outlier_rates
from wearlytics.settings import STORE_FIELDS
from wearlytics.sources.commits import DayTable
from wearlytics.sources.signal_store import SignalStore, signal_rows, store_rows

COUNTS = "user_id string, field string, n_outliers long"


def _table(spark: SparkSession, out: str) -> DayTable:
    return DayTable(spark, f"{out}/counts", COUNTS)


def daily_outliers_stream(streams: dict[str, DataFrame], out: str, checkpoint: str, trigger: dict | None = None):
    """Start the counts over streams of signal tables (signal name -> writes)."""
    writes = reduce(DataFrame.union, [store_rows(s, signal) for signal, s in streams.items()])

    def sink(batch: DataFrame, epoch: int) -> None:
        table, store = _table(batch.sparkSession, out), SignalStore(batch.sparkSession, f"{out}/points")
        state = table.state()
        if state.get("epoch", -1) >= epoch:
            return
        store.append(batch)
        # Appends of a batch that was stopped before it was published are counted here, too.
        days = sorted(r["day"] for r in store.summary(after=state.get("appends", 0)).select("day").distinct().collect())
        current = store.current(days=days)
        counts = daily_outlier_rates({signal: signal_rows(current, signal) for signal in STORE_FIELDS})
        table.replace(counts.where("n_outliers > 0").select("user_id", "field", "n_outliers", "day"), days, epoch=epoch, appends=store.n_appends())

    w = writes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_outliers(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: one row per user, field and day with an outlier."""
    return _table(spark, out).rows().select("user_id", "field", "day", "n_outliers")
