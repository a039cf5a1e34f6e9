"""Daily coverage counts that are emitted once, when their day closes.

Upload files stream in by landing time.  A UTC day closes when the first file
lands after it; its counts then cover the points that had arrived by midnight
and never change, even if more points of that day arrive later.

Decoded samples wait in a log split by landing day.  Once a landing day is over,
beat times are rebuilt and its points go to a store of their own.  The emitted
rows and the progress of the stream are published together, so a batch that is
repeated after a stop emits nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import utc_date
from wearlytics.operators.decode import decode_samples
from wearlytics.operators.ledger import classify_files
from wearlytics.operators.quality import daily_field_counts
from wearlytics.plans.rebuild import run_points
from wearlytics.settings import STORE_FIELDS
from wearlytics.sources.commits import FolderTable
from wearlytics.sources.signal_store import POINT, SignalStore, merged, signal_rows
from wearlytics.sources.tables import spread
from wearlytics.streaming.sources import read_days, write_days

SAMPLES = ("kind string, user_id string, device_address string, ts timestamp, ts_ns long, rr_ms double, x double, y double, z double, "
           "sensibility string, source_file string, pos int, landed_at timestamp")
EMITTED = "user_id string, day date, field string, n long, emitted_at timestamp, commit string"
ONE_DAY = dt.timedelta(days=1)


def _counts(store: SignalStore, days: list[dt.date]) -> DataFrame:
    """Counts of the given days over the points that landed before each was over."""
    in_time = merged(store.writes(days=days).where(utc_date(F.col("run")) <= F.col("day")).repartition(*POINT))
    return daily_field_counts({signal: signal_rows(in_time, signal) for signal in STORE_FIELDS})


def daily_counts_at_close(uploads: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream over (file_name, landed_at, body) rows that come in by landing day."""
    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        emitted, store = FolderTable(spark, f"{out}/emitted"), SignalStore(spark, f"{out}/points")
        state = emitted.state()
        if state.get("epoch", -1) >= epoch:
            return
        classified = classify_files(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        write_days(decode_samples(classified).withColumn("day", utc_date(F.col("landed_at"))), f"{out}/samples", epoch)
        # The first landing of each day, as text in UTC; no longer than the calendar.
        first = state.setdefault("first_landing", {})
        landed = F.date_format(F.to_utc_timestamp(F.min("landed_at"), F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        for row in classified.groupBy(utc_date(F.col("landed_at")).alias("day")).agg(landed.alias("at")).where("day is not null").collect():
            first[str(row["day"])] = min(row["at"], first.get(str(row["day"]), row["at"]))
        classified.unpersist()

        landing_days = [dt.date.fromisoformat(d) for d in sorted(first)]
        opened = dt.date.fromisoformat(state["open_day"]) if "open_day" in state else min(landing_days, default=None)
        newest = max(landing_days, default=None)
        if landing_days and newest > opened:
            over = [d for d in landing_days if opened <= d < newest]
            store.append(run_points(read_days(spark, f"{out}/samples", SAMPLES, over, before=epoch + 1)))
            closed = [opened + ONE_DAY * i for i in range((newest - opened).days)]
            at = [(d, first[min(x for x in first if x > str(d))]) for d in closed]
            times = spark.createDataFrame(at, "day date, at string").select("day", F.to_timestamp(F.concat("at", F.lit("Z"))).alias("emitted_at"))
            commit = emitted.new_commit()
            _counts(store, closed).join(F.broadcast(times), "day").select("user_id", "day", "field", "n", "emitted_at") \
                .write.parquet(f"{emitted.root}/commit={commit}")
            state.setdefault("commits", []).append(commit)
        if landing_days:
            state["open_day"] = str(newest)
        emitted.publish({**state, "epoch": epoch})

    w = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_emitted(spark: SparkSession, out: str) -> DataFrame:
    """All rows emitted so far: user_id, day, field, n, emitted_at."""
    table = FolderTable(spark, f"{out}/emitted")
    paths = [f"{table.root}/commit={c}" for c in table.state().get("commits", [])]
    rows = spark.read.schema(EMITTED).option("basePath", table.root).parquet(*paths) if paths else spark.createDataFrame([], EMITTED)
    return rows.drop("commit")
