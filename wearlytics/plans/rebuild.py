"""Rebuild the signal store from every landed upload file, run by run.

A run is a landing hour.  Neighbouring runs are worked on together, as many as
reach a number of files; their points go into one lasting store, and then their
files into the ledger, which marks the runs as done.  A stopped rebuild goes on
with the first runs that are not.  Points are ordered by run, whatever was
written when, so doing runs again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import truncate_ts
from wearlytics.operators.decode import decode_samples
from wearlytics.operators.ledger import write_ledger
from wearlytics.operators.timestamps import correct_rr_timestamps, unique_timestamps
from wearlytics.plans.ingest import classify_batch
from wearlytics.sources import fs
from wearlytics.sources.signal_store import VALUES, SignalStore

HOUR = dt.timedelta(hours=1)
HOUR_US = 3_600_000_000
FILES_PER_STEP = 50_000
STEP_NAME = "%Y%m%dT%H"


def run_points(decoded: DataFrame) -> DataFrame:
    """Store rows of decoded samples, with the ``run`` that their file landed in.

    Beat times chain within a user's files of one run; repeated motion times
    are spread within each file.
    """
    samples = decoded.withColumns({"run": truncate_ts(F.col("landed_at"), HOUR_US), "signal": F.col("kind")})
    beats = correct_rr_timestamps(samples.where("kind = 'rr'"), group_cols=["user_id", "run"])
    motion = unique_timestamps(samples.where("kind <> 'rr'"))
    columns = ["signal", "user_id", "device_address", "ts_ns", *VALUES, "source_file", "pos", "run"]
    return beats.select(columns).union(motion.select(columns))


def _steps(uploads: DataFrame, files_per_step: int) -> Iterator[tuple[dt.datetime, dt.datetime]]:
    """First and last run of each step, in time order."""
    hour = F.date_format(truncate_ts(F.col("landed_at"), HOUR_US), "yyyy-MM-dd'T'HH")
    first = last = None
    size = 0
    for row in uploads.groupBy(hour.alias("run")).count().orderBy("run").collect():  # a row for each hour
        run = dt.datetime.fromisoformat(row["run"])
        if first is not None and size + row["count"] > files_per_step:
            yield first, last
            first, size = None, 0
        first, last, size = first or run, run, size + row["count"]
    if first is not None:
        yield first, last


def rebuild(uploads: DataFrame, root: str, files_per_step: int = FILES_PER_STEP, again: bool = False) -> SignalStore:
    """Bring the store under ``root`` up to date with (file_name, landed_at, body) rows.

    Runs in the ledger are passed over unless ``again``; so an hour should be over before it is taken in.
    """
    spark = uploads.sparkSession
    store, ledger = SignalStore(spark, root), f"{root}/ledger"
    done = [tuple(dt.datetime.strptime(t, STEP_NAME) for t in n.removeprefix("batch_id=").split("-")) for n in fs.list_dirs(spark, ledger)
            if n.startswith("batch_id=") and fs.exists(spark, f"{ledger}/{n}/_SUCCESS")]
    hour = F.date_trunc("hour", "landed_at")
    wanted = uploads
    if not again:
        for first, last in done:
            wanted = wanted.where(~hour.between(_utc(first), _utc(last)))
    for first, last in _steps(wanted, files_per_step):
        classified = classify_batch(wanted.where((F.col("landed_at") >= _utc(first)) & (F.col("landed_at") < _utc(last + HOUR))))
        store.append(run_points(decode_samples(classified)))
        write_ledger(classified, ledger, f"{root}/quarantine", f"{first:{STEP_NAME}}-{last:{STEP_NAME}}")
        classified.unpersist()
    return store


def _utc(time: dt.datetime) -> F.Column:
    return F.lit(time.replace(tzinfo=dt.timezone.utc))


def rebuilt_points(store: SignalStore) -> DataFrame:
    """The store's current points of all kinds, with the first and last run that wrote each."""
    return store.current().select(F.col("signal").alias("kind"), "user_id", "device_address", "ts_ns", "ts", *VALUES, "source_file", "pos",
                                  "first_run", F.col("run").alias("last_run"))
