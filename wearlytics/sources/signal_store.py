"""The lasting store of signal points, split by signal and UTC day.

Every append adds writes in folders of their own, with a summary of the users
and days they touch.  Readers open only the days they
ask for and see one current point per key: each field has the value of its
latest write, in the order of (run, source_file, pos).

Compaction merges a day's folders into one row per point.  A merged row keeps
the place in write order of each field that an earlier write set, so a later
append may still rank between two merged writes.  Readers switch from the old
folders to the new one at once, and take a merged day's rows as they are.

Appending the same writes again changes no point, as equal writes have equal places.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import ns_to_ts, utc_date
from wearlytics.operators.store import KEY
from wearlytics.settings import STORE_FIELDS
from wearlytics.sources.commits import FolderTable

# A point of the store, in the order that its files are sorted by.
POINT = ["signal", "day", "user_id", "ts_ns", "device_address"]
ROWS_PER_TASK = 1_000_000
VALUES = ["rr_ms", "x", "y", "z", "sensibility"]
PLACE = "struct<run:timestamp,source_file:string,pos:int>"
POINTS = ("user_id string, device_address string, ts timestamp, ts_ns long, rr_ms double, x double, y double, z double, "
          "sensibility string, run timestamp, source_file string, pos int, first_run timestamp, "
          f"earlier struct<{','.join(f'{v}:{PLACE}' for v in VALUES)}>, commit string, signal string, day date")
SUMMARY = "signal string, user_id string, day date, n_writes long, commit string"


def store_rows(points: DataFrame, signal: str) -> DataFrame:
    """Writes of a signal table in the store's columns."""
    named = {value: name for name, value in STORE_FIELDS[signal].items()}
    values = [F.col(named[v]).alias(v) if v in named else F.lit(None).cast("string" if v == "sensibility" else "double").alias(v) for v in VALUES]
    return points.select(F.lit(signal).alias("signal"), *KEY, *values, "source_file", "pos")


def signal_rows(points: DataFrame, signal: str) -> DataFrame:
    """Points of the store with the columns of the signal's table."""
    fields = [F.col(value).alias(name) for name, value in STORE_FIELDS[signal].items()]
    return points.where(F.col("signal") == signal).select("user_id", "device_address", "ts", "ts_ns", *fields, "source_file", "pos")


def merged(writes: DataFrame) -> DataFrame:
    """One row per signal, day and key, which stands for all its writes.

    Deal the writes out by ``POINT`` before: they are smaller than what a task
    would keep of them, and few points have several.
    """
    own = F.struct("run", "source_file", "pos")

    def latest(value: str) -> Column:
        place = F.coalesce(F.col(f"earlier.{value}"), own)
        return F.max(F.when(F.col(value).isNotNull(), F.struct(place.alias("place"), F.col(value).alias("value")))).alias(value)

    rows = writes.groupBy(*POINT).agg(F.max(own).alias("last"), F.min("first_run").alias("first_run"), *[latest(v) for v in VALUES])
    earlier = [F.when(F.col(f"{v}.place") != F.col("last"), F.col(f"{v}.place")).alias(v) for v in VALUES]
    return rows.select("user_id", "device_address", ns_to_ts(F.col("ts_ns")).alias("ts"), "ts_ns", *[F.col(f"{v}.value").alias(v) for v in VALUES],
                       "last.*", "first_run", F.struct(*earlier).alias("earlier"), "signal", "day")


class SignalStore:
    """Heartbeat, accelerometer and gyroscope points under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.points, self.summaries = FolderTable(spark, f"{root}/points"), f"{root}/summary"

    def _write(self, rows: DataFrame, commit: str) -> None:
        rows.sortWithinPartitions(*POINT).write.mode("overwrite").partitionBy("signal", "day").parquet(f"{self.points.root}/commit={commit}")

    def append(self, writes: DataFrame) -> None:
        """Add writes with the columns of ``store_rows``, and ``run`` if runs order them.

        Nothing of a stopped append is seen.
        """
        commit, empty = self.points.new_commit(), F.lit(None)
        run = F.col("run") if "run" in writes.columns else empty.cast("timestamp")
        earlier = empty.cast(f"struct<{','.join(f'{v}:{PLACE}' for v in VALUES)}>")
        ts = ns_to_ts(F.col("ts_ns"))
        rows = writes.select("user_id", "device_address", ts.alias("ts"), "ts_ns", *VALUES, run.alias("run"), "source_file", "pos",
                             run.alias("first_run"), earlier.alias("earlier"), "signal", utc_date(ts).alias("day"))
        self._write(rows.hint("rebalance", "signal", "day"), commit)  # days of very different sizes get files of one size
        added = self.spark.read.schema(POINTS).option("basePath", self.points.root).parquet(f"{self.points.root}/commit={commit}")
        added.groupBy("signal", "user_id", "day").agg(F.count("*").alias("n_writes")) \
            .coalesce(1).write.mode("overwrite").parquet(f"{self.summaries}/commit={commit}")
        days = self._summary([commit]).select("signal", "day").distinct().collect()  # no longer than the calendar
        state = self.points.state()
        folders = state.setdefault("folders", {})
        for row in days:
            folders.setdefault(f"{row['signal']}/{row['day']}", []).append(commit)
        state.setdefault("appends", []).append(commit)
        self.points.publish(state)

    def compact(self) -> None:
        """Merge the folders of every day that has several; other days stay as they are.

        Nothing of a stopped compaction is seen.
        """
        state = self.points.state()
        several = [name for name, commits in state.get("folders", {}).items() if len(commits) > 1]
        if several:
            commit, writes = self.points.new_commit(), self._read(state, several)
            # Equal ranges in the order of the files: the writes move once, and merged rows are written where they are made.
            n_tasks = max(self.spark.sparkContext.defaultParallelism, -(-writes.count() // ROWS_PER_TASK))
            self._write(merged(writes.repartitionByRange(n_tasks, *POINT)), commit)
            state["folders"].update(dict.fromkeys(several, [commit]))
            state.setdefault("merged", {}).update(dict.fromkeys(several, commit))
            self.points.publish(state)

    def _read(self, state: dict, names: Iterable[str]) -> DataFrame:
        root, paths = self.points.root, []
        for name in names:
            signal, day = name.split("/")
            paths += [f"{root}/commit={commit}/signal={signal}/day={day}" for commit in state["folders"][name]]
        if not paths:
            return self.spark.createDataFrame([], POINTS)
        return self.spark.read.schema(POINTS).option("basePath", root).parquet(*paths)

    def _names(self, state: dict, signal: str | None, days: Iterable[dt.date] | None) -> list[str]:
        wanted = None if days is None else {str(d) for d in days}
        return [name for name in sorted(state.get("folders", {})) if signal in (None, name.split("/")[0])
                and (wanted is None or name.split("/")[1] in wanted)]

    def writes(self, signal: str | None = None, days: Iterable[dt.date] | None = None) -> DataFrame:
        """All writes, merged ones as one row; only of a signal or of some days if given."""
        state = self.points.state()
        return self._read(state, self._names(state, signal, days))

    def current(self, signal: str | None = None, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The current points, with the first run that wrote each and, as ``run``, the last one."""
        state = self.points.state()
        names = self._names(state, signal, days)
        ready = [name for name in names if state["folders"][name] == [state.get("merged", {}).get(name)]]
        rest = sorted(set(names) - set(ready))
        points = [self._read(state, ready).drop("commit")] if ready else []
        if rest or not ready:
            points.append(merged(self._read(state, rest).repartition(*POINT)))
        return reduce(DataFrame.unionByName, points)

    def _summary(self, commits: list[str]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).option("basePath", self.summaries).parquet(*[f"{self.summaries}/commit={c}" for c in commits])

    def n_appends(self) -> int:
        return len(self.points.state().get("appends", []))

    def summary(self, after: int = 0) -> DataFrame:
        """Writes per signal, user and day in the appends after the first ``after`` ones; opens no points."""
        return self._summary(self.points.state().get("appends", [])[after:]).groupBy("signal", "user_id", "day").agg(F.sum("n_writes").alias("n_writes"))


def upkeep_report(store: SignalStore) -> DataFrame:
    """Per signal and day: writes received, current points, their values, and the sum of the values' magnitudes."""
    numbers = F.array_compact(F.array("rr_ms", "x", "y", "z"))
    points = store.current().groupBy("signal", "day").agg(
        F.count("*").alias("n_points"), F.sum(F.size(numbers)).cast("long").alias("n_values"),
        F.sum(F.aggregate(numbers, F.lit(0.0), lambda total, v: total + F.abs(v))).alias("abs_total"))
    return store.summary().groupBy("signal", "day").agg(F.sum("n_writes").alias("n_writes")).join(points, ["signal", "day"])
