"""Tables made of folders that change all at once.

A folder table keeps its data under ``<root>/commit=<id>`` and, in
``<root>/log``, one small file for each version.  The newest version names the
folders that are current, so publishing it is the switch from the old state to
the new one.  Work that stops before leaves folders that no version names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wearlytics.sources import fs


class FolderTable:
    """The versions of one table; each is a dictionary that JSON can hold.  One job writes at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _versions(self) -> list[str]:
        return [n for n in fs.list_files(self.spark, f"{self.root}/log") if n.endswith(".json") and not n.startswith(".")]

    def state(self) -> dict:
        """The newest version, or an empty one."""
        names = self._versions()
        return json.loads(fs.read_text(self.spark, f"{self.root}/log/{names[-1]}")) if names else {}

    def publish(self, state: dict) -> None:
        """Make ``state`` the newest version."""
        fs.publish_text(self.spark, f"{self.root}/log/{len(self._versions()):010d}.json", json.dumps(state))

    def new_commit(self) -> str:
        """An id for folders that this job is about to write."""
        return uuid.uuid4().hex[:16]


class DayTable(FolderTable):
    """A table of results by ``day``, in which each run replaces whole days."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.schema = schema

    def rows(self, days: Iterable | None = None) -> DataFrame:
        """Current rows, with their ``day``; only those days are opened."""
        current = self.state().get("days", {})
        names = current if days is None else [str(d) for d in days]
        paths = [f"{self.root}/commit={current[name]}/day={name}" for name in names if current.get(name)]
        schema = f"{self.schema}, commit string, day date"
        found = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return found.drop("commit")

    def replace(self, rows: DataFrame, days: Iterable, **progress) -> None:
        """Put ``rows`` in the place of all rows of ``days``, and note the job's progress with them."""
        commit = self.new_commit()
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.root}/commit={commit}")
        filled = fs.list_dirs(self.spark, f"{self.root}/commit={commit}")
        state = self.state()
        state.setdefault("days", {}).update({str(d): commit if f"day={d}" in filled else None for d in days})
        self.publish({**state, **progress})
