"""Streaming container usage: 5-minute CPU and memory windows kept current.

Samples are de-duplicated and aggregated with an event-time watermark, so
state is dropped once a window is older than the lateness bound; samples
later than the bound are ignored.  Each micro-batch writes the windows it
updated (update mode); readers take each window's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import utc_date
from wearlytics.operators.joins import lookup
from wearlytics.streaming.sources import latest_by_key, read_epochs, write_epoch

USAGE_SCHEMA = ("window_start timestamp, container_name string, avg_cpu_pct double, max_cpu_pct double, "
                "avg_memory_bytes double, max_memory_bytes long")


def container_usage_stream(metrics: DataFrame, containers: DataFrame, out: str, checkpoint: str,
                           lateness: str = "1 hour", trigger: dict | None = None):
    names = containers.select("container_id", F.col("container_name").alias("_known_name"))
    s = metrics.withWatermark("ts", lateness).dropDuplicatesWithinWatermark()
    s = s.join(lookup(names), "container_id", "left") \
         .withColumn("name", F.coalesce(F.col("container_name"), F.col("_known_name"))).filter(F.col("name").isNotNull())
    cpu = F.when(F.col("metricset") == "cpu", F.col("cpu_pct"))
    mem = F.when(F.col("metricset") == "memory", F.col("memory_bytes"))
    agg = s.groupBy(F.window("ts", "5 minutes").alias("w"), F.col("name").alias("container_name")).agg(
        F.avg(cpu).alias("avg_cpu_pct"), F.max(cpu).alias("max_cpu_pct"),
        F.avg(mem).cast("double").alias("avg_memory_bytes"), F.max(mem).alias("max_memory_bytes"))
    agg = agg.select(F.col("w.start").alias("window_start"), "container_name", "avg_cpu_pct", "max_cpu_pct",
                     "avg_memory_bytes", "max_memory_bytes")

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.filter(F.col("avg_cpu_pct").isNotNull() | F.col("avg_memory_bytes").isNotNull()), out, epoch)

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_usage(spark: SparkSession, out: str) -> DataFrame:
    """Current usage windows: each window's latest written version."""
    rows = read_epochs(spark, out, USAGE_SCHEMA)
    keys = ["window_start", "container_name"]
    return latest_by_key(rows, rows.select(*keys, "epoch"), keys).drop("epoch")


def metric_event_stream(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append every metric sample with all its fields to ``out``, split by UTC day; each lands once."""
    w = (events.withColumn("day", utc_date(F.col("ts"))).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("day").outputMode("append"))
    return w.trigger(**(trigger or {"availableNow": True})).start(out)
