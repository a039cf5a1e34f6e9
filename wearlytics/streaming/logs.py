"""Streaming log pipelines: ingestion-job log lines and container logs.

Container events are stateless and go to file sinks, whose commit log makes
every row land exactly once across restarts.  Log lines may repeat; each batch
looks them up among those stored, and a repeated batch overwrites its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.operators.containers import LOG_COLUMNS, index_name
from wearlytics.operators.events import route_events
from wearlytics.operators.ingest_log import PARSED_COLUMNS, parse_ingest_lines
from wearlytics.operators.joins import lookup
from wearlytics.sources import fs

STORED_LINES = ("line_no long, message string, parsed boolean, ts timestamp, data_type string, direction string, n_rows long, "
                "file_name string, epoch long")


def ingest_log_stream(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Parse each new line of ``*-json.log`` files and store it under ``out``, split by file.

    A (file_name, line_no) already stored adds nothing.  What is stored is the
    only record of that: a batch reads the line numbers of the files that it has
    lines of, so finished files cost nothing, however many there are.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        files = [r["file_name"] for r in batch.select("file_name").distinct().collect()]  # one for each file being written
        seen = _stored_lines(spark, out).where(F.col("file_name").isin(files) & (F.col("epoch") < epoch)).select("file_name", "line_no")
        new = parse_ingest_lines(batch).join(seen, ["file_name", "line_no"], "left_anti").withColumn("epoch", F.lit(epoch))
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name", "epoch").parquet(out)

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def _stored_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(STORED_LINES).parquet(out) if fs.exists(spark, out) else spark.createDataFrame([], STORED_LINES)


def read_ingest_log(spark: SparkSession, out: str) -> DataFrame:
    """All parsed lines stored so far."""
    return _stored_lines(spark, out).select(PARSED_COLUMNS)


def container_log_stream(logs: DataFrame, containers: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None):
    """Enrich each shipped log event with container metadata (a static
    lookup joined to the stream) and write it under its daily index."""
    meta = containers.select("container_id", "container_name", "image", "labels")
    enriched = logs.join(lookup(meta), "container_id", "left").select(
        *LOG_COLUMNS, "container_name", "image", "labels",
        index_name(F.col("beat"), F.col("version"), F.col("ts")).alias("index_name"))
    w = (enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("index_name").outputMode("append"))
    return w.trigger(**(trigger or {"availableNow": True})).start(out)


def event_stream(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Route each new event of any type (see ``mixed_events``) and append it to its index under ``out``."""
    w = (route_events(events).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("index_name").outputMode("append"))
    return w.trigger(**(trigger or {"availableNow": True})).start(out)
