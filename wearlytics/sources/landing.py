"""Readers for landed files: upload JSON files and plain-text log files.

Uploads are read whole, one row per file, so a file is accepted or
rejected as a unit.  The output has the schema of the ``upload_files``
table: ``file_name``, ``landed_at`` (the file's modification time) and
``body``.  Spark's readers pass over zero-byte files, so these are taken
from the folder's listing and give a row with an empty body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.sources import fs

UPLOAD_SCHEMA = "file_name string, landed_at timestamp, body string"
CONTAINER_LOG_SCHEMA = "ts timestamp, container_id string, stream string, message string, beat string, version string"
# Fields that every metric sample has, or that reports read by name.
CONTAINER_METRIC_FIELDS = {"ts": "timestamp", "container_id": "string", "container_name": "string", "metricset": "string",
                           "cpu_pct": "double", "memory_bytes": "long", "beat": "string", "version": "string"}


def _whole_files(reader, path: str, glob: str | None) -> DataFrame:
    reader = reader.format("text").option("wholetext", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_upload_dir(spark: SparkSession, path: str, glob: str = "*.json", streaming: bool = False) -> DataFrame:
    """Landed upload files of a folder as (file_name, landed_at, body).

    With ``streaming=True`` the folder is read as a file stream: each new
    file is consumed once, but files without a byte are passed over; a batch
    read of the folder reports those.  ``glob`` selects file names, for example
    ``"*RrInterval*"`` for heartbeat files only.
    """
    reader = spark.readStream if streaming else spark.read
    raw = _whole_files(reader, path, glob)
    files = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
    empty = [] if streaming else fs.empty_files(spark, path, glob)
    if not empty:
        return files
    rows = spark.createDataFrame(empty, "file_name string, ms long")
    return files.unionByName(rows.select("file_name", F.timestamp_millis("ms").alias("landed_at"), F.lit("").alias("body")))


def read_log_dir(spark: SparkSession, path: str, glob: str = "*-json.log") -> DataFrame:
    """Lines of closed log files as (file_name, line_no, message), lines from 1.

    Files are read whole so each line keeps its number; a trailing line
    break does not make an extra empty line.
    """
    raw = _whole_files(spark.read, path, glob)
    lines = F.split(F.regexp_replace(F.col("value"), r"\n$", ""), "\n")
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(lines).alias("idx", "message"),
    ).select("file_name", (F.col("idx") + 1).cast("long").alias("line_no"), "message")


def read_log_lines(spark: SparkSession, path: str, glob: str = "*-json.log", streaming: bool = False) -> DataFrame:
    """Lines of closed log files as (file_name, message), in no set order.

    Only a line feed ends a line, and blank lines count.  Large files are read
    in parts.  With ``streaming=True`` each new file is consumed once.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", glob).load(path)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("message"))


def _events(spark: SparkSession, path: str, schema: str, streaming: bool) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("pathGlobFilter", "*.json").json(path)


def read_container_logs(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Container log records from landed files with one JSON event a line."""
    return _events(spark, path, CONTAINER_LOG_SCHEMA, streaming)


def read_container_metrics(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Container metric samples from landed files with one JSON event a line.

    The metric sets have different fields.  ``fields`` holds the whole event as
    a VARIANT, so none is lost; fields that do not fit their type are null.
    """
    reader = spark.readStream if streaming else spark.read
    events = reader.format("json").option("singleVariantColumn", "fields").option("pathGlobFilter", "*.json").load(path)
    return events.select(*[F.try_variant_get("fields", f"$.{name}", kind).alias(name) for name, kind in CONTAINER_METRIC_FIELDS.items()], "fields")
