"""Named reports over the platform's metrics, logs and containers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearlytics.operators import containers as c
from wearlytics.operators import ingest_log as il
from wearlytics.operators import metrics as m
from wearlytics.operators.ledger import classify_files
from wearlytics.session import work_dir
from wearlytics.sources.tables import load, spread


def point_write_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points requested per second on each store host."""
    return m.derivative(load(spark, tables_dir, "write_stats"), "point_req")


def gc_pause_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Garbage-collection pause nanoseconds per second on each store host."""
    return m.derivative(load(spark, tables_dir, "runtime_stats"), "pause_total_ns")


def runtime_memory_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw memory series of the store hosts."""
    return m.runtime_memory_series(load(spark, tables_dir, "runtime_stats"))


def heap_fragmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-use heap minus allocated heap per host and sample."""
    return m.heap_fragmentation(load(spark, tables_dir, "runtime_stats"))


def write_error_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the write-error field over all time."""
    return m.write_error_total(load(spark, tables_dir, "write_stats"))


def host_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points where a host's cumulative write counter falls back."""
    return m.host_restarts(load(spark, tables_dir, "write_stats"))


def parse_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingestion job's log lines parsed, unparsable lines flagged."""
    return il.parse_ingest_lines(load(spark, tables_dir, "ingest_lines"))


def ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows offered and stored per hour and data type."""
    return il.ingest_volume(parse_ingest_lines(spark, tables_dir))


def hourly_platform_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, ingested rows, write errors and error output per hour."""
    return m.hourly_platform_health(classify_files(spread(load(spark, tables_dir, "upload_files"))), ingest_volume(spark, tables_dir),
                                    load(spark, tables_dir, "write_stats"), load(spark, tables_dir, "container_logs"))


def log_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable and blank lines per ingestion log file."""
    return il.log_parse_failures(parse_ingest_lines(spark, tables_dir))


def enrich_container_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container log records with container name, image and labels."""
    return c.enrich_container_logs(load(spark, tables_dir, "container_logs"), load(spark, tables_dir, "containers"))


def container_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU and memory per container over 5-minute windows."""
    return c.container_usage(load(spark, tables_dir, "container_metrics"), load(spark, tables_dir, "containers"))


def tsdb_container_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU and memory of the time-series database container."""
    return c.tsdb_container_usage(load(spark, tables_dir, "container_metrics"), load(spark, tables_dir, "containers"))


def container_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct running containers per 5-minute window."""
    return c.container_count(load(spark, tables_dir, "container_metrics"))


def container_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct containers per 5-minute window."""
    return c.container_count_approx(load(spark, tables_dir, "container_metrics"))


def container_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stderr records per container name and hour."""
    return c.container_error_rate(load(spark, tables_dir, "container_logs"), load(spark, tables_dir, "containers"))


def index_container_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write container log events into daily indexes and report each index."""
    out = work_dir(spark, "container-indexes")
    c.write_indexes(load(spark, tables_dir, "container_logs"), out, "all")
    return c.index_report(spark.read.parquet(out))
