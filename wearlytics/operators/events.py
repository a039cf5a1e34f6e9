"""Platform events of mixed types, routed to the index that each belongs in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import utc_date
from wearlytics.operators.containers import index_name
from wearlytics.operators.envelopes import computed_once
from wearlytics.operators.ingest_log import line_fields

# Event types, as the platform's collector names them: lines of the ingestion job's log, and what container shippers send.
JOB_LOG = "personal_logs"
SHIPPED = "docker_containers_logs"


def mixed_events(job_lines: DataFrame, *shipped: DataFrame) -> DataFrame:
    """One table of all events with their ``type``; columns that a source lacks are null."""
    typed = [job_lines.withColumn("type", F.lit(JOB_LOG)), *[s.withColumn("type", F.lit(SHIPPED)) for s in shipped]]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)


def route_events(events: DataFrame) -> DataFrame:
    """Add ``index_name`` and the fields of parsed log lines.

    Lines of the ingestion job's log are parsed and go to ``logstash-<day>``,
    or ``logstash-undated`` without a valid time.  Shipped events stay as they
    are and go to ``<beat>-<version>-<day>``.  Events of other types are dropped.
    """
    is_line = F.col("type") == JOB_LOG
    fields = {name: F.when(is_line, value) for name, value in line_fields().items()}
    fields["ts"] = F.coalesce(fields["ts"], F.col("sent_at"))
    known = events.where(F.col("type").isin(JOB_LOG, SHIPPED)).withColumnRenamed("ts", "sent_at")
    day = F.date_format(utc_date(F.col("ts")), "yyyy.MM.dd")
    line_index = F.concat(F.lit("logstash-"), F.coalesce(day, F.lit("undated")))
    return computed_once(known, fields).drop("sent_at").withColumn(
        "index_name", F.when(is_line, line_index).otherwise(index_name(F.col("beat"), F.col("version"), F.col("ts"))))


def event_report(indexed: DataFrame) -> DataFrame:
    """Per index and type: events, unparsed lines, first and last time."""
    return indexed.groupBy("index_name", "type").agg(
        F.count("*").alias("n_events"), F.count_if(~F.col("parsed")).alias("n_unparsed"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
