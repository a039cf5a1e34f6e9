"""Named reports and jobs over the landed upload files of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.operators import uploads as up
from wearlytics.operators.decode import SAMPLE_COLUMNS, decode_samples as _decode
from wearlytics.operators.envelopes import read_envelopes as _read_envelopes
from wearlytics.operators.ledger import LEDGER_COLUMNS, classify_files, quarantine_report as _quarantine, write_ledger
from wearlytics.operators.store import batch_order, current_signal, read_writes
from wearlytics.operators.energy import energy_windows
from wearlytics.plans.ingest import (IngestPaths, as_store_rows, classify_batch, motion_points, rr_points, run_hourly,
                                     run_motion_job, run_rr_job)
from wearlytics.plans.nightly import nightly_run
from wearlytics.plans.rebuild import rebuild, rebuilt_points
from wearlytics.session import work_dir
from wearlytics.sources.tables import load, spread
from wearlytics.functions.timefmt import utc_date

FULL_BATCH = "all"


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load(spark, tables_dir, "upload_files"))


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file read whole as one envelope."""
    return _read_envelopes(_uploads(spark, tables_dir))


def file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ledger of every landed file (and the quarantined files
    whole) and return it."""
    root = work_dir(spark, "ledger")
    classified = classify_batch(_uploads(spark, tables_dir))
    write_ledger(classified, f"{root}/ledger", f"{root}/quarantine", FULL_BATCH)
    classified.unpersist()
    return spark.read.parquet(f"{root}/ledger/batch_id={FULL_BATCH}").select(*LEDGER_COLUMNS)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quarantined file holds back, and the sample that blocks it."""
    return _quarantine(classify_files(_uploads(spark, tables_dir)))


def decode_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed samples of every written upload file, before timestamp repair."""
    return _decode(classify_files(_uploads(spark, tables_dir))).select(*SAMPLE_COLUMNS)


def ingest_rr_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat job over all landed files; returns the stored batch."""
    return run_rr_job(_uploads(spark, tables_dir), IngestPaths(work_dir(spark, "ingest-rr")), FULL_BATCH)


def ingest_rr_files_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat job with the legacy beat-time rules of stored history."""
    return run_rr_job(_uploads(spark, tables_dir), IngestPaths(work_dir(spark, "ingest-rr-compat")), FULL_BATCH,
                      compat=True)


def ingest_motion_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion job over all landed files; returns the stored batch."""
    return run_motion_job(_uploads(spark, tables_dir), IngestPaths(work_dir(spark, "ingest-motion")), FULL_BATCH)


def hourly_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly run over all landed files, reported per type and outcome."""
    return run_hourly(_uploads(spark, tables_dir), IngestPaths(work_dir(spark, "hourly")), FULL_BATCH)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per landing hour and outcome."""
    return up.ingest_audit(classify_files(_uploads(spark, tables_dir)))


def files_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat file names grouped by user prefix."""
    return up.files_by_user(_uploads(spark, tables_dir))


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than once with identical bodies."""
    return up.duplicate_uploads(_uploads(spark, tables_dir))


def upload_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between a file's last sample and its landing."""
    return up.upload_latency(classify_files(_uploads(spark, tables_dir)))


def duplicate_timestamp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated recorded times per motion file."""
    return up.duplicate_timestamp_report(classify_files(_uploads(spark, tables_dir)))


def unique_motion_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion sample times made unique within each file."""
    pts = motion_points(classify_files(_uploads(spark, tables_dir)), keep=["recorded_ns"])
    return pts.select("source_file", "pos", "recorded_ns", "ts_ns")


def rr_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of continuous heartbeat timing per user and anchor day."""
    pts = rr_points(classify_files(_uploads(spark, tables_dir)), keep=["anchor_ns", "is_anchor"])
    day = utc_date(F.timestamp_micros(F.call_function("div", F.col("anchor_ns"), F.lit(1000))))
    return pts.groupBy("user_id", day.alias("day")).agg(
        F.count_if("is_anchor").alias("n_segments"), F.count(F.lit(1)).alias("n_samples"))


def merge_accelerometer(uploads: DataFrame, stored: DataFrame, paths: IngestPaths, batch_id: str) -> DataFrame:
    """Add the accelerometer points of landed files to the store under
    ``paths`` and return all writes, ``stored`` ones first.  Merging a batch
    again replaces it."""
    run_motion_job(uploads, paths, batch_id)
    return read_writes(uploads.sparkSession, paths.store["accelerometer"], stored)


def _merged_accelerometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_accelerometer(_uploads(spark, tables_dir), load(spark, tables_dir, "accelerometer"),
                               IngestPaths(work_dir(spark, "merge")), FULL_BATCH)


def merge_uploads_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accelerometer view after upserting the newly landed files."""
    return current_signal(_merged_accelerometer(spark, tables_dir), "accelerometer", seq=batch_order())


def energy_with_new_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy windows over the store after merging the newly landed files."""
    return energy_windows(_merged_accelerometer(spark, tables_dir), seq=batch_order())


def rebuild_signal_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All points of the store after taking in every landed file, run by run."""
    return rebuilt_points(rebuild(load(spark, tables_dir, "upload_files"), work_dir(spark, "rebuild")))


def nightly_platform_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's daily figures after nightly runs over all landed files: the backlog in one run, the newest day in another."""
    uploads, root = load(spark, tables_dir, "upload_files"), work_dir(spark, "nightly")
    newest = uploads.agg(F.date_trunc("day", F.max("landed_at"))).first()[0]
    if newest is not None:
        nightly_run(uploads.where(F.col("landed_at") < F.lit(newest)), root)
    return nightly_run(uploads, root)
