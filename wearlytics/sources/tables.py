"""Readers for the stored tables of a platform folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers return plain DataFrames, so Catalyst pushes filters and column
pruning down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_signal(spark: SparkSession, tables_dir: str, signal: str) -> DataFrame:
    """Read a stored signal table by signal name (rr, accelerometer, gyroscope)."""
    from wearlytics.settings import SIGNAL_TABLES

    return load(spark, tables_dir, SIGNAL_TABLES[signal][0])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows that are expensive to process (whole upload files) over
    every core when the scan yields fewer partitions than the cluster has
    cores.  Large inputs already scan into many partitions and are left
    as they are, so their bodies are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
