"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearlytics.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The white space that separates words: space and the control characters 9 to 13.
SPACE_CHARS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table as (doc_id, text)."""
    return table(spark, tables_dir, "documents").select("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and read
    it back: later uses neither repeat its work nor depend on its executors."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def digest_pair(value: Column) -> list[Column]:
    """128 bits of hash as two longs: equal for equal values, and for all
    practical purposes only for them."""
    return [F.xxhash64(value).alias("key_a"), F.xxhash64(F.lit(7), value).alias("key_b")]


def gapless(df: DataFrame, group: list[str], order: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are numbered inside hash buckets of ``order`` and shifted by the size
    of the earlier buckets, so a group holding most rows is still numbered by
    many tasks.  ``df`` is read twice: pass a stored table.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    key = [*group, "_bucket"]
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_n"))
    sizes = sizes.select(*key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return rows.join(sizes, key).withColumn(name, (F.col("_before") + inside).cast("long")).drop("_bucket", "_before")
