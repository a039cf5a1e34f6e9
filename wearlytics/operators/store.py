"""The signal store: tagged points keyed by (user_id, device_address, ts_ns).

Writing a key again overwrites it field by field: the latest write of
each field wins and fields a write omits keep their earlier value.  On
Parquet the store is append-only (one folder per write batch) and the
current view resolves keys on read with one aggregation per key, which
Spark runs as a partial (map-side) plus final hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wearlytics.functions.timefmt import floor_div
from wearlytics.operators.sequence import with_rank
from wearlytics.settings import NS_PER_DAY, SIGNAL_TABLES, WRITE_BATCH_SIZE

KEY = ["user_id", "device_address", "ts_ns"]


def write_order(*cols: str) -> Column:
    """Write order of a row: greater means later."""
    return F.struct(*[F.col(c) for c in cols])


def current_view(points: DataFrame, value_cols: Sequence[str], key: Sequence[str] = KEY,
                 seq: Column | None = None, carry: Sequence[str] = ("ts", "source_file", "pos")) -> DataFrame:
    """One row per key: each value field from the latest write where it is
    non-null (null if never written), ``carry`` columns from the latest
    write.  ``seq`` orders writes (default: (source_file, pos)).

    Identical repeated rows tie on ``seq`` and agree on every field, so they
    count as one write; the result does not depend on row order.
    """
    seq = seq if seq is not None else write_order("source_file", "pos")
    staged = points.withColumn("_seq", seq)
    # ts is a function of ts_ns, so grouping by it changes nothing but lets
    # filters on ts pass the aggregation and reach the Parquet scan.
    group = list(key) + (["ts"] if "ts" in carry else [])
    aggs = [F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col("_seq"))).alias(v) for v in value_cols]
    aggs += [F.max_by(F.col(c), F.col("_seq")).alias(c) for c in carry if c != "ts"]
    view = staged.groupBy(*group).agg(*aggs)
    cols = list(key) + [c for c in carry if c == "ts"] + list(value_cols) + [c for c in carry if c != "ts"]
    return view.select(*cols)


def current_signal(points: DataFrame, signal: str, seq: Column | None = None) -> DataFrame:
    """Current view of a stored signal table (rr, accelerometer, gyroscope)
    with the table's column order."""
    fields = SIGNAL_TABLES[signal][1]
    view = current_view(points, fields, seq=seq)
    return view.select("user_id", "device_address", "ts", "ts_ns", *fields, "source_file", "pos")


def _sig(df: DataFrame, field: str) -> list[Column]:
    """A value as comparable columns; adding zero makes -0.0 equal 0.0."""
    v = F.col(field) + F.lit(0.0) if isinstance(df.schema[field].dataType, DoubleType) else F.col(field)
    return [v.isNull(), F.coalesce(v.cast("string"), F.lit(""))]


def point_overwrites(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (signal, user_id): distinct keys, keys written two or more times,
    and keys whose writes disagree on some value field (a null differs from
    any value).  ``tables`` maps a signal name to its stored points."""
    per_key = []
    for signal, df in tables.items():
        fields = SIGNAL_TABLES[signal][1]
        sig = F.struct(*[c for f in fields for c in _sig(df, f)])
        per_key.append(
            df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min(sig).alias("lo"), F.max(sig).alias("hi"))
            .select(F.lit(signal).alias("signal"), "user_id", "n", (F.col("lo") != F.col("hi")).alias("conflict"))
        )
    keys = per_key[0]
    for more in per_key[1:]:
        keys = keys.unionByName(more)
    return keys.groupBy("signal", "user_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("n") >= 2).alias("n_rewritten"),
        F.count_if(F.col("conflict")).alias("n_conflicting"),
    )


def assign_batches(points: DataFrame, size: int = WRITE_BATCH_SIZE, by: Sequence[str] = ("user_id",),
                   order: Sequence[str] = ("ts_ns", "device_address")) -> DataFrame:
    """Number each row's write chunk: per group, n rows in ``order`` split
    into k = ceil(n / size) consecutive chunks, the first n mod k holding
    one row more.  Adds ``chunk`` (int, from 0).

    Row positions come from per-day counts, so a user with a long history
    is ranked in parallel."""
    by = list(by)
    ranked = with_rank(points, by, order, floor_div(F.col("ts_ns"), NS_PER_DAY), name="_j")
    totals = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(totals, by)
    k = F.ceil(F.col("_n") / F.lit(size)).cast("long")
    q = F.call_function("div", F.col("_n"), k)
    rem = F.col("_n") - q * k
    big = rem * (q + 1)
    chunk = F.when(F.col("_j") < big, F.call_function("div", F.col("_j"), q + 1)) \
             .otherwise(rem + F.call_function("div", F.col("_j") - big, q))
    return j.withColumn("chunk", chunk.cast("int")).drop("_j", "_n")


def write_batches(current_rr: DataFrame, size: int = WRITE_BATCH_SIZE) -> DataFrame:
    """Write chunks of each user's heartbeat points: one row per (user_id,
    chunk) with n_rows and the first and last ts_ns."""
    return assign_batches(current_rr, size).groupBy("user_id", "chunk").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts_ns").alias("first_ts_ns"), F.max("ts_ns").alias("last_ts_ns"))


def append_batch(points: DataFrame, store_path: str, batch_id: str, sort_cols: Sequence[str] = ("user_id", "ts_ns")) -> str:
    """Write one batch of points into its own folder of the store.

    The folder is overwritten on a rerun, so replaying a batch changes
    nothing.  Rows are sorted within files for tight Parquet statistics.
    Returns the batch folder.
    """
    path = f"{store_path}/batch_id={batch_id}"
    points.sortWithinPartitions(*sort_cols).write.mode("overwrite").parquet(path)
    return path


def read_writes(spark: SparkSession, store_path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Every write in the store's batch folders, with its ``batch_id``.

    ``earlier`` holds writes from before the first batch, such as an imported
    table; their ``batch_id`` is empty.
    """
    writes = spark.read.parquet(store_path).withColumn("batch_id", F.col("batch_id").cast("string"))
    return writes if earlier is None else earlier.withColumn("batch_id", F.lit("")).unionByName(writes)


def batch_order() -> Column:
    """Write order across batches: by batch id, so ids should sort by time."""
    return write_order("batch_id", "source_file", "pos")


def scan_signal(current: DataFrame, user: str, as_of, start_offset, end_offset) -> DataFrame:
    """One user's points with as_of - start_offset < ts < as_of - end_offset
    (both bounds strict; offsets are ``datetime.timedelta``).  The bounds
    are literals, so the filter reaches the Parquet scan."""
    import datetime as _dt

    t = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    lo, hi = t - start_offset, t - end_offset
    return current.filter((F.col("user_id") == user) & (F.col("ts") > F.lit(lo)) & (F.col("ts") < F.lit(hi)))
