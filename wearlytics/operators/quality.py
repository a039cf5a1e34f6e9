"""Data-quality rollups over current signal points.

Daily coverage counts, out-of-range (outlier) counts and rates, and per
user-day reports.  Each rollup is a grouped aggregation with partial
(map-side) aggregation, so a user holding most of the rows is combined
locally before any shuffle.  Rollups over several fields compute all of
them in one pass and unpivot the small result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.ranges import out_of_range
from wearlytics.functions.timefmt import bucket_start_ns, floor_div, ns_to_ts, utc_date
from wearlytics.operators.sequence import with_previous
from wearlytics.settings import HRV_WINDOW_NS, MAX_STEP_GAP_NS, NS_PER_DAY, RANGES, RR_MAX_GAP_NS

NUMERIC_FIELDS = {signal: [f for f, _, _ in rules] for signal, rules in RANGES.items()}


def _stack(df: DataFrame, ids: Sequence[str], fields: Sequence[str], suffixes: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Unpivot per-field column groups ``<field><suffix>`` into rows with a
    ``field`` column and one column per suffix."""
    structs = [F.struct(F.lit(f).alias("field"), *[F.col(f + s).alias(n) for s, n in zip(suffixes, names)])
               for f in fields]
    return df.select(*ids, F.explode(F.array(*structs)).alias("_r")).select(*ids, "_r.*")


def daily_field_counts(current: dict[str, DataFrame]) -> DataFrame:
    """Non-null values per (user_id, day, field) for every numeric signal
    field; rows only where n > 0."""
    out = None
    for signal, df in current.items():
        fields = NUMERIC_FIELDS[signal]
        daily = df.groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
            *[F.count(f).alias(f + "_n") for f in fields])
        rows = _stack(daily, ["user_id", "day"], fields, ["_n"], ["n"]).filter(F.col("n") > 0)
        out = rows if out is None else out.unionByName(rows)
    return out.select("user_id", "day", "field", F.col("n").cast("long").alias("n"))


def daily_outlier_rates(current: dict[str, DataFrame]) -> DataFrame:
    """Per (user_id, day, field) with a value: n_values, n_outliers and
    their share."""
    out = None
    for signal, df in current.items():
        aggs = []
        for f, lo, hi in RANGES[signal]:
            aggs += [F.count(f).alias(f + "_n"), F.count_if(out_of_range(F.col(f), lo, hi)).alias(f + "_o")]
        daily = df.groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(*aggs)
        rows = _stack(daily, ["user_id", "day"], NUMERIC_FIELDS[signal], ["_n", "_o"], ["n_values", "n_outliers"])
        rows = rows.filter(F.col("n_values") > 0)
        out = rows if out is None else out.unionByName(rows)
    return out.select("user_id", "day", "field", F.col("n_values").cast("long"), F.col("n_outliers").cast("long"),
                      (F.col("n_outliers") / F.col("n_values")).cast("double").alias("share"))


def outlier_totals_rr(current_rr: DataFrame) -> DataFrame:
    """All-time heartbeat outliers per user; users with none are absent."""
    (f, lo, hi), = RANGES["rr"]
    return current_rr.filter(out_of_range(F.col(f), lo, hi)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_outliers"))


def outlier_totals_accelerometer(current_acc: DataFrame) -> DataFrame:
    """All-time outliers per user and axis; a zero count is null and users
    with no outlier on any axis are absent."""
    names = {"x_acm": "x_outliers", "y_acm": "y_outliers", "z_acm": "z_outliers"}
    aggs = [F.count_if(out_of_range(F.col(f), lo, hi)).alias(names[f]) for f, lo, hi in RANGES["accelerometer"]]
    t = current_acc.groupBy("user_id").agg(*aggs)
    t = t.filter(" + ".join(names.values()) + " > 0")
    return t.select("user_id", *[F.nullif(F.col(n), F.lit(0)).alias(n) for n in names.values()])


def outlier_summary(current_rr: DataFrame, current_acc: DataFrame) -> DataFrame:
    """Heartbeat and accelerometer outlier totals side by side per user
    (full merge; a missing total is null)."""
    rr = outlier_totals_rr(current_rr).withColumnRenamed("n_outliers", "rr_outliers")
    acc = outlier_totals_accelerometer(current_acc).select(
        "user_id", F.col("x_outliers").alias("x_acm_outliers"), F.col("y_outliers").alias("y_acm_outliers"),
        F.col("z_outliers").alias("z_acm_outliers"))
    return rr.join(acc, "user_id", "full").select(
        "user_id", "rr_outliers", "x_acm_outliers", "y_acm_outliers", "z_acm_outliers")


def out_of_range_samples(current: dict[str, DataFrame]) -> DataFrame:
    """Every stored value strictly outside its range, one row per point and
    field: signal, user_id, device_address, ts_ns, ts, field, value."""
    out = None
    for signal, df in current.items():
        structs = [F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"),
                            out_of_range(F.col(f), lo, hi).alias("bad"))
                   for f, lo, hi in RANGES[signal]]
        rows = df.select(F.lit(signal).alias("signal"), "user_id", "device_address", "ts_ns", "ts",
                         F.explode(F.array(*structs)).alias("_r")).filter(F.col("_r.bad"))
        rows = rows.select("signal", "user_id", "device_address", "ts_ns", "ts", "_r.field", "_r.value")
        out = rows if out is None else out.unionByName(rows)
    return out


def daily_outliers(current: DataFrame, signal: str, start, end) -> DataFrame:
    """Outliers per (user_id, field, day) over [start, end] (inclusive), with
    every day of the range present (0 when none) for each (user, field)
    that has at least one outlier in the range."""
    start_c, end_c = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    pts = current.filter((F.col("ts") >= start_c) & (F.col("ts") <= end_c))
    rules = RANGES[signal]
    daily = pts.groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
        *[F.count_if(out_of_range(F.col(f), lo, hi)).alias(f + "_o") for f, lo, hi in rules])
    counts = _stack(daily, ["user_id", "day"], [f for f, _, _ in rules], ["_o"], ["n_outliers"]) \
        .filter(F.col("n_outliers") > 0)
    by_day = counts.groupBy("user_id", "field").agg(F.map_from_entries(F.collect_list(F.struct("day", "n_outliers"))).alias("found"))
    days = F.sequence(utc_date(start_c), utc_date(end_c))
    return by_day.select("user_id", "field", "found", F.explode(days).alias("day")).select(
        "user_id", "field", "day", F.coalesce(F.try_element_at("found", F.col("day")), F.lit(0)).cast("long").alias("n_outliers"))


def all_daily_outliers(current: dict[str, DataFrame], start, end) -> DataFrame:
    """``daily_outliers`` of every signal over one range of times."""
    return reduce(DataFrame.unionByName, [daily_outliers(df, signal, start, end) for signal, df in current.items()])


def heart_rate_variability(current_rr: DataFrame, width_ns: int = HRV_WINDOW_NS) -> DataFrame:
    """Short-term heart-rate variability per user, device and window.

    Beats within the plausible range count.  ``rmssd_ms`` compares successive
    ones: neighbours in time less than three seconds apart, without an
    implausible or missing interval between them.  A pair belongs to the
    window of its later beat.
    """
    (rr, low, high), = RANGES["rr"]
    points = current_rr.select("user_id", "device_address", "ts_ns", rr)
    p = with_previous(points, ["user_id", "device_address"], ["ts_ns"], floor_div(F.col("ts_ns"), NS_PER_DAY), ["ts_ns", rr])
    valid = F.col(rr).between(low, high)
    pair = valid & F.col(f"prev_{rr}").between(low, high) & (F.col("ts_ns") - F.col("prev_ts_ns") < RR_MAX_GAP_NS)
    beat, change = F.when(valid, F.col(rr)), F.when(pair, F.col(rr) - F.col(f"prev_{rr}"))
    window = ns_to_ts(bucket_start_ns(F.col("ts_ns"), width_ns)).alias("window_start")
    return p.groupBy("user_id", "device_address", window).agg(
        F.count(beat).alias("n_beats"), F.avg(beat).alias("mean_rr_ms"), F.stddev_samp(beat).alias("sdnn_ms"),
        F.count(change).alias("n_pairs"), F.sqrt(F.avg(change * change)).alias("rmssd_ms")).where("n_beats > 0")


def daily_user_report(current: dict[str, DataFrame], energy_5s: DataFrame) -> DataFrame:
    """One row per (user_id, day) with any current point: coverage,
    out-of-range counts and published 5 s energy windows."""
    cols = ["rr_values", "rr_outliers", "acc_samples", "acc_outliers", "gyro_samples", "energy_windows_5s"]
    zero = {c: F.lit(0).cast("long") for c in cols}
    parts = []
    (f, lo, hi), = RANGES["rr"]
    rr = current["rr"].groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(f).alias("rr_values"), F.count_if(out_of_range(F.col(f), lo, hi)).alias("rr_outliers"))
    parts.append(rr)
    acc_rules = RANGES["accelerometer"]
    complete = F.col("x_acm").isNotNull() & F.col("y_acm").isNotNull() & F.col("z_acm").isNotNull()
    any_bad = None
    for f, lo, hi in acc_rules:
        c = F.coalesce(out_of_range(F.col(f), lo, hi), F.lit(False))
        any_bad = c if any_bad is None else (any_bad | c)
    acc = current["accelerometer"].groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count_if(complete).alias("acc_samples"), F.count_if(any_bad).alias("acc_outliers"))
    parts.append(acc)
    g_complete = F.col("x_gyro").isNotNull() & F.col("y_gyro").isNotNull() & F.col("z_gyro").isNotNull()
    gyro = current["gyroscope"].groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count_if(g_complete).alias("gyro_samples"))
    parts.append(gyro)
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(5_000_000))
    en = energy_5s.groupBy("user_id", utc_date(start).alias("day")).agg(F.count(F.lit(1)).alias("energy_windows_5s"))
    parts.append(en)
    merged = None
    for p in parts:
        filled = p.select("user_id", "day", *[(F.col(c).cast("long") if c in p.columns else zero[c]).alias(c) for c in cols])
        merged = filled if merged is None else merged.unionByName(filled)
    # Energy windows come from accelerometer points, so their days are
    # already days with points: a union and one aggregation merge all.
    return merged.groupBy("user_id", "day").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def list_users(*tables: DataFrame) -> DataFrame:
    """Distinct user_id over the given tables, compared exactly."""
    out = None
    for t in tables:
        u = t.select("user_id").distinct()
        out = u if out is None else out.unionByName(u)
    return out.distinct()


def device_inventory(current: dict[str, DataFrame]) -> DataFrame:
    """Per (user_id, device_address): the signals it has points in (sorted),
    its point count, and first and last ts."""
    out = None
    for signal, df in current.items():
        g = df.groupBy("user_id", "device_address").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")) \
            .withColumn("signal", F.lit(signal))
        out = g if out is None else out.unionByName(g)
    return out.groupBy("user_id", "device_address").agg(
        F.sort_array(F.collect_set("signal")).alias("signals"), F.sum("n").cast("long").alias("n_points"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def sensor_gaps(current_acc: DataFrame, min_gap_ns: int = MAX_STEP_GAP_NS) -> DataFrame:
    """Dropouts: consecutive points of a (user_id, device_address), in ts_ns
    order, at least ``min_gap_ns`` apart."""
    pts = current_acc.select("user_id", "device_address", "ts_ns")
    prev = with_previous(pts, ["user_id", "device_address"], ["ts_ns"], floor_div(F.col("ts_ns"), NS_PER_DAY), ["ts_ns"])
    gaps = prev.filter(F.col("ts_ns") - F.col("prev_ts_ns") >= F.lit(min_gap_ns))
    return gaps.select("user_id", "device_address", F.col("prev_ts_ns").alias("gap_start_ns"),
                       F.col("ts_ns").alias("gap_end_ns"), ns_to_ts(F.col("prev_ts_ns")).alias("gap_start"),
                       ns_to_ts(F.col("ts_ns")).alias("gap_end"),
                       (F.col("ts_ns") - F.col("prev_ts_ns")).alias("gap_ns"))


def daily_wear_time(steps: DataFrame) -> DataFrame:
    """Per (user_id, day of the step): kept steps and the seconds they cover."""
    return steps.groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_steps"), (F.sum("gap_ns") / F.lit(1e9)).cast("double").alias("wear_seconds"))


def daily_energy_totals(energy: DataFrame) -> DataFrame:
    """Per (user_id, day of the window start): count and sum of published
    windows of each width (0 when none)."""
    from wearlytics.operators.energy import window_start

    e = energy.withColumn("day", utc_date(window_start(F.col("width"), F.col("window_end"))))
    is5, is1 = F.col("width") == "5s", F.col("width") == "1min"
    return e.groupBy("user_id", "day").agg(
        F.count_if(is5).alias("n_windows_5s"), F.coalesce(F.sum(F.when(is5, F.col("energy"))), F.lit(0.0)).alias("energy_5s"),
        F.count_if(is1).alias("n_windows_1min"), F.coalesce(F.sum(F.when(is1, F.col("energy"))), F.lit(0.0)).alias("energy_1min"))
