"""Motion energy: summed step lengths between close accelerometer samples.

Per user, across devices, samples are ordered by (ts_ns, device_address,
source_file, pos).  Each sample but the first forms a step with its
immediate predecessor; a step counts only when the gap is under half a
second, and its length is the Euclidean norm of the three axis changes,
stamped with the later sample's time.  Steps are summed over epoch-aligned
tumbling windows labelled by their end; a window is published only when it
holds more than its threshold of steps.

Plan shape: one hash exchange on (user_id, minute).  A sample in the last
half second of a minute is also copied into the next minute as context,
so every kept step finds its predecessor inside its own partition.  The
current-view aggregation, the lag window and both window aggregations
group by supersets of (user_id, minute) and so reuse that partitioning: no
further full shuffle, and a user with a huge history is spread over all
of its minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import floor_div, ns_to_ts, truncate_ts
from wearlytics.operators.store import current_view, write_order
from wearlytics.settings import ENERGY_1MIN, ENERGY_5S, MAX_STEP_GAP_NS, NS_PER_MIN, NS_PER_S

AXES = ["x_acm", "y_acm", "z_acm"]
PART_NS = NS_PER_MIN
STEP_ORDER = ["ts_ns", "device_address", "source_file", "pos"]


def partitioned_samples(acc: DataFrame, max_gap_ns: int = MAX_STEP_GAP_NS, seq: Column | None = None,
                        resolve: bool = True) -> DataFrame:
    """Complete current samples in (user_id, _part) partitions, with the
    previous minute's last ``max_gap_ns`` copied in as context.

    ``acc`` holds stored accelerometer writes; with ``resolve`` the current
    view (latest non-null write per field) is taken first, then samples
    with a null axis are dropped.
    """
    part = floor_div(F.col("ts_ns"), PART_NS)
    tail = F.pmod(F.col("ts_ns"), F.lit(PART_NS)) >= F.lit(PART_NS - max_gap_ns)
    parts = F.when(tail, F.array(part, part + 1)).otherwise(F.array(part))
    cols = ["user_id", "device_address", "ts", "ts_ns", *AXES, "source_file", "pos"]
    staged = acc.select(*cols, *([seq.alias("_seq")] if seq is not None else []), F.explode(parts).alias("_part"))
    staged = staged.repartition("user_id", "_part")
    if resolve:
        order = F.col("_seq") if seq is not None else write_order("source_file", "pos")
        staged = current_view(staged, AXES, key=["user_id", "_part", "device_address", "ts_ns"], seq=order)
    return staged.dropna(subset=AXES)


def steps_from_partitioned(samples: DataFrame, max_gap_ns: int = MAX_STEP_GAP_NS) -> DataFrame:
    """Kept steps of partitioned samples: user_id, _part, device_address,
    ts_ns, ts, gap_ns, step."""
    w = Window.partitionBy("user_id", "_part").orderBy(*STEP_ORDER)
    prev = {c: F.lag(c).over(w) for c in ["ts_ns", *AXES]}
    gap = F.col("ts_ns") - prev["ts_ns"]
    d = [F.col(a) - prev[a] for a in AXES]
    step = F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])
    s = samples.select("user_id", "_part", "device_address", "ts_ns", gap.alias("gap_ns"), step.alias("step"))
    own = floor_div(F.col("ts_ns"), PART_NS) == F.col("_part")
    return s.filter(own & (F.col("gap_ns") < F.lit(max_gap_ns))).withColumn("ts", ns_to_ts(F.col("ts_ns")))


def motion_steps(acc: DataFrame, max_gap_ns: int = MAX_STEP_GAP_NS, seq: Column | None = None) -> DataFrame:
    """One row per kept step: user_id, device_address, ts_ns, ts, gap_ns, step."""
    steps = steps_from_partitioned(partitioned_samples(acc, max_gap_ns, seq), max_gap_ns)
    return steps.select("user_id", "device_address", "ts_ns", "ts", "gap_ns", "step")


def energy_windows(acc: DataFrame, widths: Sequence[tuple[str, int, int]] = (ENERGY_5S, ENERGY_1MIN),
                   max_gap_ns: int = MAX_STEP_GAP_NS, seq: Column | None = None,
                   steps: DataFrame | None = None) -> DataFrame:
    """Published energy windows of every width: user_id, width, window_end,
    n_steps, energy.

    Steps are summed once at the finest width; coarser widths roll those
    partial sums up, so a window rejected at 5 s still counts towards its
    minute.  Widths must divide one minute or equal it, and be multiples
    of the finest width.
    """
    widths = sorted(widths, key=lambda w: w[1])
    base_ns = widths[0][1]
    for _, w_ns, _ in widths:
        if PART_NS % w_ns or w_ns % base_ns:
            raise ValueError(f"window width {w_ns} ns must divide one minute and be a multiple of {base_ns} ns")
    if steps is None:
        steps = steps_from_partitioned(partitioned_samples(acc, max_gap_ns, seq), max_gap_ns)
    base = steps.groupBy("user_id", "_part", floor_div(F.col("ts_ns"), base_ns).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("step").alias("_e"))
    specs = F.array(*[
        F.struct(F.lit(label).alias("width"),
                 ((floor_div(F.col("_b") * F.lit(base_ns), w_ns) + 1) * F.lit(w_ns)).alias("end_ns"),
                 F.lit(threshold).alias("threshold"))
        for label, w_ns, threshold in widths
    ])
    expanded = base.select("user_id", "_part", "_n", "_e", F.explode(specs).alias("w"))
    rolled = expanded.groupBy("user_id", "_part", F.col("w.width").alias("width"), F.col("w.end_ns").alias("end_ns")).agg(
        F.sum("_n").alias("n_steps"), F.sum("_e").alias("energy"), F.max("w.threshold").alias("_threshold"))
    return rolled.filter(F.col("n_steps") > F.col("_threshold")).select(
        "user_id", "width", F.timestamp_micros(F.call_function("div", F.col("end_ns"), F.lit(1000))).alias("window_end"),
        F.col("n_steps").cast("long").alias("n_steps"), "energy")


def motion_energy(acc: DataFrame, width=ENERGY_5S, max_gap_ns: int = MAX_STEP_GAP_NS,
                  seq: Column | None = None) -> DataFrame:
    """Published windows of one width: user_id, window_end, n_steps, energy.

    A window of 1 minute counts every step of the minute, including those
    of rejected 5-second windows."""
    label = width[0]
    widths = [ENERGY_5S, width] if width[1] % ENERGY_5S[1] == 0 and width != ENERGY_5S else [width]
    out = energy_windows(acc, widths, max_gap_ns, seq).filter(F.col("width") == label)
    return out.select("user_id", "window_end", "n_steps", "energy")


WIDTH_NS = {ENERGY_5S[0]: ENERGY_5S[1], ENERGY_1MIN[0]: ENERGY_1MIN[1]}


def window_start(width: Column, window_end: Column) -> Column:
    """Start of an energy window from its width label and end."""
    expr = None
    for label, w_ns in WIDTH_NS.items():
        us = F.lit(w_ns // 1000)
        val = F.timestamp_micros(F.unix_micros(window_end) - us)
        expr = F.when(width == label, val) if expr is None else expr.when(width == label, val)
    return expr


def first_point(current_acc: DataFrame, field: str = "x_acm") -> DataFrame:
    """Earliest point per user with ``field`` non-null (ties by device):
    user_id, first_ts, first_ts_ns, and the field's value."""
    pts = current_acc.filter(F.col(field).isNotNull())
    best = F.min_by(F.struct("ts", "ts_ns", field), F.struct("ts_ns", "device_address"))
    return pts.groupBy("user_id").agg(best.alias("_p")).select(
        "user_id", F.col("_p.ts").alias("first_ts"), F.col("_p.ts_ns").alias("first_ts_ns"), F.col(f"_p.{field}").alias(field))


def last_point(energy: DataFrame, width: str = ENERGY_5S[0]) -> DataFrame:
    """Latest stored window of ``width`` per user: user_id, last_ts, energy."""
    rows = energy.filter((F.col("width") == width) & F.col("energy").isNotNull())
    best = F.max_by(F.struct("window_end", "energy"), "window_end")
    return rows.groupBy("user_id").agg(best.alias("_p")).select(
        "user_id", F.col("_p.window_end").alias("last_ts"), F.col("_p.energy").alias("energy"))


def resume_points(current_acc: DataFrame, energy: DataFrame, as_of) -> DataFrame:
    """Where each user's energy must resume, as of ``as_of``.

    user_id, has_energy, resume_ts (last stored 5 s window end, else the
    first accelerometer point), backlog_days (whole days to ``as_of``), and
    restart_ts: the start of the minute holding the last stored window
    (the instant just before its end), else the minute of the first point.
    Users without accelerometer data are absent.
    """
    first = first_point(current_acc)
    last = last_point(energy)
    j = first.join(last, "user_id", "left")
    has = F.col("last_ts").isNotNull()
    resume = F.coalesce(F.col("last_ts"), F.col("first_ts"))
    as_of_col = F.lit(as_of).cast("timestamp")
    backlog = floor_div(F.unix_micros(as_of_col) - F.unix_micros(resume), 86_400_000_000)
    minute_us = 60_000_000
    before = F.timestamp_micros(F.unix_micros(resume) - F.lit(1))
    restart = F.when(has, truncate_ts(before, minute_us)).otherwise(truncate_ts(resume, minute_us))
    return j.select("user_id", has.alias("has_energy"), resume.alias("resume_ts"),
                    backlog.cast("long").alias("backlog_days"), restart.alias("restart_ts"))


def pending_samples(current_acc: DataFrame, resume: DataFrame, look_back_ns: int = MAX_STEP_GAP_NS) -> DataFrame:
    """Per user: from_ts = restart_ts - look-back, and the count, first and
    last ts of complete samples at or after it.

    Samples are pre-aggregated per (user, minute, last-half-second flag)
    before meeting the per-user resume table, so the join moves a few rows
    per minute, not every sample.  ``from_ts`` is minute-aligned minus
    the look-back, which keeps the buckets exact.
    """
    if PART_NS % look_back_ns:
        raise ValueError("look-back must divide one minute")
    pts = current_acc.dropna(subset=AXES)
    minute = floor_div(F.col("ts_ns"), PART_NS)
    tail = F.pmod(F.col("ts_ns"), F.lit(PART_NS)) >= F.lit(PART_NS - look_back_ns)
    buckets = pts.groupBy("user_id", minute.alias("_m"), tail.alias("_tail")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    r = resume.select("user_id", "restart_ts",
                      F.timestamp_micros(F.unix_micros("restart_ts") - F.lit(look_back_ns // 1000)).alias("from_ts"))
    restart_m = floor_div(F.unix_micros("restart_ts"), PART_NS // 1000)
    keep = (F.col("_m") >= restart_m) | ((F.col("_m") == restart_m - 1) & F.col("_tail"))
    hits = buckets.join(r, "user_id").filter(keep).groupBy("user_id").agg(
        F.sum("_n").alias("n_samples"), F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
    return r.join(hits, "user_id", "left").select(
        "user_id", "from_ts", F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
        "first_ts", "last_ts")
