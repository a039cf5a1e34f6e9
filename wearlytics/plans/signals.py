"""Named reports over the stored signal tables of a folder.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.operators import energy as en
from wearlytics.operators import quality as q
from wearlytics.operators.store import current_signal, point_overwrites as _overwrites, write_batches as _batches
from wearlytics.settings import ENERGY_1MIN, ENERGY_5S
from wearlytics.sources.tables import load, load_signal


def _current(spark: SparkSession, tables_dir: str, signal: str) -> DataFrame:
    return current_signal(load_signal(spark, tables_dir, signal), signal)


def _all_current(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s: _current(spark, tables_dir, s) for s in ("rr", "accelerometer", "gyroscope")}


def current_accelerometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accelerometer points: one per key, latest non-null per field."""
    return _current(spark, tables_dir, "accelerometer")


def current_gyroscope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current gyroscope points."""
    return _current(spark, tables_dir, "gyroscope")


def current_rr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current heartbeat points."""
    return _current(spark, tables_dir, "rr")


def point_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often points were written more than once, and disagreed, per signal and user."""
    return _overwrites({s: load_signal(spark, tables_dir, s) for s in ("accelerometer", "gyroscope", "rr")})


def write_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced write chunks of at most 5000 heartbeat points per user."""
    return _batches(_current(spark, tables_dir, "rr"))


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user known to the signal store."""
    return q.list_users(*[load_signal(spark, tables_dir, s) for s in ("accelerometer", "gyroscope", "rr")])


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per user, their signals, point counts and first and last times."""
    return q.device_inventory(_all_current(spark, tables_dir))


def daily_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily non-null counts per user and signal field."""
    return q.daily_field_counts(_all_current(spark, tables_dir))


def daily_outlier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of out-of-range values per user and field."""
    return q.daily_outlier_rates(_all_current(spark, tables_dir))


def outlier_totals_rr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time heartbeat outliers per user."""
    return q.outlier_totals_rr(_current(spark, tables_dir, "rr"))


def outlier_totals_accelerometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time accelerometer outliers per user and axis."""
    return q.outlier_totals_accelerometer(_current(spark, tables_dir, "accelerometer"))


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat and accelerometer outlier totals side by side."""
    return q.outlier_summary(_current(spark, tables_dir, "rr"), _current(spark, tables_dir, "accelerometer"))


def heart_rate_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-rate variability per user and device over 5-minute windows."""
    return q.heart_rate_variability(_current(spark, tables_dir, "rr"))


def out_of_range_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored value outside its plausible range."""
    return q.out_of_range_samples(_all_current(spark, tables_dir))


def daily_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily coverage, outliers and activity per user."""
    acc = load_signal(spark, tables_dir, "accelerometer")
    return q.daily_user_report(_all_current(spark, tables_dir), en.motion_energy(acc, ENERGY_5S))


def motion_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample motion steps under half a second."""
    return en.motion_steps(load_signal(spark, tables_dir, "accelerometer"))


def motion_energy_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion energy over 5-second windows with more than 200 steps."""
    return en.motion_energy(load_signal(spark, tables_dir, "accelerometer"), ENERGY_5S)


def motion_energy_1min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion energy over 1-minute windows with more than 2000 steps."""
    return en.motion_energy(load_signal(spark, tables_dir, "accelerometer"), ENERGY_1MIN)


def energy_both_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published 5-second and 1-minute energy windows in one pass."""
    return en.energy_windows(load_signal(spark, tables_dir, "accelerometer"))


def daily_energy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and sum of published energy windows per user."""
    return q.daily_energy_totals(energy_both_widths(spark, tables_dir))


def daily_wear_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily seconds covered by close accelerometer samples per user."""
    return q.daily_wear_time(motion_steps(spark, tables_dir))


def sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accelerometer dropouts of half a second or more per user and device."""
    return q.sensor_gaps(_current(spark, tables_dir, "accelerometer"))


def first_motion_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest accelerometer point per user."""
    return en.first_point(_current(spark, tables_dir, "accelerometer"))
