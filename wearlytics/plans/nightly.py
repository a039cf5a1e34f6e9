"""The nightly run: take in new uploads, then bring energy and daily figures up to date.

Everything lasts from run to run: the signal store with its ledger, the energy
store and a table of daily figures.  Each part notes how far it has come, so a
run does what is outstanding, whether that is one day's uploads or many, and a
stopped run is completed by the next.  Late files change figures of earlier
days; other days are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.timefmt import utc_date
from wearlytics.operators.quality import daily_user_report
from wearlytics.plans.energy_job import ENERGY_SCHEMA, ONE_DAY, refresh_energy
from wearlytics.plans.rebuild import FILES_PER_STEP, rebuild
from wearlytics.settings import ENERGY_5S, STORE_FIELDS
from wearlytics.sources.commits import DayTable
from wearlytics.sources.signal_store import signal_rows

FIGURES = ("user_id string, rr_values long, rr_outliers long, acc_samples long, acc_outliers long, gyro_samples long, "
           "energy_windows_5s long, first_run date, last_run date")


def read_daily_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and day with a point, and the landing days of the first and last files that wrote one."""
    names = [c.split()[0] for c in FIGURES.split(", ")]
    return DayTable(spark, f"{root}/figures", FIGURES).rows().select(names[0], "day", *names[1:])


def nightly_run(uploads: DataFrame, root: str, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Bring all stores under ``root`` up to date with (file_name, landed_at, body) rows; returns the daily figures.

    Uploads should be those of whole days that are over.
    """
    spark = uploads.sparkSession
    store = rebuild(uploads, root, files_per_step)
    refresh_energy(store, f"{root}/energy")
    figures = DayTable(spark, f"{root}/figures", FIGURES)
    touched = {r["day"] for r in store.summary(after=figures.state().get("appends", 0)).select("day").distinct().collect()}
    if touched:
        days = sorted(touched | {d + ONE_DAY for d in touched})  # a day's first energy window may start from the day before
        current = store.current(days=days)
        energy = DayTable(spark, f"{root}/energy", ENERGY_SCHEMA).rows(days).where(F.col("width") == ENERGY_5S[0])
        report = daily_user_report({signal: signal_rows(current, signal) for signal in STORE_FIELDS}, energy)
        runs = current.groupBy("user_id", "day").agg(utc_date(F.min("first_run")).alias("first_run"), utc_date(F.max("run")).alias("last_run"))
        figures.replace(report.join(runs, ["user_id", "day"]), days, appends=store.n_appends())
    return read_daily_figures(spark, root)
