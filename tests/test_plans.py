"""Plan shape: no Python evaluation, pushed-down filters, one energy shuffle."""

import datetime as dt

import pytest

from wearlytics.operators.energy import energy_windows
from wearlytics.operators.store import current_signal, scan_signal
from wearlytics.plans import ingestion, operations, signals
from wearlytics.sources.tables import load


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module", [signals, operations])
def test_no_python_evaluation(spark, sf001, module):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            plan = plan_of(fn(spark, sf001))
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_upload_parsing_stays_in_the_jvm(spark, sf001):
    plan = plan_of(ingestion.decode_samples(spark, sf001))
    assert "EvalPython" not in plan


@pytest.mark.parametrize("report", [ingestion.decode_samples, ingestion.upload_latency])
def test_uploads_are_parsed_once(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") == 1


def test_scan_filters_reach_parquet(spark, sf001):
    cur = current_signal(load(spark, sf001, "accelerometer"), "accelerometer")
    as_of = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)
    plan = plan_of(scan_signal(cur, "u0", as_of, dt.timedelta(days=14), dt.timedelta(days=7)))
    pushed = [line for line in plan.split("\n") if "FileScan" in line][0].split("PushedFilters: ")[1]
    assert "EqualTo(user_id,u0)" in pushed and "GreaterThan(ts," in pushed


def test_energy_has_one_exchange_and_prunes_columns(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(energy_windows(load(spark, sf001, "accelerometer")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "sensibility" not in plan.split("FileScan")[1].split("\n")[0]
