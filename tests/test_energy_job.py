"""The incremental energy job against a full recomputation."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.operators.energy import energy_windows
from wearlytics.operators.store import current_signal
from wearlytics.plans import energy_job
from wearlytics.plans.energy_job import read_energy_store, recomputed_windows, refresh_energy
from wearlytics.sources.commits import FolderTable
from wearlytics.sources.signal_store import SignalStore, store_rows
from wearlytics.sources.tables import load


def rows(df):
    return sorted((r.user_id, r.width, r.window_end, r.n_steps, round(r.energy, 6)) for r in df.collect())


def test_late_files_are_caught_up_and_a_replay_changes_nothing(spark, sf001, tmp_path):
    store, root = SignalStore(spark, str(tmp_path / "points")), str(tmp_path / "energy")
    points = load(spark, sf001, "accelerometer")
    on_time = (F.col("ts") < "2026-03-16") & (F.pmod(F.xxhash64("source_file"), F.lit(4)) != 0)
    store.append(store_rows(points.where(on_time), "accelerometer"))
    assert rows(refresh_energy(store, root)) == rows(energy_windows(points.where(on_time)))

    store.append(store_rows(points.where(~on_time), "accelerometer"))
    store.compact()
    full = rows(energy_windows(points))
    assert full and rows(refresh_energy(store, root)) == full
    state = FolderTable(spark, root).state()
    assert rows(refresh_energy(store, root)) == full
    assert FolderTable(spark, root).state() == state


def test_a_stopped_run_is_not_seen_and_is_made_up_for(spark, sf001, tmp_path, monkeypatch):
    store, root = SignalStore(spark, str(tmp_path / "points")), str(tmp_path / "energy")
    points = load(spark, sf001, "accelerometer")
    early = F.col("ts") < "2026-03-10"
    store.append(store_rows(points.where(early), "accelerometer"))
    before = rows(refresh_energy(store, root))
    store.append(store_rows(points.where(~early), "accelerometer"))
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr(FolderTable, "publish", lambda *_: 1 / 0)
        refresh_energy(store, root)
    assert rows(read_energy_store(spark, root)) == before
    assert rows(refresh_energy(store, root)) == rows(energy_windows(points))


def test_a_run_reads_only_the_days_of_new_points(spark, sf001, tmp_path, monkeypatch):
    store, root = SignalStore(spark, str(tmp_path / "points")), str(tmp_path / "energy")
    points = load(spark, sf001, "accelerometer")
    day = points.agg(F.max(F.to_date("ts"))).first()[0]
    new = (F.to_date("ts") == F.lit(day)) & (F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0)
    store.append(store_rows(points.where(~new), "accelerometer"))
    refresh_energy(store, root)
    store.append(store_rows(points.where(new), "accelerometer"))
    read = []
    monkeypatch.setattr(energy_job, "recomputed_windows", lambda p, *a: (read.extend(DataFrame.inputFiles(p)), recomputed_windows(p, *a))[1])
    assert rows(refresh_energy(store, root)) == rows(energy_windows(points))
    opened = {f.split("day=")[1][:10] for f in read}
    assert opened and opened <= {str(day), str(day - energy_job.ONE_DAY)}


def test_steps_across_midnight(spark, sf001):
    points = load(spark, sf001, "accelerometer")
    days = spark.sql("select distinct user_id, date'2026-03-20' as day from values ('u0') as t(user_id)")
    start = F.col("window_end") - F.expr("case width when '5s' then interval 5 seconds else interval 1 minute end")
    want = energy_windows(points).where((F.col("user_id") == "u0") & (F.to_date(start) == "2026-03-20"))
    assert rows(recomputed_windows(current_signal(points, "accelerometer"), days)) == rows(want)
