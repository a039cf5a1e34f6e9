"""The lasting store: runs, late and repeated writes, compaction, stops, and reads of single days."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from wearlytics.operators.store import current_signal
from wearlytics.plans import rebuild as rb
from wearlytics.sources.signal_store import SignalStore, signal_rows, store_rows
from wearlytics.sources.tables import load_signal

START = dt.datetime(2026, 3, 2, 22, 50, tzinfo=dt.timezone.utc)
NUDGE = 123456


def upload(kind, user, minute, samples, name=None):
    body = json.dumps({"type": kind, "user": user, "device_address": "d1", "data": samples})
    landed = START + dt.timedelta(minutes=minute)
    return name or f"{user}_{kind}_{minute:04d}.json", landed, body


def made_up_uploads():
    """Invented files: runs of several files, keys written again by later runs, short samples, copies and a broken file."""
    rng = random.Random(8)
    files = []
    for minute in range(0, 300, 20):
        start = START + dt.timedelta(minutes=minute // 60 * 45, seconds=rng.randrange(3))
        times = [(start + dt.timedelta(milliseconds=700 * i + rng.choice([0, 0, 5000]))).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] for i in range(12)]
        files.append(upload("RrInterval", "u1", minute, [f"{t} {rng.randrange(600, 900)}" for t in times]))
        acc = [f"{t[:-4]} {rng.random():.2f} 0.5 1 4G" for t in times]  # whole seconds, so times repeat
        acc[3] = acc[3].split(" ")[0] + " 0.25"
        files.append(upload("MotionAccelerometer", "u2", minute, acc))
        files.append(upload("MotionGyroscope", "u1", minute, [f"{times[0]} 1 2 3"]))
    files.append(("copy.json", START + dt.timedelta(minutes=290), files[1][2]))
    files.append(upload("MotionGyroscope", "u1", 30, ["yesterday 1 2 3"], "broken.json"))
    return files


def expected_points(files):
    """Every run's writes in order, key by key, by the rules as loops."""
    def ns(text):
        return int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000 + 0.5) * 1_000_000

    writes = []
    runs = {}
    for name, landed, body in files:
        runs.setdefault(landed.replace(minute=0, second=0), []).append((name, json.loads(body)))
    for run, found in sorted(runs.items()):
        chain = {}
        for name, env in sorted(found, key=lambda f: f[0]):
            samples = [s.split(" ") for s in env["data"]]
            if name == "broken.json":
                continue
            if env["type"] == "RrInterval":
                for pos, (t, r) in enumerate(samples):
                    t, last = ns(t), chain.get(env["user"])
                    c = last[1] + int(r) * 1_000_000 if last and 0 <= t - last[0] < 3_000_000_000 else t
                    chain[env["user"]] = (t, c)
                    writes.append((run, name, pos, ("rr", env["user"], c), {"rr_ms": float(r)}))
                continue
            taken = {}
            for t, pos in sorted((ns(s[0]), pos) for pos, s in enumerate(samples)):
                fixed = max(t, taken.get(t % NUDGE, -NUDGE) + NUDGE)
                taken[t % NUDGE] = fixed
                s = samples[pos] + [None] * 5
                values = {a: float(v) for a, v in zip("xyz", s[1:4]) if v is not None}
                kind = "accelerometer" if env["type"] == "MotionAccelerometer" else "gyroscope"
                if kind == "accelerometer" and s[4]:
                    values["sensibility"] = s[4]
                writes.append((run, name, pos, (kind, env["user"], fixed), values))
    points = {}
    for run, name, pos, key, values in sorted(writes, key=lambda w: w[:3]):
        point = points.setdefault(key, {"first_run": run})
        point.update(values, source_file=name, pos=pos, last_run=run)
    return points


def as_points(df):
    return {(r.kind, r.user_id, r.ts_ns): {c: v for c, v in r.asDict().items() if v is not None and c not in ("kind", "user_id", "ts_ns", "device_address", "ts")}
            for r in df.select("*").collect()}


def utc(points):
    return {k: {c: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for c, v in p.items()}
            for k, p in points.items()}


def test_rebuild_run_by_run(spark, tmp_path, monkeypatch):
    files = made_up_uploads()
    uploads = spark.createDataFrame(files[::-1], "file_name string, landed_at timestamp, body string")
    root = str(tmp_path / "store")

    # The rebuild is stopped when the second step has stored its points, but not its ledger.
    calls, write_ledger = [], rb.write_ledger

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        write_ledger(*args)

    monkeypatch.setattr(rb, "write_ledger", stopped)
    with pytest.raises(KeyboardInterrupt):
        rb.rebuild(uploads, root, files_per_step=20)
    store = rb.rebuild(uploads, root, files_per_step=20)
    want = utc(expected_points(files))
    assert len(calls) > 3 and utc(as_points(rb.rebuilt_points(store))) == want
    assert spark.read.parquet(f"{root}/ledger").count() == len(files)
    assert [r.file_name for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["broken.json"]

    n = len(calls)
    rb.rebuild(uploads, root)
    assert len(calls) == n  # nothing left to do
    store.compact()
    rb.rebuild(uploads, root, again=True)
    assert utc(as_points(rb.rebuilt_points(store))) == want


def writes_of(spark, tables, signal, share, rest=False):
    chosen = F.pmod(F.xxhash64("source_file", "pos"), F.lit(10)) < share
    return store_rows(load_signal(spark, tables, signal).where(~chosen if rest else chosen), signal)


def test_compaction_changes_no_point(spark, sf001, tmp_path):
    store = SignalStore(spark, str(tmp_path / "store"))
    want = sorted(map(str, current_signal(load_signal(spark, sf001, "accelerometer"), "accelerometer").collect()))
    store.append(writes_of(spark, sf001, "accelerometer", 5))
    store.append(writes_of(spark, sf001, "accelerometer", 2))  # some writes come twice
    store.compact()
    store.append(writes_of(spark, sf001, "accelerometer", 5, rest=True))

    def points():
        return sorted(map(str, signal_rows(store.current(), "accelerometer").collect()))

    assert points() == want
    written, store._write = store._write, lambda rows, commit: (written(rows, commit), 1 / 0)  # stopped before the switch
    with pytest.raises(ZeroDivisionError):
        store.compact()
    assert points() == want
    store._write = written
    store.compact()
    assert points() == want
    n = len(store.points._versions())
    store.compact()
    assert len(store.points._versions()) == n  # each day is one folder already


def test_a_week_opens_only_its_days(spark, sf001, tmp_path):
    store = SignalStore(spark, str(tmp_path / "store"))
    week = [dt.date(2026, 3, 9) + dt.timedelta(days=i) for i in range(7)]
    for signal in ("rr", "gyroscope"):
        store.append(writes_of(spark, sf001, signal, 10))
    results = []
    for _ in range(2):
        view = store.current("rr", week)
        opened = {f.split("signal=")[1].rsplit("/", 1)[0] for f in view.inputFiles()}
        assert opened and opened <= {f"rr/day={d}" for d in week}
        results.append(sorted(map(str, view.collect())))
        store.append(writes_of(spark, sf001, "rr", 3))
        store.compact()
    assert results[0] and results[0] == results[1]
    assert store.summary(after=2).select("signal").distinct().collect() == [("rr",)]


def test_empty_appends_and_new_stores(spark, tmp_path):
    store = SignalStore(spark, str(tmp_path / "store"))
    assert store.current().count() == 0 and store.summary().count() == 0
    store.append(store_rows(spark.createDataFrame([], "user_id string, device_address string, ts_ns long, rr_ms double, source_file string, pos int"), "rr"))
    store.compact()
    assert store.current().count() == 0


def test_merged_days_move_once_and_are_read_as_they_are(spark, tmp_path, monkeypatch):
    """Compaction deals writes out by their number; readers group only the days that had appends since."""
    monkeypatch.setattr("wearlytics.sources.signal_store.ROWS_PER_TASK", 10)
    store = SignalStore(spark, str(tmp_path / "store"))
    # Invented writes: 200 points on two days, half of them written twice.
    points = spark.range(300).selectExpr("'u' as user_id", "'d' as device_address", "1772400000000000000 + id % 200 * 864000000000 as ts_ns",
                                         "cast(id as double) as rr_ms", "concat('f', id div 100) as source_file", "cast(id % 100 as int) as pos")
    for part in ("id < 150", "id >= 150"):
        store.append(store_rows(points.withColumn("id", F.col("rr_ms")).where(part), "rr"))
    want = sorted((r.ts_ns, r.rr_ms) for r in store.current().collect())
    assert len(want) == 200 and sum(v for _, v in want) == sum(range(100, 300))

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert shuffles(store.current()) > 0
    store.compact()
    current = store.current()
    assert shuffles(current) == 0 and sorted((r.ts_ns, r.rr_ms) for r in current.collect()) == want
    assert current.select(F.input_file_name()).distinct().count() >= 20
    store.append(store_rows(points.where("rr_ms = 299").withColumn("rr_ms", F.lit(1.0)).withColumn("source_file", F.lit("g")), "rr"))
    assert shuffles(store.current()) > 0
    assert sorted(r.rr_ms for r in store.current().collect()) == sorted([v for _, v in want if v != 299] + [1.0])
