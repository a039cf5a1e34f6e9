"""File ledger: every landed file is written or quarantined, as a whole.

A file is written when it is readable, declares string ``type``, ``user``
and ``device_address`` and a ``data`` array of strings, has a known type,
and every sample is well formed.  One bad sample quarantines the whole
file.  The first failing check names the reason: ``unreadable``,
``missing_field``, ``unknown_type`` or ``bad_sample``.

Sample checks run inside each file's row with higher-order array
functions, so classifying files needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.numeric import is_decimal, to_double
from wearlytics.functions.timefmt import iso_to_ns
from wearlytics.operators.envelopes import computed_once, parse_envelopes
from wearlytics.settings import SAMPLE_TOKENS


# Heartbeat intervals from here on (some 30 years) are no intervals, and their sums would not fit a long of nanoseconds.
MAX_INTERVAL_MS = 1e12


def _sample_ok(sample: Column, n_max: int, exact: bool, free_last: bool) -> Column:
    toks = F.split(sample, " ", -1)
    n = F.size(toks)
    ok = (n == n_max) if exact else (n <= n_max)
    ok = ok & iso_to_ns(F.get(toks, 0)).isNotNull()
    for i in range(1, n_max):
        if free_last and i == n_max - 1:
            continue
        ok = ok & ((n <= i) | is_decimal(F.get(toks, i)))
    if exact:
        ok = ok & (F.abs(to_double(F.get(toks, 1))) < MAX_INTERVAL_MS)
    return F.coalesce(ok, F.lit(False))


def sample_ok(sample: Column, env_type: str) -> Column:
    """True when one sample string is well formed for envelope type
    ``env_type``.

    Tokens are split on single spaces, empty tokens included.  The first is
    the recorded time; the others are decimal numbers, except the
    accelerometer's fifth (sensibility).  A motion sample may be shorter
    than full length (missing values are null); heartbeat samples need
    exactly two tokens.  The check reads only the sample itself, so it is
    evaluated per element without touching the file's other columns.
    """
    n_max = SAMPLE_TOKENS[env_type]
    return _sample_ok(sample, n_max, exact=env_type == "RrInterval", free_last=env_type == "MotionAccelerometer")


def _checker(env_type: str):
    return lambda s: sample_ok(s, env_type)


def _is_full(n_full: int):
    return lambda s: F.size(F.split(s, " ", -1)) == n_full


def ledger_columns(env_type: Column, user: Column, device: Column, data: Column, readable: Column) -> dict[str, Column]:
    """status, reason and n_rows for a parsed envelope."""
    fields_ok = user.isNotNull() & device.isNotNull() & env_type.isNotNull() & data.isNotNull()
    known = env_type.isin(*SAMPLE_TOKENS)
    samples_ok = None
    for name, n_full in SAMPLE_TOKENS.items():
        all_ok = F.forall(data, _checker(name))
        if name != "RrInterval":
            all_ok = all_ok & ((F.size(data) == 0) | F.exists(data, _is_full(n_full)))
        samples_ok = F.when(env_type == name, all_ok) if samples_ok is None else samples_ok.when(env_type == name, all_ok)
    reason = (
        F.when(~readable, F.lit("unreadable"))
        .when(~fields_ok, F.lit("missing_field"))
        .when(~known, F.lit("unknown_type"))
        .when(~samples_ok, F.lit("bad_sample"))
    )
    status = F.when(reason.isNull(), F.lit("written")).otherwise(F.lit("quarantined"))
    n_rows = F.when(reason.isNull(), F.size(data)).otherwise(F.lit(0)).cast("long")
    return {"status": status, "reason": reason, "n_rows": n_rows}


def classify_files(uploads: DataFrame) -> DataFrame:
    """Parsed envelopes of (file_name, landed_at, body) rows with status,
    reason and n_rows added.  Written files keep their ``data`` array for
    decoding."""
    env = parse_envelopes(uploads)
    cols = ledger_columns(F.col("type"), F.col("user_id"), F.col("device_address"), F.col("data"), F.col("readable"))
    return computed_once(env, cols)


LEDGER_COLUMNS = ["file_name", "status", "reason", "type", "user_id", "n_rows"]


def file_ledger(uploads: DataFrame) -> DataFrame:
    """One ledger row per landed file: file_name, status, reason, type,
    user_id, n_rows (sample count when written, else 0)."""
    return classify_files(uploads).select(*LEDGER_COLUMNS)


def quarantine_report(classified: DataFrame) -> DataFrame:
    """What each quarantined file holds back, and the first sample that blocks it.

    ``n_samples``, ``n_bad``, ``first_bad_pos`` and ``first_bad_sample`` are
    filled for files held back by a bad sample.  A file whose motion samples
    are all short has no bad one.
    """
    held = classified.where(F.col("status") == "quarantined")
    bad = None
    for name in SAMPLE_TOKENS:
        marked = F.transform("data", lambda s, i: F.when(~sample_ok(s, name), F.struct(i.alias("pos"), s.alias("sample"))))
        here = (F.col("reason") == "bad_sample") & (F.col("type") == name)
        bad = F.when(here, marked) if bad is None else bad.when(here, marked)
    held = computed_once(held, {"bad": F.array_compact(bad)})
    return held.select(
        "file_name", "reason", "type", "user_id",
        F.when(F.col("bad").isNotNull(), F.size("data")).cast("long").alias("n_samples"),
        F.when(F.col("bad").isNotNull(), F.size("bad")).cast("long").alias("n_bad"),
        F.get("bad", F.lit(0))["pos"].alias("first_bad_pos"), F.get("bad", F.lit(0))["sample"].alias("first_bad_sample"))


def write_ledger(classified: DataFrame, ledger_path: str, quarantine_path: str, batch_id: str) -> None:
    """Write one batch's ledger rows, and the quarantined files whole.

    Each batch owns the folder ``batch_id=<id>``, overwritten on a rerun, so
    repeating a batch never duplicates ledger rows.
    """
    rows = classified.select(*LEDGER_COLUMNS, "landed_at", F.current_timestamp().alias("processed_at"))
    rows.write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id}")
    bad = classified.filter(F.col("status") == "quarantined").select("file_name", "landed_at", "body", "reason")
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
