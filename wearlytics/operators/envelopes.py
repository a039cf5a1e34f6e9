"""Upload envelopes: each landed file parsed whole as one JSON object.

An envelope is ``{"type", "user", "device_address", "data": [samples]}``.
A file is readable only when its body, ignoring outer white space, is
exactly one strict JSON object.  Spark's JSON parser skips text after the
first value, so the body is parsed as the first element of an array and its own
hash as the second.  Text after the object comes before the hash: it breaks the
array or puts something else in second place, so the file reads as unreadable.
Parsing yields a VARIANT, whose per-field types tell a JSON string from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _wrapped(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _string_field(doc: Column, name: str) -> Column:
    v = F.variant_get(doc, f"$.{name}", "variant")
    return F.when(_is_string(v), F.try_variant_get(doc, f"$.{name}", "string"))


def envelope_columns(body: Column, wrapped: Column | None = None) -> dict[str, Column]:
    """Column expressions describing one body: readable, type, user_id,
    device_address, data (array of strings, or null when data is not an
    array of strings).  ``wrapped`` is the parsed wrapper when already
    computed."""
    wrapped = _wrapped(body) if wrapped is None else wrapped
    doc = F.variant_get(wrapped, "$[0]", "variant")
    closed = F.try_variant_get(wrapped, "$[1]", "long") == F.xxhash64(body)
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    readable = F.coalesce(closed & is_object, F.lit(False))
    data_v = F.variant_get(doc, "$.data", "variant")
    items = F.try_variant_get(doc, "$.data", "array<variant>")
    all_strings = F.coalesce(
        F.schema_of_variant(data_v).startswith("ARRAY") & F.forall(items, lambda e: _is_string(e)), F.lit(False)
    )
    data = F.when(all_strings, F.try_variant_get(doc, "$.data", "array<string>"))
    return {
        "readable": readable,
        "type": F.when(readable, _string_field(doc, "type")),
        "user_id": F.when(readable, _string_field(doc, "user")),
        "device_address": F.when(readable, _string_field(doc, "device_address")),
        "data": F.when(readable, data),
    }


def computed_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns that later uses read and never compute again.

    The optimizer copies plain expressions into each place that uses them, but
    not the output of a generator; this one gives a single row per row.
    """
    values = F.struct(*[c.alias(n) for n, c in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def parse_envelopes(uploads: DataFrame) -> DataFrame:
    """Add envelope columns to rows of (file_name, landed_at, body).

    No shuffle: every file is parsed where it was read, once.
    """
    wrapped = computed_once(uploads.select("file_name", "landed_at", "body"), {"_parsed": _wrapped(F.col("body"))})
    return computed_once(wrapped, envelope_columns(F.col("body"), F.col("_parsed"))).drop("_parsed")


def read_envelopes(uploads: DataFrame) -> DataFrame:
    """One row per landed file: whether it is readable and what it declares.

    Columns: file_name, readable, type, user_id, device_address, n_samples
    (length of data when it is an array of strings, else null).
    """
    env = parse_envelopes(uploads)
    return env.select(
        "file_name", "readable", "type", "user_id", "device_address",
        F.when(F.col("data").isNotNull(), F.size("data")).cast("int").alias("n_samples"),
    )
