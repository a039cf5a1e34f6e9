"""Every query with a DuckDB statement of its result matches it over the same tables."""

import os

import pytest

from oracle import assert_same, duck
from wearlytics.plans import ingestion, operations, signals

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "wearlytics", "plans", "sql")
NAMES = sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))


def query(name):
    for module in (signals, operations, ingestion):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.01")
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        sql = fh.read()
    n = assert_same(query(name)(spark, tables), duck(tables), sql)
    assert n > 0
