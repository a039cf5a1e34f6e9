"""Run a named report over a folder of tables.

    python -m wearlytics <report> <tables_dir> [--rows N] [--out PATH]

Reports are the public functions of ``wearlytics.plans.signals``,
``operations``, ``ingestion`` and ``streams``.  With ``--out`` the result
is written as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from wearlytics.plans import ingestion, operations, signals, streams
from wearlytics.session import get_session

MODULES = (signals, operations, ingestion, streams)


def reports() -> dict:
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(prog="wearlytics")
    parser.add_argument("report", choices=sorted(reports()))
    parser.add_argument("tables_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args()
    spark = get_session()
    df = reports()[args.report](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
