"""Command line: run one job over a folder of tables and write its result as parquet.

    python -m corate JOB TABLES_DIR OUT_DIR [--master local[8]]
    python -m corate --list
"""

from __future__ import annotations

import argparse
import inspect

from corate.plans import evaluation, factorization, feed, files, item_cf, ratings, similarity, twins, user_cf
from corate.session import build_session

MODULES = (ratings, similarity, user_cf, item_cf, factorization, evaluation, files, feed, twins)


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir) and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m corate", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.tables_dir or not args.out_dir:
        parser.error("give a listed JOB, a TABLES_DIR and an OUT_DIR")
    spark = build_session(args.master)
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
