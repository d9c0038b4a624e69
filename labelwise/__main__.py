"""Run one job over a warehouse folder and write its result as Parquet.

    spark-submit --py-files labelwise.zip labelwise/__main__.py JOB --tables DIR --out DIR
    python -m labelwise --list

The session comes from the submit settings (master, memory, checkpoint folder);
the result is written with ``mode('errorifexists')``, so a run never replaces
an earlier one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from labelwise.plans import actions, evaluation, feature_drift, labelling, live_accuracy, logs, modeling, monitoring, registry, traffic
from labelwise.plans import retraining, training_data, training_updates

MODULES = [training_data, training_updates, logs, traffic, evaluation, registry, modeling, retraining, monitoring, actions, feature_drift, labelling,
           live_accuracy]


def jobs() -> dict:
    """Every public job of the plans: functions taking (spark, tables, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="labelwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="warehouse folder with one Parquet file per table")
    parser.add_argument("--out", help="folder to write the job's result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    from labelwise.session import build_session

    spark = build_session(app_name=f"labelwise-{args.job}")
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
