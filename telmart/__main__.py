"""Command line of the warehouse: ``python -m telmart run --data FOLDER --select "+mart_billing_status"``."""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from telmart import jobs
from telmart.plans.selection import UnknownModel, selected_models
from telmart.session import build_session


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="telmart", description="Build and test models of the telecom warehouse.")
    parser.add_argument("action", choices=("run", "build", "test"), help="build and test the models, or only one of the two")
    parser.add_argument("--data", required=True, help="folder that holds the raw tables as <name>.parquet")
    parser.add_argument("--select", required=True, metavar="MODELS",
                        help="names separated by blanks; +name adds what it is built from, name+ what is built from it")
    parser.add_argument("--as-of", type=_dt.date.fromisoformat, default=jobs.AS_OF, help="day of the run, as YYYY-MM-DD")
    parser.add_argument("--warehouse", help="folder of the stored models (by default below spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master, if not set elsewhere")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the command; 0 if all went well, 1 if a test failed, 2 for an unknown model."""
    args = arguments(argv)
    try:
        selected_models(args.select)
    except UnknownModel as unknown:
        print(unknown, file=sys.stderr)
        return 2
    spark = build_session(args.master)
    report = jobs.run_selected_models(spark, args.data, args.as_of, args.select, out_dir=args.warehouse,
                                      build=args.action != "test", test=args.action != "build").collect()
    print(f"{'model':<26}{'rows':>14}{'tests':>7}{'failed':>8}{'failures':>14}")
    for r in report:
        failed, failures = ("-" if n is None else n for n in (r.failed_tests, r.failures))
        print(f"{r.model:<26}{r.row_count:>14}{r.tests:>7}{failed:>8}{failures:>14}")
    return int(any(r.failed_tests for r in report))


if __name__ == "__main__":
    sys.exit(main())
