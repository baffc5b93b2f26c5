"""Command-line entry point: ``python -m hirelake ACTION ...``, or ``hirelake/cli.py`` under spark-submit.

Actions:

* ``LOAD``: load landed ``jobs*.csv``, ``departments*.csv`` and
  ``hired_employees*.csv`` from ``--landing`` into the warehouse, writing
  clean and reject zones under ``--zones``. With ``--resume``, files
  that an earlier load took, by name, are left out.
* ``BACKUP``: snapshot jobs, departments and hired_employees under ``--backup``.
* ``RESTORE``: replace the tables named by ``--tables`` (a JSON list) from
  their latest snapshots under ``--backup``.
* ``REPORT``: write the ``quarterly`` or ``above-mean`` report for ``--year``
  as a JSON document at ``--out``.

Each action prints one JSON line per table (or the report path) and exits
non-zero when a table failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from hirelake.plans import backup as backup_plan
from hirelake.plans import load as load_plan
from hirelake.plans import report_docs
from hirelake.plans.reports import DEFAULT_YEAR
from hirelake.session import apply_recommended_conf
from hirelake.sources.files import path_exists
from hirelake.sources.json_docs import write_json_document
from hirelake.sources.snapshots import SnapshotStore
from hirelake.sources.warehouse import Warehouse
from hirelake.specs import NULL_MARKERS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hirelake", description=__doc__.split("\n\n")[0])
    p.add_argument("action", choices=["LOAD", "BACKUP", "RESTORE", "REPORT"])
    p.add_argument("--database", default="hiring", help="catalog database of the warehouse")
    p.add_argument("--location", required=True, help="storage folder of the warehouse database")
    p.add_argument("--landing", help="folder of landed CSV files (LOAD)")
    p.add_argument("--zones", help="folder for the clean and reject zones (LOAD)")
    p.add_argument("--on-bad-value", choices=[load_plan.FAIL, load_plan.REJECT], default=load_plan.FAIL)
    p.add_argument("--null-marker", action="append", help="text that means a missing field, instead of the usual ones; may repeat")
    p.add_argument("--width-unit", choices=["chars", "bytes"], default="chars", help="how column widths are counted")
    p.add_argument("--resume", action="store_true", help="load only files that no earlier load took")
    p.add_argument("--backup", help="snapshot root folder (BACKUP, RESTORE)")
    p.add_argument("--tables", default="[]", help="JSON list of tables to restore (RESTORE)")
    p.add_argument("--report", choices=["quarterly", "above-mean"], default="quarterly")
    p.add_argument("--year", type=int, default=DEFAULT_YEAR)
    p.add_argument("--out", help="folder for the report document (REPORT)")
    return p


def _emit(rows) -> None:
    for r in rows:
        print(json.dumps(r.__dict__))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName(f"hirelake-{args.action.lower()}").getOrCreate()
        apply_recommended_conf(spark)
    wh = Warehouse(spark, args.database, args.location)
    if args.action == "LOAD":
        if not args.landing or not args.zones:
            raise SystemExit("LOAD needs --landing and --zones")
        zones = load_plan.Zones(args.zones)
        if not path_exists(spark, args.landing):
            results = [load_plan.LoadResult(t, load_plan.NOT_RUN) for t in load_plan.LOAD_ORDER]
        else:
            sources = load_plan.landed_sources(spark, args.landing)
            journal = load_plan.LoadJournal(spark, f"{args.location.rstrip('/')}/_load_journal")
            results = load_plan.load_tables_resumable(
                spark,
                wh,
                sources,
                zones,
                journal,
                args.on_bad_value,
                skip_loaded=args.resume,
                markers=args.null_marker or NULL_MARKERS,
                width_unit=args.width_unit,
            )
        _emit(results)
        return 1 if any(r.status == load_plan.FAILED for r in results) else 0
    if args.action in ("BACKUP", "RESTORE"):
        if not args.backup:
            raise SystemExit(f"{args.action} needs --backup")
        store = SnapshotStore(spark, args.backup)
        if args.action == "BACKUP":
            _emit(backup_plan.backup_tables(wh, store))
            return 0
        tables = json.loads(args.tables)
        results = backup_plan.restore_from_store(wh, store, tables)
        _emit(results)
        return 1 if any(r.status == backup_plan.REFUSED for r in results) else 0
    if not args.out:
        raise SystemExit("REPORT needs --out")
    hires, departments = wh.table("hired_employees"), wh.table("departments")
    if args.report == "quarterly":
        doc = report_docs.hires_by_quarter_json(hires, departments, wh.table("jobs"), args.year)
    else:
        doc = report_docs.departments_above_mean_json(hires, departments, args.year)
    write_json_document(doc, args.out)
    print(json.dumps({"report": args.report, "year": args.year, "path": args.out}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
