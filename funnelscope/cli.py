"""Command line: run the weekly report, a backfill or any single query.

    python -m funnelscope report   --tables DIR --out DIR [--end YYYY-MM-DD] [--reuse-card-cache]
    python -m funnelscope backfill --tables DIR --out DIR --first YYYY-MM-DD --last YYYY-MM-DD
    python -m funnelscope query NAME --tables DIR --out DIR

Filters and thresholds come from a JSON settings file (``--settings``):
``{"filters": {"collection": ["Core"]}, "min_shows": 1500}``; unknown keys,
non-list filters and non-integer numbers are ignored.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
from dataclasses import replace

from . import jobs
from .params import ReportParams, merge_settings
from .plans import backfill as BF
from .session import build_session
from .sources.tables import Tables


def _settings(path: str | None) -> ReportParams:
    if not path:
        return ReportParams()
    try:
        with open(path, encoding="utf-8") as fh:
            return merge_settings(json.load(fh))
    except (OSError, ValueError):
        return ReportParams()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="funnelscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "backfill", "query"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--settings", help="JSON settings file")
        p.add_argument("--master", help="Spark master, e.g. local[*]; default from spark-submit")
        if name == "report":
            p.add_argument("--end", help="period end date; default: latest funnel day")
            p.add_argument("--reuse-card-cache", action="store_true")
            p.add_argument("--write-base", action="store_true")
            p.add_argument("--card-store", help="store kept by the card-page stream")
        if name == "backfill":
            p.add_argument("--first", required=True)
            p.add_argument("--last", required=True)
        if name == "query":
            p.add_argument("name")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    tables = Tables(spark, args.tables)
    params = _settings(args.settings)
    if args.command == "report":
        end = (_dt.date.fromisoformat(args.end) if args.end
               else jobs.latest_funnel_day(tables.funnel_daily))
        rows = jobs.run_weekly_report(tables, replace(params, end_date=end), args.out,
                                      reuse_card_cache=args.reuse_card_cache,
                                      write_base=args.write_base,
                                      card_store=args.card_store)
        print(f"report {params.with_end(end).report_date}: {rows.count()} rows in {args.out}")
    elif args.command == "backfill":
        first, last = _dt.date.fromisoformat(args.first), _dt.date.fromisoformat(args.last)
        written = BF.backfill(spark, lambda p, ends: jobs.weekly_reports(tables, p, ends),
                              replace(params, end_date=last), first, last, args.out)
        print(f"weeks written: {', '.join(d.isoformat() for d in written) or 'none'}")
    else:
        job = getattr(jobs, f"{args.name}_job", None)
        if job is None:
            parser.error(f"unknown query {args.name}")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        print(f"{args.name} written to {args.out}")
    return 0
