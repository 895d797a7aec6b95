"""Command line: ``python -m viewerlens refresh --input DIR --output DIR [--as-of YYYY-MM-DD]``.

``refresh`` runs the scheduled job: read the five tables from ``--input``,
score every channel, replace the versioned scorecard table under ``--output``
atomically and write the stage counts beside it. ``backfill`` writes the
scorecards of a list of past run dates.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from viewerlens.plans import loads, scorecard
from viewerlens.session import build_session
from viewerlens.settings import ScoringSettings
from viewerlens.sources.sinks import VersionedParquetTable
from viewerlens.sources.tables import load_tables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m viewerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder holding the five Parquet tables")
        p.add_argument("--output", required=True, help="folder of the published tables")
        p.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    sub.choices["refresh"].add_argument("--as-of", type=_date, help="score this day; default: today")
    sub.choices["backfill"].add_argument("--dates", type=_date, nargs="+", default=list(scorecard.HISTORY_DATES))
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    tables = load_tables(spark, args.input)
    out = args.output.rstrip("/")
    if args.command == "refresh":
        targets, counts = [VersionedParquetTable(f"{out}/channel_scorecard")], VersionedParquetTable(f"{out}/stage_counts")
        card = (loads.refresh_scorecard(tables, ScoringSettings(as_of=args.as_of), targets, counts) if args.as_of
                else loads.refresh_today(tables, targets, counts))
        logging.info("published %d scorecard rows", card.count())
    else:
        hist = scorecard.scorecard_history(tables, ScoringSettings(), tuple(args.dates))
        VersionedParquetTable(f"{out}/scorecard_history", ("as_of",)).replace(hist)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
