"""Command line for the text reports: ``python -m tallyframe.cli REPORT INPUT OUTPUT [K]``.

Reports: genre-counts, weekday-totals, top-movies, top-categories.
"""

from __future__ import annotations

import argparse

from tallyframe.plans import text_reports
from tallyframe.session import local_session

REPORTS = {
    "genre-counts": text_reports.genre_report,
    "weekday-totals": text_reports.weekday_report,
    "top-movies": text_reports.top_movies_report,
    "top-categories": text_reports.top_categories_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("k", nargs="?", type=int, default=10)
    args = parser.parse_args(argv)
    spark = local_session()
    run = REPORTS[args.report]
    if args.report in ("top-movies", "top-categories"):
        run(spark, args.input, args.output, args.k)
    else:
        run(spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
