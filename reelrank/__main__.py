"""Command line: refresh a catalog from CSV files, then search it.

    python -m reelrank refresh --movies movies.csv --ratings ratings.csv --target DIR
    python -m reelrank load --movies movies.csv --ratings ratings.csv --target DIR
    python -m reelrank merge [--movies new.csv] [--ratings new.csv] --target DIR
    python -m reelrank search --target DIR [-N 3] [--regex war] [--year-from 1990]
                              [--year-to 2010] [--genres "Drama|Children"] [--out PATH]

``load`` fills staging without touching the catalog.  ``merge`` adds new files to a
refreshed catalog without rebuilding it.  ``search`` prints the report (header first)
or, with ``--out``, writes it as text files under PATH.  Printing streams the report one partition at a time.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, purpose in (("refresh", "rebuild staging and the catalog from CSV files"),
                          ("load", "replace staged films and means only; the catalog stays as it is")):
        command = sub.add_parser(name, help=purpose)
        command.add_argument("--movies", required=True, help="movies CSV file, folder or glob")
        command.add_argument("--ratings", required=True, help="ratings CSV file, folder or glob")
        command.add_argument("--target", required=True, help="folder for staging and the catalog")
    merge = sub.add_parser("merge", help="add newly delivered CSV files to a refreshed catalog")
    merge.add_argument("--movies", default=None, help="CSV file, folder or glob of new films")
    merge.add_argument("--ratings", default=None, help="CSV file, folder or glob of new votes")
    merge.add_argument("--target", required=True, help="folder of a refreshed catalog")
    search = sub.add_parser("search", help="best N films per genre of the stored catalog")
    search.add_argument("--target", required=True, help="folder of a refreshed catalog")
    search.add_argument("-N", type=int, default=None, help="rows per genre (all if omitted)")
    search.add_argument("--regex", "-reg", default=None, help="case-sensitive title pattern")
    search.add_argument("--year-from", "-yf", type=int, default=None)
    search.add_argument("--year-to", "-yt", type=int, default=None)
    search.add_argument("--genres", "-g", default=None, help="pipe-separated genres")
    search.add_argument("--out", default=None, help="write the report here instead of printing")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("reelrank").getOrCreate()
    from reelrank.operators.search import report_lines, search
    from reelrank.plans.refresh import current_catalog
    from reelrank.plans.refresh_jobs import load_staging_from_csv_paths, merge_from_csv_paths, refresh_from_csv_paths
    from reelrank.sources.store import write_report_text

    if args.command == "refresh":
        catalog = refresh_from_csv_paths(spark, args.movies, args.ratings, args.target)
        print(f"catalog rows: {catalog.count()}")
        return 0
    if args.command == "merge":
        print(f"catalog rows: {merge_from_csv_paths(spark, args.movies, args.ratings, args.target).count()}")
        return 0
    if args.command == "load":
        staged = load_staging_from_csv_paths(spark, args.movies, args.ratings, args.target)
        print(f"staged films and means: {staged.count()}")
        return 0
    hits = search(current_catalog(spark, args.target), n=args.N, regex=args.regex,
                  year_from=args.year_from, year_to=args.year_to, genres=args.genres)
    lines = report_lines(hits)
    if args.out:
        write_report_text(lines, args.out)
        return 0
    for row in lines.orderBy("line_no").toLocalIterator():
        sys.stdout.write(row.line + "\n")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
