"""Command line: run the job, append delivered files, or drain a landing folder.

    python -m snowcart run    --staging PATH --root ROOT
    python -m snowcart append --staging PATH --csv PATH_OR_GLOB --root ROOT
    python -m snowcart stream --landing DIR --out ROOT [--csv]

Paths may be on any file system Spark can reach.  Row counts are printed as
``metric value`` lines; any failing step ends the run with an error.
"""

from __future__ import annotations

import argparse
import sys

from snowcart.settings import build_session


def _print(df) -> None:
    for row in df.collect():
        print(*row)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snowcart", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="build the warehouse and marts and publish them")
    run.add_argument("--staging", required=True, help="staging rows as Parquet")
    run.add_argument("--root", required=True, help="folder for the warehouse, marts and stores")
    append = sub.add_parser("append", help="append delivered CSV files to staging and rerun")
    append.add_argument("--staging", required=True)
    append.add_argument("--csv", required=True, help="delivered CSV files (path or glob)")
    append.add_argument("--root", required=True)
    stream = sub.add_parser("stream", help="process the files landed so far and stop")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--csv", action="store_true", help="the landing folder holds CSV files")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"snowcart-{args.command}")
    from snowcart.plans import etl
    from snowcart.sources import csv_files
    from snowcart.sources.staging import read_staging_parquet

    if args.command == "run":
        _print(etl.run_etl_job(read_staging_parquet(spark, args.staging), etl.JobLocations.under(args.root)))
    elif args.command == "append":
        staging = read_staging_parquet(spark, args.staging)
        records, _ = csv_files.ingest_files(spark, args.csv)
        _print(etl.append_batch_and_rebuild(staging, records, f"{args.root}/appended",
                                            etl.JobLocations.under(args.root)))
    else:
        from snowcart.streaming.file_stream import DeliveredFileStream, rejected_files
        stream_job = DeliveredFileStream(spark, args.landing, args.out, source="csv" if args.csv else "lines")
        stream_job.run_available()
        _print(rejected_files(stream_job).select("file_name", "first_bad_line"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
