"""Run the monthly jobs from the command line.

    python -m tonkm ingest   TABLES OUT [--min-rows N]
    python -m tonkm index    TABLES OUT
    python -m tonkm backfill TABLES OUT
    python -m tonkm bulletin TABLES OUT [--date yyyy-mm-dd]
    python -m tonkm cycle    TABLES OUT [--date yyyy-mm-dd] [--min-rows N]

TABLES is a folder with the input tables (``freight_extract``,
``workbook_files``, ``workbook_rows``, ``index_documents``); OUT is where the
job writes. The session's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from tonkm.config import IngestConfig
from tonkm.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tonkm", description="Freight-rate index jobs on Spark.")
    parser.add_argument("job", choices=["ingest", "index", "backfill", "bulletin", "cycle"])
    parser.add_argument("tables")
    parser.add_argument("out")
    parser.add_argument("--date", type=date.fromisoformat, default=None)
    parser.add_argument("--min-rows", type=int, default=IngestConfig().min_rows)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    ingest_cfg = IngestConfig(min_rows=args.min_rows)
    if args.job == "ingest":
        from tonkm.plans.ingest import IngestFailed, monthly_ingest
        from tonkm.sources import tables as T
        from tonkm.sources.extracts import extract_sizes
        from tonkm.sources.workspace import path_exists
        extracts = f"{args.out}/extracts"
        failed = None
        try:
            report = monthly_ingest(T.workbook_files(spark, args.tables), T.workbook_rows(spark, args.tables),
                                    T.freight_extract(spark, args.tables), extracts, ingest_cfg)
        except IngestFailed as failure:
            report, failed = failure.report, failure
        if path_exists(spark, extracts):
            report = report.join(extract_sizes(spark, extracts), "month", "left")
        report.orderBy("month").show(truncate=False)
        if failed:
            print(failed, file=sys.stderr)
            return 1
    elif args.job == "index":
        from tonkm.catalog.index import index_document
        from tonkm.sources.index_docs import write_index_documents
        write_index_documents(index_document(spark, args.tables), f"{args.out}/index")
    elif args.job == "backfill":
        from tonkm.catalog.index import index_backfill
        index_backfill(spark, args.tables).write.mode("overwrite").partitionBy("as_of").parquet(
            f"{args.out}/backfill")
    elif args.job == "bulletin":
        from tonkm.catalog.bulletin import bulletin_job
        for row in bulletin_job(spark, args.tables, args.date, out_dir=f"{args.out}/bulletins").collect():
            print(row.text)
    else:
        from tonkm.catalog.cycle import monthly_cycle
        for row in monthly_cycle(spark, args.tables, args.date, out_dir=args.out,
                                 ingest_cfg=ingest_cfg).collect():
            print(row.text)
    return 0


if __name__ == "__main__":
    sys.exit(main())
