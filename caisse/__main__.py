"""Command line for the batch and streaming jobs, for spark-submit or python -m.

    python -m caisse raw-batch    --tables /warehouse/tables --out hdfs:///reports
    python -m caisse clean-batch  --tables /warehouse/tables --out hdfs:///reports
    python -m caisse seed-load    --tables /warehouse/tables --out hdfs:///reports
    python -m caisse full-refresh --tables /warehouse/tables --out hdfs:///reports
    python -m caisse refresh      --tables /warehouse/tables --out hdfs:///live [--every "30 seconds"]

A job exits with status 1 when any read or write fails; since every output
is published as a new committed version, a failed run leaves the previous
outputs in place.
"""

from __future__ import annotations

import argparse
import logging
import sys

from caisse.session import build_session

JOBS = ("raw-batch", "clean-batch", "seed-load", "full-refresh", "refresh")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caisse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", required=True, help="root folder of the job's outputs")
    parser.add_argument("--every", default="30 seconds", help="refresh interval (refresh job)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"caisse-{args.job}")
    try:
        if args.job == "refresh":
            from caisse.streaming.reports import start_report_refresh
            queries = start_report_refresh(spark, args.tables, args.out, args.every)
            spark.streams.awaitAnyTermination()
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            return 0
        if args.job == "raw-batch":
            from caisse.plans.batch_raw import raw_batch_reports as job
        elif args.job == "clean-batch":
            from caisse.plans.batch_clean import clean_batch_reports as job
        elif args.job == "seed-load":
            from caisse.plans.loading import seed_collections_load as job
        else:
            from caisse.plans.batch_raw import full_refresh_run as job
        job(spark, args.tables, args.out).show(50, truncate=False)
        return 0
    except Exception:
        logging.getLogger("caisse").exception("job %s failed", args.job)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
