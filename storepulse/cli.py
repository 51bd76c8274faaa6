"""Command line of the ingest, the live trend job and the daily metrics job.

    python -m storepulse.cli ingest --landing-dir DIR --archive-dir DIR --feed-dir DIR --checkpoint-dir DIR
    python -m storepulse.cli alerts --feed-dir DIR --store-dir DIR --checkpoint-dir DIR
    python -m storepulse.cli merge-alerts --store-dir DIR
    python -m storepulse.cli daily (--data-dir DIR | --archive-dir DIR ...) --table-dir DIR [--date YYYY-MM-DD]

``ingest`` and ``alerts`` run until they are stopped; with ``--replay`` they
process what is present and end. ``merge-alerts`` keeps the alert store small
while ``alerts`` goes on; run it now and then. ``daily`` reads the recorded tables or the
text archives that ``ingest`` and history loads wrote; without ``--date`` it
processes yesterday (UTC). Spark settings (master, ``spark.checkpoint.dir`` and
so on) come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from storepulse.plans.publish import run_archived_day, run_daily_job
from storepulse.sources import alert_store
from storepulse.streaming import feed, ingest, trends

log = logging.getLogger("storepulse")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    take_in = sub.add_parser("ingest", help="take landing files into the raw archive and the live feed")
    take_in.add_argument("--landing-dir", required=True, help="folder where collectors finish files of received lines")
    take_in.add_argument("--archive-dir", required=True, help="root of the raw text archive")
    alerts = sub.add_parser("alerts", help="count trends in the live feed and store alerts")
    alerts.add_argument("--store-dir", required=True, help="folder of the alert store")
    merge = sub.add_parser("merge-alerts", help="merge superseded versions of the alert store away")
    merge.add_argument("--store-dir", required=True, help="folder of the alert store")
    for live in (take_in, alerts):
        live.add_argument("--feed-dir", required=True, help="folder of the live feed")
        live.add_argument("--checkpoint-dir", required=True, help="where the job keeps its position")
        live.add_argument("--replay", action="store_true", help="process what is present, then stop")
    daily = sub.add_parser("daily", help="rebuild and publish one day of product metrics")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder holding the recorded input tables")
    source.add_argument("--archive-dir", action="append", help="root of a text archive; repeat for more than one")
    daily.add_argument("--table-dir", required=True, help="folder of the published metrics table")
    daily.add_argument("--date", default=None, help="YYYY-MM-DD; default: yesterday in UTC")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = (
        SparkSession.builder.appName(f"storepulse-{args.command}")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if args.command == "daily":
        try:
            if args.archive_dir:
                rows = run_archived_day(spark, args.archive_dir, args.table_dir, args.date)
            else:
                rows = run_daily_job(spark, args.data_dir, args.table_dir, args.date)
            log.info("published %d rows", rows.count())
        except ValueError as exc:
            log.error("run failed: %s", exc)
            return 1
        return 0
    if args.command == "merge-alerts":
        alert_store.compact(spark, args.store_dir)
        return 0
    if args.command == "ingest":
        jobs = ingest.ingest_events(
            spark, args.landing_dir, args.archive_dir, args.feed_dir, args.checkpoint_dir, replay=args.replay
        )
    else:
        lines = feed.read_feed(spark, args.feed_dir)
        jobs = [trends.stream_trend_alerts(lines, args.store_dir, args.checkpoint_dir, replay=args.replay)]
    for job in jobs:
        job.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
