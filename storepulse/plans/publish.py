"""Publishing: the metrics table, its catalog entry, run requests and reports.

The entry point is :func:`publish_daily_metrics`: resolve each run request to
a date, reject bad arguments and days without archived lines, rebuild the
metrics of every accepted date in one job, overwrite only those dates'
partitions, make them visible in the catalog, and report each date's top
rows by revenue.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.operators import metrics
from storepulse.sources import archive, warehouse
from storepulse.sources.tables import archive_lines, read_table, utc_date

log = logging.getLogger(__name__)

# A run's --date argument: exactly YYYY-MM-DD ('\z': nothing may follow).
DATE_ARG_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def resolve_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run request's date: the argument when it is a real YYYY-MM-DD date,
    the UTC day before the request when no argument was given, else rejected."""
    runs = read_table(spark, data_dir, "metric_runs")
    arg = F.col("date_arg")
    parsed = F.when(arg.rlike(DATE_ARG_PATTERN), arg.try_cast("date"))
    default = F.date_sub(utc_date(F.col("requested_at")), 1)
    run_date = F.when(arg.isNull(), default).otherwise(parsed)
    return runs.select("run_id", run_date.alias("run_date"), run_date.isNotNull().alias("valid"))


def register_metrics_table(
    spark: SparkSession,
    table_dir: str,
    database: str = warehouse.DATABASE,
    database_dir: str | None = None,
) -> DataFrame:
    """Create the database and the external table partitioned by date over the
    published folder ``table_dir``, if absent, and describe its columns.

    Running it again changes nothing; dropping the table leaves the files.
    """
    name = warehouse.register_table(spark, table_dir, database=database, database_dir=database_dir)
    return warehouse.described_columns(spark, name)


def recover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Make every date folder under the table visible, then count rows per date."""
    warehouse.recover_partitions(spark, table)
    return spark.table(table).groupBy("reference_date").agg(F.count("*").alias("rows"))


def scan_metrics_table(spark: SparkSession, table: str) -> DataFrame:
    """Every stored row of the published table, read by its catalog name."""
    database = table.split(".")[0].strip("`")
    log.info("tables in %s: %s", database, [t.name for t in spark.catalog.listTables(database)])
    return spark.table(table).select(*metrics.METRIC_COLUMNS)


def metrics_for_date(spark: SparkSession, table: str, day: str) -> DataFrame:
    """Product, category, purchases, revenue, conversion and date of one date.

    The predicate is on the partition column, so only that date's folder is read.
    """
    return spark.table(table).where(F.col("reference_date") == F.lit(day)).select(
        "product_id", "category", "purchases", "revenue", "conversion_rate_pct", "reference_date"
    )


def top_revenue_report(spark: SparkSession, table: str, day: str, n: int = 50) -> DataFrame:
    """The first ``n`` published rows of one date by revenue, highest first."""
    return metrics.top_by_revenue(metrics_for_date(spark, table, day), n)


def write_daily_metrics(
    spark: SparkSession, data_dir: str, table: str, days: Sequence[str]
) -> DataFrame:
    """Rebuild ``days`` from the archive in ``data_dir`` and write them into the
    published table, replacing only those dates; return the table afterwards."""
    rebuilt = metrics.daily_metrics(archive_lines(spark, data_dir, days=days))
    warehouse.overwrite_dates(spark, table, rebuilt, days)
    return spark.table(table).select(*metrics.METRIC_COLUMNS)


def publish_daily_metrics(
    spark: SparkSession, data_dir: str, table: str, report_rows: int = 50
) -> DataFrame:
    """Run the daily job for every valid requested date and publish it.

    Bad arguments and dates without archived lines fail their run and write
    nothing; every other requested date is rebuilt (a date requested twice is
    rebuilt once) and its partition replaced, cleared when it has no product
    events. Returns the published table afterwards.
    """
    name = table
    runs = resolve_run_dates(spark, data_dir)
    rejected = runs.where(~F.col("valid")).count()
    if rejected:
        log.warning("%s runs failed: invalid --date (see resolve_run_dates)", rejected)
    requested = runs.where("valid").select(
        F.date_format("run_date", "yyyy-MM-dd").alias("day")
    ).distinct()
    days = sorted(r[0] for r in requested.collect())
    if not days:
        return spark.table(name).select(*metrics.METRIC_COLUMNS)
    # A day without archived lines fails its run.
    present = days_with_lines(spark, data_dir, days)
    for d in days:
        if d not in present:
            log.warning("run for %s failed: no archived lines", d)
    accepted = [d for d in days if d in present]
    if accepted:
        _publish_days(spark, archive_lines(spark, data_dir, days=accepted), name, accepted, report_rows)
    return spark.table(name).select(*metrics.METRIC_COLUMNS)


def _publish_days(
    spark: SparkSession, lines: DataFrame, name: str, days: Sequence[str], report_rows: int
) -> None:
    """Rebuild ``days`` from their archived ``lines`` in one job, replace their partitions (clearing those
    left without rows), and report each day's event counts (gathered in the
    same pass) and top rows by revenue."""
    counted = Observation("daily_event_counts")
    rebuilt = metrics.daily_metrics(lines, observation=counted, observed_days=days)
    warehouse.overwrite_dates(spark, name, rebuilt, days)
    counts = counted.get
    top = top_rows_per_date(spark.table(name).where(F.col("reference_date").isin(*days)), report_rows)
    by_day: dict[str, list] = {}
    for row in top.collect():
        by_day.setdefault(row.reference_date, []).append(tuple(row))
    for d in days:
        log.info(
            "%s: %s valid events, %s product events",
            d,
            counts.get(f"valid_events_{d}"),
            counts.get(f"product_events_{d}"),
        )
        log.info("top rows for %s: %s", d, sorted(by_day.get(d, [])))


def days_with_lines(spark: SparkSession, data_dir: str, days: Sequence[str]) -> set[str]:
    """The given days that have at least one archived line.

    One job: a union of one-row probes, each of which stops reading its day
    at the first line found.
    """
    probes = [archive_lines(spark, data_dir, day=d).select(F.lit(d).alias("day")).limit(1) for d in days]
    if not probes:
        return set()
    found = probes[0]
    for probe in probes[1:]:
        found = found.unionByName(probe)
    return {r.day for r in found.collect()}


def top_rows_per_date(published: DataFrame, n: int) -> DataFrame:
    """Each date's first ``n`` rows by revenue (then product, category) with their rank.

    Ranked per date in one pass; only ``n`` rows per date are kept.
    """
    order = Window.partitionBy("reference_date").orderBy(*metrics.revenue_order())
    ranked = published.select(F.row_number().over(order).cast("int").alias("rank"), *published.columns)
    return ranked.where(F.col("rank") <= n)


def resolve_date_arg(date_arg: str | None, now: dt.datetime | None = None) -> str:
    """The day a run processes: ``date_arg`` when it is a real YYYY-MM-DD date,
    the UTC day before ``now`` when it is omitted; anything else is rejected."""
    if date_arg is None:
        moment = now or dt.datetime.now(dt.timezone.utc)
        return (moment.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_arg):
        raise ValueError(f"--date must be YYYY-MM-DD, got {date_arg!r}")
    return dt.date.fromisoformat(date_arg).isoformat()


def run_daily_job(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    date_arg: str | None = None,
    database: str = warehouse.DATABASE,
    report_rows: int = 50,
) -> DataFrame:
    """One run of the daily job: validate ``date_arg`` (default: yesterday in
    UTC), fail without writing when the day has no archived lines, rebuild the
    day, replace its partition in the table at ``table_dir`` (registered as
    ``<database>.daily_product_metrics`` if absent), make it visible and report
    it. Returns the day's published rows."""
    day = resolve_date_arg(date_arg)
    return _publish_day(spark, archive_lines(spark, data_dir, day=day), day, table_dir, database, report_rows)


def run_archived_day(
    spark: SparkSession,
    archive_roots: Sequence[str],
    table_dir: str,
    date_arg: str | None = None,
    database: str = warehouse.DATABASE,
    report_rows: int = 50,
) -> DataFrame:
    """:func:`run_daily_job` on the text archives that the ingest and the history loads wrote."""
    day = resolve_date_arg(date_arg)
    lines = archive.read_archived_lines(spark, archive_roots).where(F.col("day") == F.lit(day).cast("date"))
    return _publish_day(spark, lines, day, table_dir, database, report_rows)


def _publish_day(
    spark: SparkSession, lines: DataFrame, day: str, table_dir: str, database: str, report_rows: int
) -> DataFrame:
    if lines.isEmpty():
        raise ValueError(f"no archived lines for {day}")
    name = warehouse.register_table(spark, table_dir, database=database)
    _publish_days(spark, lines, name, [day], report_rows)
    return spark.table(name).where(F.col("reference_date") == F.lit(day)).select(*metrics.METRIC_COLUMNS)


def publish_archive(spark: SparkSession, archive_roots: Sequence[str], table: str, report_rows: int = 50) -> DataFrame:
    """Run the daily job for every day that the text archives hold; return the published table afterwards.

    Dates without archived lines keep their rows. Running it again gives the same table.
    """
    lines = archive.read_archived_lines(spark, archive_roots)
    days = sorted(row.day.isoformat() for row in lines.select("day").distinct().collect())
    if days:
        _publish_days(spark, lines, table, days, report_rows)
    return spark.table(table).select(*metrics.METRIC_COLUMNS)
