"""The daily product metrics job and its reports.

For an archive day D the job reads the lines archived on D (streamed lines
that arrived on D plus the backfill loads in force for D's hours), decodes
them, keeps the events that name a product, and publishes one row per
(product_id, category): clicks, carts, purchases, units, revenue and the
conversion rate. The day comes from the archive folder, never from the
event time, so an event from 23:59:58 that arrives after midnight counts for
the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.measures import money_value
from storepulse.operators import metrics
from storepulse.sources.tables import archive_lines, event_lines

STAGE_VIEW = "product_metrics_stage"


def daily_metrics_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric rows of every archive day, the day in the key."""
    return metrics.daily_metrics(archive_lines(spark, data_dir))


def daily_product_metrics(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The metric rows of one archive day (``day`` as YYYY-MM-DD).

    The day filter is applied to the arrival and target-hour columns before
    decoding, so Parquet skips the row groups of other days. The scheduled
    job (:func:`storepulse.plans.publish.run_daily_job`) publishes these rows
    and reports the day's valid and product event counts, gathered in the
    same pass, and its first 50 rows by revenue.
    """
    return metrics.daily_metrics(archive_lines(spark, data_dir, day=day))


def rank_products(spark: SparkSession, data_dir: str, day: str, n: int = 50) -> DataFrame:
    """The day's first ``n`` rows by rounded revenue, then product and category."""
    return metrics.top_by_revenue(daily_product_metrics(spark, data_dir, day), n)


def stage_metrics_view(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Expose the day's unrounded per-product aggregate as the temporary view
    ``product_metrics_stage`` and read it back through SQL."""
    lines = archive_lines(spark, data_dir, day=day)
    totals = metrics.funnel_totals(metrics.event_measures(metrics.product_events(lines)))
    staged = totals.select(
        "product_id",
        "category",
        "clicks",
        "add_to_cart",
        "purchases",
        "units_sold",
        money_value(F.col("revenue_exact")).alias("revenue"),
    )
    staged.createOrReplaceTempView(STAGE_VIEW)
    return spark.table(STAGE_VIEW)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, carts, purchases, units and exact revenue per product and category
    over every streamed line of the archive."""
    events = metrics.product_events(event_lines(spark, data_dir))
    totals = metrics.funnel_totals(metrics.event_measures(events))
    return totals.select(
        "product_id",
        "category",
        "clicks",
        "add_to_cart",
        "purchases",
        "units_sold",
        money_value(F.col("revenue_exact")).alias("revenue"),
    )
