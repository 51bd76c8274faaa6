"""Per-product funnel and revenue metrics.

The daily job reads the lines of one archive day, keeps the events that name
a product (whatever their type), maps each to click / cart / purchase flags
plus the units and revenue only purchases carry, and sums them per product and
category in a single aggregate (partial sums before the shuffle, final sums
after it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from storepulse.functions.events import decode_lines, with_events
from storepulse.functions.measures import (
    category_or_unknown,
    conversion_rate_pct,
    line_revenue,
    round_money,
    sum_money,
    whole_units,
)

METRIC_COLUMNS: tuple[str, ...] = (
    "product_id",
    "category",
    "clicks",
    "add_to_cart",
    "purchases",
    "units_sold",
    "revenue",
    "conversion_rate_pct",
    "reference_date",
)

_MEASURE_FIELDS = ("event_type", "product_id", "category", "quantity", "unit_price")


def product_events(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Events that name a product; an empty id passes, and any event type does."""
    events = with_events(lines, fields=_MEASURE_FIELDS, keep=keep, numbers_as_written=("product_id", "category"))
    return events.where(F.col("product_id").isNotNull())


def _flag(event_type: str) -> Column:
    """1 for events of exactly this type, 0 for all others, also without a type."""
    return F.when(F.col("event_type") == F.lit(event_type), 1).otherwise(0)


def event_measures(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flags, whole units and exact revenue (``revenue_exact``, in two parts) per event."""
    is_purchase = F.col("event_type") == F.lit("purchase")
    units = F.when(is_purchase, whole_units(F.col("quantity"))).otherwise(F.lit(0).cast("bigint"))
    return events.select(
        *keep,
        "product_id",
        category_or_unknown(F.col("category")).alias("category"),
        _flag("click").alias("click"),
        _flag("add_to_cart").alias("add_to_cart"),
        _flag("purchase").alias("purchase"),
        units.alias("units"),
        line_revenue(units, F.col("unit_price")).alias("revenue_exact"),
    )


def funnel_totals(measures: DataFrame, keys: Sequence[str] = ("product_id", "category")) -> DataFrame:
    """Sum the measures per key; revenue stays exact (``revenue_exact``, in two parts)."""
    return measures.groupBy(*keys).agg(
        F.sum("click").cast("bigint").alias("clicks"),
        F.sum("add_to_cart").cast("bigint").alias("add_to_cart"),
        F.sum("purchase").cast("bigint").alias("purchases"),
        F.sum("units").cast("bigint").alias("units_sold"),
        sum_money("revenue_exact").alias("revenue_exact"),
    )


def daily_metrics(
    lines: DataFrame,
    day_col: str = "day",
    observation: Observation | None = None,
    observed_days: Sequence[str] = (),
) -> DataFrame:
    """The published metric rows of every archive day present in ``lines``.

    ``lines`` carries the archive day (DATE) in ``day_col`` and the text in
    ``line``. The day is part of the grouping key, so one job can rebuild many
    days at once with a single shuffle. With an ``observation``, the same pass
    also counts, for each day in ``observed_days``, the lines that are events
    (``valid_events_<day>``) and those that name a product
    (``product_events_<day>``); the counts are ready once the result is used.
    """
    decoded = decode_lines(
        lines, fields=_MEASURE_FIELDS, keep=[day_col], only_events=False, numbers_as_written=("product_id", "category")
    )
    if observation is not None and observed_days:
        on_day = {d: F.date_format(F.col(day_col), "yyyy-MM-dd") == F.lit(d) for d in observed_days}
        counts = []
        for d, cond in on_day.items():
            counts.append(F.count(F.when(cond & F.col("is_event"), 1)).alias(f"valid_events_{d}"))
            counts.append(
                F.count(F.when(cond & F.col("is_event") & F.col("product_id").isNotNull(), 1)).alias(
                    f"product_events_{d}"
                )
            )
        decoded = decoded.observe(observation, *counts)
    events = decoded.where(F.col("is_event") & F.col("product_id").isNotNull())
    measures = event_measures(events, keep=[F.col(day_col).alias("_day")])
    totals = funnel_totals(measures, keys=("_day", "product_id", "category"))
    return totals.select(
        "product_id",
        "category",
        "clicks",
        "add_to_cart",
        "purchases",
        "units_sold",
        round_money(F.col("revenue_exact")).alias("revenue"),
        conversion_rate_pct(F.col("purchases"), F.col("clicks")).alias("conversion_rate_pct"),
        F.date_format(F.col("_day"), "yyyy-MM-dd").alias("reference_date"),
    )


def revenue_order() -> list:
    """Report order: revenue descending, then product and category ascending."""
    return [F.col("revenue").desc(), F.col("product_id").asc(), F.col("category").asc()]


def top_by_revenue(metrics: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows by revenue with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best ``n``
    rows, the final merge sees at most ``n`` per task); the rank is then
    numbered over those ``n`` rows only.
    """
    top = metrics.orderBy(*revenue_order()).limit(n)
    ranked = Window.orderBy(*revenue_order())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), *metrics.columns)
