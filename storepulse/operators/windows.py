"""Event-time windows over engagement events: the trend counts behind alerts.

An engagement event is a decoded line with non-null ``event_id``,
``event_type``, ``event_time`` and ``product_id``, an exact engagement type
(click, add_to_cart, purchase) and a valid ISO-8601 event time. Each event
lies in the ``size / slide`` epoch-aligned windows ``[s, s + size)`` that
contain it (four for 20 s sliding by 5 s). Counting is a plain
``groupBy(product_id, window)``: Spark expands each event into its windows
and counts partially before the shuffle, so a hot product only adds rows to
many small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.events import engagement_filter, parse_event_time, with_events

WINDOW_SIZE = "20 seconds"
WINDOW_SLIDE = "5 seconds"
WINDOW_SIZE_MS = 20_000
WINDOW_SLIDE_MS = 5_000
WATERMARK_DELAY_MS = 5_000
ALERT_MIN_COUNT = 3

# The four fields the live job reads from a line.
STREAM_FIELDS: tuple[str, ...] = ("event_id", "event_type", "event_time", "product_id")


def stream_events(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Events with event id, type and a valid event time (a millisecond timestamp)."""
    events = with_events(lines, fields=STREAM_FIELDS, keep=keep, numbers_as_written=True)
    return (
        events.where(F.col("event_id").isNotNull() & F.col("event_type").isNotNull())
        .withColumn("event_time", parse_event_time(F.col("event_time")))
        .where(F.col("event_time").isNotNull())
    )


def engagement_events(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The events the trend job counts: ``keep`` columns, product_id, event_time."""
    events = stream_events(lines, keep=keep)
    return events.where(engagement_filter(F.col("product_id"), F.col("event_type"))).select(
        *keep, "product_id", "event_time"
    )


def assign_windows(
    events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """One row per (event, containing window) with ``window_start`` / ``window_end``."""
    win = F.window("event_time", size, slide)
    return events.select("*", win.alias("_w")).select(
        *events.columns,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def window_counts(
    events: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
) -> DataFrame:
    """Events per (product_id, window); windows without events have no row."""
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = events.groupBy(F.col("product_id"), win.alias("_w")).agg(F.count("*").alias("count"))
    return counts.select(
        "product_id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "count",
    )


def alert_row_key(product_id: Column, window_end: Column) -> Column:
    """Store key of an alert: product id, '-', window end in epoch milliseconds."""
    return F.concat(product_id, F.lit("-"), F.unix_millis(window_end).cast("string"))


def as_alerts(counts: DataFrame, min_count: int = ALERT_MIN_COUNT) -> DataFrame:
    """Windows reaching the threshold, as alert rows keyed by ``row_key``."""
    return counts.where(F.col("count") >= min_count).select(
        alert_row_key(F.col("product_id"), F.col("window_end")).alias("row_key"),
        "product_id",
        F.col("count").cast("bigint").alias("count"),
        "window_start",
        "window_end",
    )


def final_watermark(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> Column:
    """Scalar: the latest event time minus the delay, one aggregate over the events before windowing."""
    latest = events.select(F.max("event_time")).scalar()
    return F.timestamp_millis(F.unix_millis(latest) - F.lit(delay_ms))


def closed_windows(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Counts of the windows that the final watermark has closed: ``window_end <= max(event_time) - delay``.

    The watermark is a scalar subquery compared on every row; no join or
    single-task window is needed.
    """
    return window_counts(events).where(F.col("window_end") <= final_watermark(events, delay_ms))
