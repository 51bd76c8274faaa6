"""Trend windows, alerts and late-data reports over the recorded archive.

These are the batch forms of the live job: the same engagement filter,
windows and threshold, applied to every streamed line at once. The lateness
reports replay the live job's watermark in arrival order (arrival time, then
line id) to show what a stream over the same arrivals drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import lateness, windows
from storepulse.sources.storage import stored
from storepulse.sources.tables import event_lines, utc_date


def _engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.engagement_events(event_lines(spark, data_dir), keep=("line_id",))


def arrived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement events with their arrival, decoded once and stored: the reports below read them twice."""
    events = windows.engagement_events(event_lines(spark, data_dir), keep=lateness.ARRIVAL_ORDER)
    return stored(events.select(*lateness.ARRIVAL_ORDER, "product_id", "event_time"), "engagement-events")


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engagement event in each of its four 20 s windows sliding by 5 s."""
    placed = windows.assign_windows(_engagement(spark, data_dir))
    return placed.select("line_id", "product_id", "event_time", "window_start", "window_end")


def trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement events per product and sliding window over the whole archive."""
    return windows.window_counts(_engagement(spark, data_dir))


def trend_counts_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement events per product and tumbling 20 s window."""
    return windows.window_counts(_engagement(spark, data_dir), slide=None)


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sliding window with at least three engagement events, keyed for the store."""
    return windows.as_alerts(windows.window_counts(_engagement(spark, data_dir)))


def closed_window_alerts(spark: SparkSession, data_dir: str, arrived: DataFrame | None = None) -> DataFrame:
    """The alerts a live run stores when nothing is late: windows closed by the
    final watermark that reach the threshold.

    ``arrived`` is what :func:`arrived_events` gave, to decode the lines once for several reports.
    """
    events = arrived_events(spark, data_dir) if arrived is None else arrived
    return windows.as_alerts(windows.closed_windows(events))


def watermark_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared watermark after each engagement event, in arrival order."""
    marked = lateness.watermarks(arrived_events(spark, data_dir))
    return marked.select("line_id", "event_time", "watermark")


def drop_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (event, window) pair the live job drops because the window had closed."""
    late = lateness.late_pairs(arrived_events(spark, data_dir))
    return late.select("line_id", "product_id", "window_start", "window_end", "watermark")


def trend_counts_on_time(spark: SparkSession, data_dir: str, arrived: DataFrame | None = None) -> DataFrame:
    """Per product window, the events not late for it; open windows included. For ``arrived`` see above."""
    kept = lateness.on_time_pairs(arrived_events(spark, data_dir) if arrived is None else arrived)
    return kept.groupBy("product_id", "window_start", "window_end").agg(F.count("*").alias("count"))


def late_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: late (event, window) pairs, events affected, events lost."""
    prior = lateness.with_prior_max(arrived_events(spark, data_dir))
    counted = lateness.late_window_count(prior)
    per_window = windows.WINDOW_SIZE_MS // windows.WINDOW_SLIDE_MS
    return counted.groupBy(utc_date(F.col("arrival_time")).alias("day")).agg(
        F.sum("late_windows").cast("bigint").alias("late_pairs"),
        F.count(F.when(F.col("late_windows") > 0, 1)).alias("events_affected"),
        F.count(F.when(F.col("late_windows") >= per_window, 1)).alias("events_lost"),
    )
