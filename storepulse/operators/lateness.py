"""Late data, judged the way the live job judges it, over recorded arrivals.

The live job keeps one watermark for all products: the latest event time of
the engagement events seen so far, minus 5 s. An event is late for a window
when the window already ended at or before the watermark set by the events
that arrived before it; it is then dropped from that window but still counts
in its other, open windows.

The batch form needs, for every event, the running maximum of event time
over all earlier arrivals. A single ordered window over the whole input would
run in one task, so the scan is split into arrival slots of ten seconds. Each
slot's own maximum comes from a plain aggregate, one row per slot crosses to
the next ones as a running maximum, and the order within a slot is settled by
a window over that slot alone. The number of slots follows from the time
covered, not from the data or the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.windows import (
    WATERMARK_DELAY_MS,
    WINDOW_SIZE_MS,
    WINDOW_SLIDE_MS,
    assign_windows,
)

ARRIVAL_ORDER = ("arrival_time", "line_id")
SLOT_MS = 10_000


def with_prior_max(events: DataFrame, slot_ms: int = SLOT_MS) -> DataFrame:
    """Add ``prior_max_ms``: the latest event time (epoch ms) among events that
    arrived strictly earlier, by (arrival_time, line_id); null for the first.

    ``events`` needs ``arrival_time``, ``line_id`` and ``event_time``.
    """
    slotted = events.withColumns(
        {"_ms": F.unix_millis("event_time"), "_slot": F.floor(F.unix_millis("arrival_time") / slot_ms)}
    )
    per_slot = slotted.groupBy("_slot").agg(F.max("_ms").alias("_slot_max"))
    earlier_slots = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slot.select("_slot", F.max("_slot_max").over(earlier_slots).alias("_carried"))
    earlier = Window.partitionBy("_slot").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = slotted.withColumn("_local", F.max("_ms").over(earlier))
    prior = F.greatest(F.col("_local"), F.col("_carried"))
    joined = local.join(carried, "_slot")
    return joined.withColumn("prior_max_ms", prior).drop("_ms", "_slot", "_local", "_carried")


def watermarks(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per event, the watermark after it: latest event time up to and including it, minus the delay."""
    prior = with_prior_max(events)
    own = F.unix_millis("event_time")
    latest = F.greatest(F.col("prior_max_ms"), own)
    return prior.withColumn("watermark", F.timestamp_millis(latest - F.lit(delay_ms)))


def late_pairs(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Every (event, window) pair the live job drops, with the watermark it met."""
    prior = with_prior_max(events).where(F.col("prior_max_ms").isNotNull())
    windows = assign_windows(prior)
    limit = F.col("prior_max_ms") - F.lit(delay_ms)
    return windows.where(F.unix_millis("window_end") <= limit).withColumn(
        "watermark", F.timestamp_millis(limit)
    )


def on_time_pairs(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Every (event, window) pair the live job keeps."""
    windows = assign_windows(with_prior_max(events))
    limit = F.col("prior_max_ms") - F.lit(delay_ms)
    return windows.where(F.col("prior_max_ms").isNull() | (F.unix_millis("window_end") > limit))


def late_window_count(
    events_with_prior: DataFrame,
    delay_ms: int = WATERMARK_DELAY_MS,
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
) -> DataFrame:
    """Add ``late_windows``: how many of the event's windows were already closed.

    The window ends of an event at time t are b + slide, ..., b + size with
    b = floor(t / slide) * slide, so the count follows from arithmetic
    without expanding the windows.
    """
    per_event = size_ms // slide_ms
    base = F.floor(F.unix_millis("event_time") / slide_ms) * slide_ms
    limit = F.col("prior_max_ms") - F.lit(delay_ms)
    closed = F.floor((limit - base) / slide_ms)
    count = F.when(
        F.col("prior_max_ms").isNull(), F.lit(0)
    ).otherwise(F.least(F.greatest(closed, F.lit(0)), F.lit(per_event)))
    return events_with_prior.withColumn("late_windows", count.cast("int"))
