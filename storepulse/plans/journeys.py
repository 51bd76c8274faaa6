"""Reports that follow one order, one shopping session or one trend through the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.events import parse_event_time, with_events
from storepulse.operators.windows import WINDOW_SIZE_MS
from storepulse.plans.alerts import upsert_alerts
from storepulse.sources.alert_store import key_window_end_ms
from storepulse.sources.tables import archive_lines


def _timed_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Streamed and backfilled events with an id, a type and a valid time, and these fields as text."""
    needed = ("event_id", "event_type", "event_time", *fields)
    events = with_events(archive_lines(spark, data_dir), fields=needed, numbers_as_written=True)
    events = events.where("event_id IS NOT NULL AND event_type IS NOT NULL")
    return events.withColumn("event_time", parse_event_time(F.col("event_time"))).where("event_time IS NOT NULL")


def track_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: first purchase, latest shipping status with its time, and first delivery.

    One aggregate, so neither repeated lines nor their order matter. Of several
    statuses at the latest time, the last in byte order counts. Orders with
    only purchases or only shipments have a row with nulls for the rest.
    """
    events = _timed_events(spark, data_dir, "order_id", "shipping_status").where("order_id IS NOT NULL")
    bought = F.col("event_type") == "purchase"
    shipped = (F.col("event_type") == "shipment_update") & F.col("shipping_status").isNotNull()
    latest = F.max(F.when(shipped, F.struct(F.col("event_time").alias("time"), F.col("shipping_status").alias("status"))))
    orders = events.where(bought | shipped).groupBy("order_id").agg(
        F.min(F.when(bought, F.col("event_time"))).alias("purchased_at"),
        latest.alias("latest"),
        F.min(F.when(shipped & (F.col("shipping_status") == "delivered"), F.col("event_time"))).alias("delivered_at"),
    )
    status = (F.col("latest.status").alias("status"), F.col("latest.time").alias("status_time"))
    return orders.select("order_id", "purchased_at", *status, "delivered_at")


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that a shopper put in the cart during a session but did not buy in it."""
    keys = ("user_id", "session_id", "product_id")
    events = _timed_events(spark, data_dir, *keys).where("event_type IN ('add_to_cart', 'purchase')").dropna(subset=list(keys))
    added = F.when(F.col("event_type") == "add_to_cart", F.col("event_time"))
    carts = events.groupBy(*keys).agg(
        F.min(added).alias("first_added"),
        F.max(added).alias("last_added"),
        F.count_if(F.col("event_type") == "purchase").alias("bought"),
    )
    return carts.where("bought = 0").drop("bought")


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping alert windows of a product as one episode, from the alert store after the upsert.

    Windows that only touch are episodes of their own. Product and window come
    from the row key, so alerts with missing cells count too.
    """
    end = key_window_end_ms(F.col("row_key"))
    alerts = upsert_alerts(spark, data_dir).select(
        F.regexp_extract("row_key", r"(?s)^(.*)-[0-9]+$", 1).alias("product_id"), end.alias("end"), "count"
    ).where("end IS NOT NULL")
    in_order = Window.partitionBy("product_id").orderBy("end")
    begins = F.coalesce(F.col("end") - F.lag("end").over(in_order) >= WINDOW_SIZE_MS, F.lit(True))
    numbered = alerts.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    return numbered.groupBy("product_id", "episode").agg(
        F.timestamp_millis(F.min("end") - WINDOW_SIZE_MS).alias("started"),
        F.timestamp_millis(F.max("end")).alias("ended"),
        F.count("*").alias("alerts"),
        F.max("count").alias("peak_count"),
    ).drop("episode")
