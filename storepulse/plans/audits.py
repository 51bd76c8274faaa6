"""Audits that compare what the jobs left behind with what they should have left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import metrics
from storepulse.plans import daily, trends
from storepulse.sources import alert_store
from storepulse.sources.storage import new_folder
from storepulse.sources.tables import archive_lines, event_lines, read_table


def _hour_start(ts: Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def compare_branches(archived: DataFrame, fed: DataFrame) -> DataFrame:
    """Per line id: its arrival hour, the branch that lacks it (``missing_in``), and whether its text was ``altered``.

    ``archived`` has ``line_id``, ``arrival_time`` and ``line``; ``fed`` has
    ``line_id``, ``arrival_time`` and ``line_crc32`` and may repeat a line.
    Only ids, times and checksums cross the single shuffle.
    """
    archive_rows = archived.select("line_id", F.col("arrival_time").alias("archived_at"), F.crc32("line").alias("archived_crc"))
    feed_rows = fed.select("line_id", F.col("arrival_time").alias("fed_at"), F.col("line_crc32").alias("fed_crc"))
    lines = archive_rows.unionByName(feed_rows, allowMissingColumns=True).groupBy("line_id").agg(
        F.min("archived_at").alias("archived_at"),
        F.min("fed_at").alias("fed_at"),
        F.collect_set("archived_crc").alias("archived_crcs"),
        F.collect_set("fed_crc").alias("fed_crcs"),
    )
    missing_in = F.when(F.col("archived_at").isNull(), "archive").when(F.col("fed_at").isNull(), "feed")
    return lines.select(
        "line_id",
        _hour_start(F.coalesce("archived_at", "fed_at")).alias("hour"),
        missing_in.alias("missing_in"),
        (missing_in.isNull() & ~F.arrays_overlap("archived_crcs", "fed_crcs")).alias("altered"),
    )


def reconcile_feed_archive(spark: SparkSession, data_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Per arrival hour, the lines that only one of the two ingest branches holds and those that differ.

    The missing lines themselves (``line_id``, ``missing_in``) are listed in
    ``listing_dir``, a new folder under the session's shared root by default.
    """
    lines = compare_branches(event_lines(spark, data_dir), read_table(spark, data_dir, "feed_log"))
    listing = lines.where("missing_in IS NOT NULL").select("line_id", "missing_in")
    listing.write.parquet(listing_dir or new_folder(spark, "missing-lines"))
    return lines.groupBy("hour").agg(
        F.count_if(F.col("missing_in") == "archive").alias("missing_in_archive"),
        F.count_if(F.col("missing_in") == "feed").alias("missing_in_feed"),
        F.count_if("altered").alias("altered"),
    )


def audit_published_metrics(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per date, whether the published rows are still what the archive gives.

    ``status`` is ``current``, ``stale``, ``unpublished`` or, for dates without
    archived lines, ``no_source``. ``table`` names the published table; without
    it the recorded history is audited. Row texts compare exactly, money and
    rates to two decimals.
    """
    published = spark.table(table) if table else read_table(spark, data_dir, "metric_history")
    cents = {c: F.round(c, 2) for c in ("revenue", "conversion_rate_pct")}
    published = published.select(*metrics.METRIC_COLUMNS).withColumns({**cents, "published": F.lit(1), "expected": F.lit(0)})
    expected = daily.daily_metrics_all_days(spark, data_dir).withColumns({"published": F.lit(0), "expected": F.lit(1)})

    def totals(differs: Column) -> list[Column]:
        return [F.sum("published").alias("published"), F.sum("expected").alias("expected"), differs.alias("differs")]

    rows = published.unionByName(expected).groupBy(*metrics.METRIC_COLUMNS)
    rows = rows.agg(*totals(F.sum("published") != F.sum("expected")))
    groups = rows.groupBy("reference_date", "product_id", "category").agg(*totals(F.max("differs")))
    dates = groups.groupBy("reference_date").agg(*totals(F.max("differs")), F.count_if(F.col("published") > 0).alias("distinct"))
    archived = archive_lines(spark, data_dir).select(F.date_format("day", "yyyy-MM-dd").alias("reference_date")).distinct()
    both = dates.join(archived.withColumn("archived", F.lit(True)), "reference_date", "full_outer").fillna(0)
    status = (
        F.when(F.col("archived").isNull(), "no_source")
        .when(~F.coalesce("differs", F.lit(False)), "current")
        .when(F.col("published") == 0, "unpublished")
        .otherwise("stale")
    )
    return both.select(
        "reference_date",
        F.col("published").alias("published_rows"),
        F.col("expected").alias("expected_rows"),
        (F.col("published") - F.col("distinct")).alias("repeated_rows"),
        status.alias("status"),
    )


def audit_live_alerts(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """What late data cost each alert of the live job that filled ``store_dir`` from the same lines.

    Per alert of the whole archive: its count there, the count of events that
    were on time, and the stored count (null if the store lacks the alert).
    """
    arrived = trends.arrived_events(spark, data_dir)
    window = ["product_id", "window_start", "window_end"]
    alerts = trends.closed_window_alerts(spark, data_dir, arrived).withColumnRenamed("count", "batch_count")
    on_time = trends.trend_counts_on_time(spark, data_dir, arrived).withColumnRenamed("count", "on_time_count")
    stored = alert_store.read_store(spark, store_dir).select("row_key", F.col("count").alias("store_count"))
    compared = alerts.join(on_time, window, "left").join(stored, "row_key", "left")
    return compared.select("row_key", "store_count", F.coalesce("on_time_count", F.lit(0)).alias("on_time_count"), "batch_count")
