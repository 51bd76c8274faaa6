"""Reports over the trend alert store and the batch upsert into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import windows
from storepulse.sources import alert_store
from storepulse.sources.storage import new_folder, stored
from storepulse.sources.tables import event_lines, read_table, utc_date


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_cells")


def scan_alerts(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Stored alerts as rows: latest version of each cell, missing cells null.

    ``row_key`` or ``product_id`` narrow the scan; the key filter is applied
    to the cells before they are grouped, so it reaches the Parquet scan.
    """
    cells = _cells(spark, data_dir)
    if row_key is not None:
        cells = cells.where(F.col("row_key") == F.lit(row_key))
    rows = alert_store.store_rows(cells)
    if product_id is not None:
        rows = rows.where(F.col("product_id") == F.lit(product_id))
    return rows


def first_alerts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored alerts in row-key byte order (Spark compares UTF-8 bytes)."""
    return scan_alerts(spark, data_dir).orderBy("row_key").limit(n)


def partial_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts left incomplete by a writer that stopped between cells."""
    return alert_store.missing_cells(_cells(spark, data_dir))


def alert_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored alert, how long after its window closed it reached the store.

    The window end comes from the row key; ``first_write`` and ``last_write``
    are the earliest and latest cell versions of the key, and ``delay_ms`` is
    ``first_write`` minus the window end in whole milliseconds (fraction dropped). Large delays show the watermark or
    the store writes falling behind. One aggregate per key.
    """
    cells = _cells(spark, data_dir)
    per_key = cells.groupBy("row_key").agg(
        F.min("write_time").alias("first_write"), F.max("write_time").alias("last_write")
    )
    end_ms = alert_store.key_window_end_ms(F.col("row_key"))
    return per_key.select(
        "row_key",
        F.timestamp_millis(end_ms).alias("window_end"),
        "first_write",
        "last_write",
        (F.unix_millis("first_write") - end_ms).alias("delay_ms"),
    )


def alerts_per_product_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and UTC day of the window end: alert windows and the peak count.

    A compact daily view of the trend alerts over the whole archive; two
    aggregates, each partial before its shuffle.
    """
    alerts = windows.as_alerts(windows.window_counts(windows.engagement_events(event_lines(spark, data_dir))))
    return alerts.groupBy("product_id", utc_date(F.col("window_end")).alias("day")).agg(
        F.count("*").alias("alert_windows"),
        F.max("count").alias("peak_count"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_end").alias("last_window_end"),
    )


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the store with a batch recount of closed windows.

    Compared keys are every batch alert and every stored key whose window end
    lies between the earliest engagement event time and the final watermark;
    each gets a status: match, count_differs, missing_in_store, only_in_store.
    """
    decoded = windows.engagement_events(event_lines(spark, data_dir)).select("product_id", "event_time")
    events = stored(decoded, "engagement-events")
    batch = windows.as_alerts(windows.closed_windows(events))
    earliest_ms = F.unix_millis(events.select(F.min("event_time")).scalar())
    closing_ms = F.unix_millis(windows.final_watermark(events))
    recorded = scan_alerts(spark, data_dir)
    end_ms = alert_store.key_window_end_ms(F.col("row_key"))
    in_range = recorded.where((end_ms >= earliest_ms) & (end_ms <= closing_ms)).select(
        "row_key", F.col("count").alias("store_count"), F.lit(True).alias("_in_store")
    )
    both = batch.select("row_key", F.col("count").alias("batch_count"), F.lit(True).alias("_in_batch")).join(
        in_range, "row_key", "full_outer"
    )
    status = (
        F.when(F.col("_in_batch").isNull(), F.lit("only_in_store"))
        .when(F.col("_in_store").isNull(), F.lit("missing_in_store"))
        .when(F.col("store_count") == F.col("batch_count"), F.lit("match"))
        .otherwise(F.lit("count_differs"))
    )
    return both.select("row_key", "store_count", "batch_count", status.alias("status"))


def upsert_alerts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the recorded store, upsert every batch trend alert into it and read it back.

    ``store_dir`` defaults to a fresh folder under the session's shared root.
    """
    path = store_dir or new_folder(spark, "alert-store")
    alert_store.write_store(scan_alerts(spark, data_dir), path)
    alerts = windows.as_alerts(windows.window_counts(windows.engagement_events(event_lines(spark, data_dir))))
    alert_store.upsert(spark, path, alerts, label="trend-alerts")
    return alert_store.read_store(spark, path)
