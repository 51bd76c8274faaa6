"""A clean, typed event table from the raw archive, and a quarantine for lines that break the contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.events import EVENT_FIELDS, parse_event_time
from storepulse.plans.events import contract_findings, typed_events
from storepulse.sources.storage import new_folder
from storepulse.sources.tables import backfill_lines, event_lines, utc_date

EVENTS_SCHEMA = (
    "event_id STRING, event_type STRING, event_time TIMESTAMP, user_id STRING, session_id STRING, product_id STRING, "
    "category STRING, quantity BIGINT, unit_price DOUBLE, order_id STRING, shipping_status STRING, event_date DATE"
)


def checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived line with its time of receipt, its typed fields and the rules it breaks (``broken``).

    A shipping status off the suggested list breaks no rule here.
    """
    live = event_lines(spark, data_dir).select(F.col("arrival_time").alias("received_at"), "line")
    history = backfill_lines(spark, data_dir).select(F.col("loaded_at").alias("received_at"), "line")
    typed = typed_events(live.unionByName(history), keep=("received_at", "line"), keep_unparsed=True)
    return typed.withColumn("broken", F.filter(contract_findings(), lambda finding: finding["rule"] != "unlisted_status"))


def first_received(good: DataFrame) -> DataFrame:
    """One typed row per event id: the line received first, of several at that time the first in byte order."""
    typed = {
        "event_time": parse_event_time(F.col("event_time")),
        "quantity": F.col("quantity_value"),
        "unit_price": F.col("unit_price_value"),
    }
    fields = F.struct(*[typed.get(f, F.col(f)).alias(f) for f in EVENT_FIELDS if f != "event_id"])
    return good.groupBy("event_id").agg(F.min_by(fields, F.struct("received_at", "line")).alias("first")).select("event_id", "first.*")


def curate_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each event once to ``<folder>/events``, by UTC event date, and bad lines to ``<folder>/quarantine``.

    Bad lines are kept unchanged with the rules they break. ``folder`` must be
    new, so that readers of an earlier table are never disturbed; by default it
    lies under the session's shared root. Returns the events as written.
    """
    root = folder or new_folder(spark, "curated")
    lines = checked_lines(spark, data_dir)
    lines.where(F.size("broken") > 0).select("received_at", "line", "broken").write.parquet(f"{root}/quarantine")
    events = first_received(lines.where(F.size("broken") == 0)).withColumn("event_date", utc_date(F.col("event_time")))
    events.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(f"{root}/events")
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{root}/events").select(*EVENT_FIELDS)
