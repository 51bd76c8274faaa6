"""The live trend job on Structured Streaming.

Feed lines are decoded (four fields), filtered to engagement events, stamped
with a watermark 5 s behind the latest event time and counted per product in
20 s windows sliding by 5 s. The filter runs before the watermark, so
shipments and malformed lines never move event time. In append mode each
window is emitted once, when the watermark passes its end, and its state is
then dropped; rows for windows that had already closed are dropped as late.
Counts are partial per task before the state store's shuffle, and the state
holds one counter per open (product, window), not the events.

Closed windows reaching 3 events are upserted into the alert store from
``foreachBatch``: each micro-batch appends its whole rows as one partition
labelled by the query id and batch id, so re-running a batch after a
failure replaces that same partition and leaves the store unchanged.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.formats import trend_json
from storepulse.operators import windows
from storepulse.sources import alert_store

WATERMARK_DELAY = "5 seconds"
WATCH_TRIGGER = "2 seconds"


def _trigger(writer, replay: bool, interval: str = WATCH_TRIGGER):
    return writer.trigger(availableNow=True) if replay else writer.trigger(processingTime=interval)


def window_count_stream(lines: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Append-mode window counts of a stream of feed lines."""
    events = windows.engagement_events(lines, keep=())
    watermarked = events.withWatermark("event_time", delay)
    return windows.window_counts(watermarked)


def stream_trend_counts(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, replay: bool = False
) -> StreamingQuery:
    """Write every closed product window once, as Parquet rows."""
    writer = (
        window_count_stream(lines)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, replay).start(sink_dir)


def emit_trends(
    lines: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    replay: bool = False,
    sink_format: str = "parquet",
) -> StreamingQuery:
    """Emit every closed window, below the threshold too, with its compact JSON line.

    ``sink_format="console"`` prints the lines instead of storing them.
    """
    rows = window_count_stream(lines).select(
        "product_id", "window_start", "window_end", trend_json().alias("trend")
    )
    writer = rows.writeStream.outputMode("append").format(sink_format).option(
        "checkpointLocation", checkpoint_dir
    )
    if sink_format == "console":
        return _trigger(writer.option("truncate", "false"), replay).start()
    return _trigger(writer, replay).start(sink_dir)


def _query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the query when its checkpoint began."""
    return json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]


def stream_trend_alerts(
    lines: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    replay: bool = False,
    min_count: int = windows.ALERT_MIN_COUNT,
) -> StreamingQuery:
    """The live job: upsert every closed window counting at least ``min_count``.

    Writes are labelled by the streaming query's id, which its checkpoint keeps,
    and the batch number. A restart replaces its own unfinished batch; jobs
    with checkpoints of their own add to the same store.
    """
    alert_store.create_store(lines.sparkSession, store_dir)
    query_id: list[str] = []

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = windows.as_alerts(batch, min_count)
        if not query_id:
            query_id.append(_query_id(batch.sparkSession, checkpoint_dir))
        label = f"stream-{query_id[0]}-{batch_id:012d}"
        alert_store.upsert(batch.sparkSession, store_dir, alerts, label=label)

    writer = (
        window_count_stream(lines)
        .writeStream.outputMode("append")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, replay).start()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows a streaming file sink has committed."""
    return spark.read.parquet(sink_dir)
