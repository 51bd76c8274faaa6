"""The live feed between ingest and the trend job.

The feed is a streaming file sink: every 5 s trigger writes the new records
(``line_id``, ``arrival_time``, ``line``) as new files and then commits them
in the sink's metadata log. Readers that go through Spark (batch or stream)
list files from that log, so they only ever see finished files; a trigger
without new records writes no file. The trend job watches the feed every 2 s
and keeps its read position in its own checkpoint, so each line is emitted
once, also after a restart, and lines already in the feed at the first start
are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storepulse.streaming.records import LANDING_SCHEMA

FEED_TRIGGER = "5 seconds"
WATCH_TRIGGER = "2 seconds"


def _trigger(writer, replay: bool, interval: str):
    return writer.trigger(availableNow=True) if replay else writer.trigger(processingTime=interval)


def publish_feed(
    lines: DataFrame, feed_root: str, checkpoint_dir: str, replay: bool = False
) -> StreamingQuery:
    """Roll received lines into feed files every 5 s."""
    writer = (
        lines.select("line_id", "arrival_time", "line")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, replay, FEED_TRIGGER).start(feed_root)


def read_feed(spark: SparkSession, feed_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of finished files, oldest first."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_root)


def read_feed_batch(spark: SparkSession, feed_root: str) -> DataFrame:
    """Everything a reader sees in the feed now: committed files only."""
    return spark.read.schema(LANDING_SCHEMA).parquet(feed_root)


def stream_feed(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, replay: bool = False
) -> StreamingQuery:
    """Emit each feed line once (``line_id``, ``line``), checking for new files every 2 s."""
    writer = (
        lines.select("line_id", "line")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, replay, WATCH_TRIGGER).start(sink_dir)
