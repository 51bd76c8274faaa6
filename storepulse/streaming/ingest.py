"""Structured Streaming ingest: landing files to the raw archive and the live feed.

Collectors drop finished files of received lines into a landing folder. Each
record is the line exactly as received plus its receipt envelope: a
``line_id`` sequence number and the ``arrival_time``. Producers must write a
file under a hidden name (leading '.' or '_') and rename it when complete,
because the file source reads every visible file once.

One source feeds two independent streaming queries, each with its own
checkpoint, so both branches hold each line exactly once across restarts:

* the archive: verbatim text partitioned by arrival year/month/day/hour; each
  micro-batch (a 10 s processing-time trigger) starts new files, so files roll
  by time, never by size or count;
* the live feed: see :mod:`storepulse.streaming.feed`.

``replay=True`` runs a query with an ``availableNow`` trigger: it processes
everything present and stops, which is how recorded arrivals are re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.sources.tables import utc_folder_parts
from storepulse.streaming.feed import publish_feed
from storepulse.streaming.records import LANDING_SCHEMA
ARCHIVE_TRIGGER = "10 seconds"
HOUR_PARTS = ("year", "month", "day", "hour")


def read_landing(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as an unbounded stream of received lines."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, replay: bool, interval: str):
    return writer.trigger(availableNow=True) if replay else writer.trigger(processingTime=interval)


def ingest_lines(
    lines: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    start_time: str,
    replay: bool = False,
) -> StreamingQuery:
    """Take in new lines, unparsed, skipping those present before ``start_time``.

    ``start_time`` (ISO-8601 instant) is the moment the job was first started:
    lines that had arrived before it are treated as already there. Restarts
    pass the same value; the checkpoint records which files were read, so no
    line is read twice.
    """
    start = F.lit(start_time).cast("timestamp")
    taken = lines.where(F.col("arrival_time") >= start).select("line_id", "line")
    writer = taken.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, replay, ARCHIVE_TRIGGER).start(sink_dir)


def archive_stream(
    lines: DataFrame, archive_root: str, checkpoint_dir: str, replay: bool = False
) -> StreamingQuery:
    """Append lines verbatim as text under their arrival hour, new files per trigger."""
    rows = lines.select(*utc_folder_parts(F.col("arrival_time")), "line")
    writer = (
        rows.writeStream.format("text")
        .option("checkpointLocation", checkpoint_dir)
        .option("lineSep", "\n")
        .partitionBy(*HOUR_PARTS)
    )
    return _trigger(writer, replay, ARCHIVE_TRIGGER).start(archive_root)


def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    archive_root: str,
    feed_root: str,
    checkpoint_root: str,
    replay: bool = False,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Fan one landing source out to the archive and to the live feed.

    Two independent queries, each with its own checkpoint under
    ``checkpoint_root``, so each branch holds every line exactly once, also
    when one branch is restarted without the other.
    """
    lines = read_landing(spark, landing_dir, files_per_trigger)
    root = checkpoint_root.rstrip("/")
    return [
        archive_stream(lines, archive_root, f"{root}/archive", replay=replay),
        publish_feed(lines, feed_root, f"{root}/feed", replay=replay),
    ]


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The streamed archive (committed files only) with its folder as zero-padded text."""
    raw = spark.read.option("lineSep", "\n").text(archive_root)
    folder = [
        F.lpad(F.col(c).cast("string"), 4 if c == "year" else 2, "0").alias(c) for c in HOUR_PARTS
    ]
    return raw.select(*folder, F.col("value").alias("line"))


def archived_lines_with_ids(archived: DataFrame, delivered: DataFrame) -> DataFrame:
    """The archive's lines with the ids of the delivered records (``line_id``, ``arrival_time``, ``line``).

    The archive must hold every delivered text in its arrival folder exactly as
    often as it was delivered; otherwise this is an error. Totals of the texts'
    digests are compared for each hour, so that only these cross a shuffle. The
    texts that differ are counted one by one only if an hour's totals do.
    """
    rows = delivered.select("line_id", *utc_folder_parts(F.col("arrival_time")), "line")
    digest = F.sha2("line", 256).alias("digest")
    copies = archived.select(*HOUR_PARTS, digest, F.lit(1).alias("n")).unionByName(
        rows.select(*HOUR_PARTS, digest, F.lit(-1).alias("n"))
    )
    if differing_hours(copies).isEmpty():
        return rows
    differing = copies.groupBy(*HOUR_PARTS, "digest").agg(F.sum("n").alias("n")).where("n != 0").count()
    raise ValueError(f"{differing} texts are not in the archive as often as they were delivered")


def differing_hours(copies: DataFrame) -> DataFrame:
    """Hours in which the copies of the digests, ``n`` each, do not cancel out.

    128 bits of each digest are summed in four parts, which cannot overflow.
    """
    halves = [F.xxhash64("digest"), F.xxhash64("digest", F.lit(1))]
    parts = [part for half in halves for part in (F.shiftright(half, 32), half.bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.sum(F.col("n") * part).alias(f"part_{k}") for k, part in enumerate(parts)]
    totals = copies.groupBy(*HOUR_PARTS).agg(F.sum("n").alias("n"), *sums)
    return totals.where("n != 0 OR part_0 != 0 OR part_1 != 0 OR part_2 != 0 OR part_3 != 0").select(*HOUR_PARTS)
