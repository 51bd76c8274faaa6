"""The raw archive: received lines kept verbatim as text, foldered by arrival hour.

Layout under the archive root (Hive-style folder names so Spark discovers the
partitions)::

    year=YYYY/month=MM/day=DD/hour=HH/events-<roll>.txt

A roll is a 10 s slot of arrival time: each file holds the lines received in
one slot, in arrival order, and rolling depends only on time, never on size or
count. Backfilled history goes under its own root, one folder per loaded file
inside the target hour, so a reload replaces exactly that file's copy::

    year=YYYY/month=MM/day=DD/hour=HH/file=<name>/part-*.txt

Text is written and read with '\\n' as the only line separator, so a line's
own trailing carriage return survives the round trip.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.tables import utc_folder_parts

ROLL_MS = 10_000
ROLLS_PER_HOUR = 3_600_000 // ROLL_MS
HOUR_PARTS = ("year", "month", "day", "hour")
NO_HOUR = "__HIVE_DEFAULT_PARTITION__"
ROLL_FILES_SCHEMA = "roll BIGINT, written STRING"


def roll_of(arrival: Column, roll_ms: int = ROLL_MS) -> Column:
    """Start (epoch ms) of the arrival slot a line is rolled into."""
    return (F.floor(F.unix_millis(arrival) / roll_ms) * roll_ms).cast("bigint")


def archive_rows(lines: DataFrame) -> DataFrame:
    """Received lines with their arrival folder (zero-padded UTC text) and roll."""
    return lines.select(
        "line_id",
        *utc_folder_parts(F.col("arrival_time")),
        roll_of(F.col("arrival_time")).alias("roll"),
        "line",
    )


def write_archive(rows: DataFrame, root: str) -> None:
    """Write archive rows as text under their year, month, day and hour of arrival, one file per ten-second roll.

    An hour is written as a whole: writing it again replaces it, so pass all of
    its lines. Tasks write the files into a hidden folder of the archive first;
    the hours are replaced when all files are complete.
    """
    spark = rows.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    _by_roll(rows).mapInArrow(_roll_writer(staging), ROLL_FILES_SCHEMA).write.parquet(f"{staging}/rolls")
    rolls = spark.read.schema(ROLL_FILES_SCHEMA).parquet(f"{staging}/rolls")
    hour = utc_folder_parts(F.timestamp_millis("roll"))
    _clear_hours(rolls.select(*hour).distinct(), root)
    folders = [F.concat(F.lit(f"{name}="), F.coalesce(part, F.lit(NO_HOUR))) for name, part in zip(HOUR_PARTS, hour, strict=True)]
    file = F.concat(F.lit("events-"), F.coalesce(F.col("roll").cast("string"), F.lit("none")), F.lit(".txt"))
    moves = rolls.select("written", F.concat_ws("/", *folders, file).alias("file"))
    moves.mapInArrow(_file_mover(staging, root), "file STRING").write.format("noop").mode("overwrite").save()
    store, path = fs.FileSystem.from_uri(staging)
    store.delete_dir(path)


def _by_roll(rows: DataFrame) -> DataFrame:
    """``roll`` and ``text`` (the line with its end, as bytes), each roll in one task and in order of line id.

    A task takes the rolls at one place within the hour. With more shuffle
    partitions than an hour has rolls, the hours are dealt out as well.
    """
    sets = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // ROLLS_PER_HOUR)
    number = F.floor(F.col("roll") / ROLL_MS)
    hour_set = F.pmod(F.floor(number / ROLLS_PER_HOUR), F.lit(sets))
    task = hour_set * ROLLS_PER_HOUR + F.pmod(number, F.lit(ROLLS_PER_HOUR))
    dealt = rows.select("roll", "line_id", "line").repartitionById(sets * ROLLS_PER_HOUR, F.coalesce(task, F.lit(0)).cast("int"))
    text = F.concat(F.coalesce("line", F.lit("")), F.lit("\n")).cast("binary")
    return dealt.sortWithinPartitions("roll", "line_id").select("roll", text.alias("text"))


def _roll_writer(staging: str):
    """Writes a file for each roll of a task; a second attempt of the task writes files of its own."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(staging)
        attempt, file = uuid.uuid4().hex, None
        rolls: list[int | None] = []
        for batch in batches:
            lines = zip(batch.column("roll").to_pylist(), batch.column("text").to_pylist(), strict=True)
            for roll, own in groupby(lines, key=lambda line: line[0]):
                if file is None:
                    store.create_dir(posixpath.join(path, attempt), recursive=True)
                if file is None or roll != rolls[-1]:
                    if file is not None:
                        file.close()
                    file = store.open_output_stream(posixpath.join(path, attempt, str(len(rolls))), compression=None)
                    rolls.append(roll)
                file.write(b"".join(text for _, text in own))
        if file is not None:
            file.close()
        written = pa.array([f"{attempt}/{k}" for k in range(len(rolls))], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(rolls, pa.int64()), written], ["roll", "written"])

    return write


def _clear_hours(hours: DataFrame, root: str) -> None:
    """Replace the given hours by folders that hold no line, only a file that readers skip for its name."""
    (
        hours.repartition(hours.sparkSession.sparkContext.defaultParallelism, *HOUR_PARTS)
        .select(*HOUR_PARTS, F.lit("").alias("line"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.output.basename", "_hour")
        .partitionBy(*HOUR_PARTS)
        .text(root)
    )


def _file_mover(staging: str, root: str):
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, source = fs.FileSystem.from_uri(staging)
        _, target = fs.FileSystem.from_uri(root)
        for batch in batches:
            for row in batch.to_pylist():
                written = posixpath.join(source, row["written"])
                if store.get_file_info(written).type != fs.FileType.NotFound:  # else an earlier attempt moved it
                    store.move(written, posixpath.join(target, row["file"]))
            yield batch.select(["file"])

    return move


def backfill_rows(effective: DataFrame) -> DataFrame:
    """Backfill lines in force with their target folder (zero-padded UTC text)."""
    return effective.select(
        "file_name",
        *utc_folder_parts(F.col("target_hour")),
        "line_no",
        "line",
    )


def write_backfill(rows: DataFrame, root: str) -> None:
    """Write backfill rows as text, one folder per loaded file in its target hour.

    Dynamic partition overwrite replaces a reloaded file's copy in that hour
    and leaves every other hour and file untouched.
    """
    (
        rows.withColumnRenamed("file_name", "file")
        .repartition(*HOUR_PARTS, "file")
        .sortWithinPartitions(*HOUR_PARTS, "file", "line_no")
        .select(*HOUR_PARTS, "file", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*HOUR_PARTS, "file")
        .text(root)
    )


def read_text_archive(spark: SparkSession, root: str) -> DataFrame:
    """All lines under an archive root with its folder columns as text."""
    df = spark.read.option("lineSep", "\n").text(root)
    folder = [F.lpad(F.col(c).cast("string"), 4 if c == "year" else 2, "0").alias(c) for c in HOUR_PARTS]
    return df.select(*folder, F.col("value").alias("line"))


def read_archived_lines(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Every line under the given roots with its archive ``day`` (DATE), which only its folder decides.

    The roots themselves are read, so that of a streamed archive only committed
    files count. A filter on ``day`` prunes folders.
    """
    day = F.make_date(*[F.col(c).cast("int") for c in HOUR_PARTS[:3]]).alias("day")
    archives = [spark.read.option("lineSep", "\n").text(root).select(day, F.col("value").alias("line")) for root in roots]
    return reduce(DataFrame.unionByName, archives)


def read_archive_day(spark: SparkSession, roots: list[str], day: str) -> DataFrame:
    """Every line archived on ``day`` (YYYY-MM-DD) under the given roots: hour (INT) and line.

    Only that day's folders are listed and read. A day without any line is an
    error, not an empty result.
    """
    y, m, d = day.split("-")
    out = None
    for root in roots:
        base = root.rstrip("/")
        try:
            frame = (
                spark.read.option("lineSep", "\n")
                .option("basePath", base)
                .text(f"{base}/year={y}/month={m}/day={d}")
                .select(F.col("hour").cast("int").alias("hour"), F.col("value").alias("line"))
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        out = frame if out is None else out.unionByName(frame)
    if out is None or out.isEmpty():
        raise ValueError(f"no archived lines for {day}")
    return out
