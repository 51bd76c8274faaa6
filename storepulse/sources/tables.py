"""Readers of the recorded inputs and of the lines that make up an archive day.

A data folder holds one Parquet table per input, ``<folder>/<name>.parquet``:

``event_lines``     every line the collectors received, with its arrival time
``backfill_lines``  history files loaded by hand into a chosen archive hour
``alert_cells``     versions of the cells of the trend alert store
``metric_history``  the daily metrics table as published so far
``metric_runs``     requests to run the daily job

The archive day of a line is the UTC date of its arrival (streamed lines) or
of its target hour (backfilled lines), never the date of its event time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0..23) of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_folder_parts(ts: Column) -> list[Column]:
    """year, month, day, hour of an instant in UTC as zero-padded text."""
    day = utc_date(ts)
    return [
        F.lpad(F.year(day).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(day).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0").alias("day"),
        F.lpad(utc_hour(ts).cast("string"), 2, "0").alias("hour"),
    ]


def day_bounds(day: str) -> tuple[Column, Column]:
    """[start, end) of a UTC day as timestamp literals, for pushed-down filters."""
    start = dt.datetime.combine(dt.date.fromisoformat(day), dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (
        F.lit(start.isoformat()).cast("timestamp"),
        F.lit(end.isoformat()).cast("timestamp"),
    )


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines")


def effective_backfill(backfill: DataFrame) -> DataFrame:
    """The backfilled lines in force: per (file_name, target_hour) only the rows of
    the latest load, one row per line number.

    A reload of a file into the same hour replaces the earlier load there; a
    load into another hour stands on its own. Retried writes (rows equal in
    ``load_id`` and ``line_no``) collapse to one row. The latest load per
    file and hour is found with a partial aggregate and joined back, so no
    single task ever holds one file's lines.
    """
    latest = backfill.groupBy("file_name", "target_hour").agg(F.max("load_id").alias("load_id"))
    kept = backfill.join(latest, ["file_name", "target_hour", "load_id"], "left_semi")
    return kept.dropDuplicates(["load_id", "line_no"])


def backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_backfill(read_table(spark, data_dir, "backfill_lines"))


def _on_days(ts: Column, days: Sequence[str]) -> Column:
    """Predicate: the instant falls on one of ``days`` (UTC). Each day is a
    range comparison, which Parquet can check against row-group statistics."""
    cond = F.lit(False)
    for d in sorted(set(days)):
        lo, hi = day_bounds(d)
        cond = cond | ((ts >= lo) & (ts < hi))
    return cond


def archive_lines(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Every archived line with its archive ``day`` (DATE) and ``hour`` (INT).

    Streamed lines are placed by arrival, backfilled ones by their target hour.
    With ``day`` or ``days`` set, both inputs are filtered on their time column
    before anything else, so Parquet row groups of other days are skipped.
    """
    streamed = event_lines(spark, data_dir)
    backfill = read_table(spark, data_dir, "backfill_lines")
    wanted = [day] if day is not None else list(days) if days is not None else None
    if wanted is not None:
        streamed = streamed.where(_on_days(F.col("arrival_time"), wanted))
        backfill = backfill.where(_on_days(F.col("target_hour"), wanted))
    live = streamed.select(
        utc_date(F.col("arrival_time")).alias("day"),
        utc_hour(F.col("arrival_time")).alias("hour"),
        "line",
    )
    history = effective_backfill(backfill).select(
        utc_date(F.col("target_hour")).alias("day"),
        utc_hour(F.col("target_hour")).alias("hour"),
        "line",
    )
    return live.unionByName(history)
