"""Archive jobs: write received and backfilled lines as text, read one day back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources import archive
from storepulse.sources.storage import new_folder
from storepulse.sources.tables import backfill_lines, day_bounds, effective_backfill, event_lines, read_table
from storepulse.streaming.ingest import archived_lines_with_ids

ARCHIVE_COLUMNS = ("line_id", "year", "month", "day", "hour", "line")
BACKFILL_COLUMNS = ("file_name", "year", "month", "day", "hour", "line_no", "line")


def archive_raw(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Write every received line verbatim under its arrival hour and return the archived rows with their line ids.

    The written hours are read back: a line that they lack, or hold too often, is an error.
    """
    root = archive_root or new_folder(spark, "raw-archive")
    lines = event_lines(spark, data_dir)
    rows = archive.archive_rows(lines)
    archive.write_archive(rows, root)
    hours = rows.select(*[F.col(c).alias(f"own_{c}") for c in archive.HOUR_PARTS]).distinct()
    same_hour = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in archive.HOUR_PARTS]
    written = archive.read_text_archive(spark, root).join(hours, same_hour, "left_semi")
    return archived_lines_with_ids(written, lines).select(*ARCHIVE_COLUMNS)


def backfill_history(spark: SparkSession, data_dir: str, backfill_root: str | None = None) -> DataFrame:
    """Write the backfill loads in force under their target hours (a later load of a
    file into the same hour replaces the earlier one) and return the written rows."""
    root = backfill_root or new_folder(spark, "raw-backfill")
    rows = archive.backfill_rows(backfill_lines(spark, data_dir))
    archive.write_backfill(rows, root)
    return rows.select(*BACKFILL_COLUMNS)


def scan_raw_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """All hours of one archived day, streamed and backfilled lines alike.

    Only the day's lines are archived (the day filter reaches the Parquet
    scan), then that day's folders are read back from both roots as the
    daily job's input. A day without lines is an error.
    """
    live_root = new_folder(spark, "raw-archive")
    history_root = new_folder(spark, "raw-backfill")
    lines = event_lines(spark, data_dir)
    lo, hi = day_bounds(day)
    archive.write_archive(
        archive.archive_rows(lines.where((lines.arrival_time >= lo) & (lines.arrival_time < hi))),
        live_root,
    )
    history = read_table(spark, data_dir, "backfill_lines")
    history = history.where((history.target_hour >= lo) & (history.target_hour < hi))
    archive.write_backfill(archive.backfill_rows(effective_backfill(history)), history_root)
    return archive.read_archive_day(spark, [live_root, history_root], day)
