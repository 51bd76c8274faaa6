"""The daily job on text archives gives what it gives on the recorded tables."""

import pytest

from storepulse.plans import daily, publish
from storepulse.sources import archive
from storepulse.sources.tables import backfill_lines, day_bounds, event_lines

DAY = "2025-06-01"


def test_archived_day_is_published(spark, small_dir, scratch):
    roots = [f"{scratch}/raw", f"{scratch}/history"]
    start, end = day_bounds(DAY)
    lines = event_lines(spark, small_dir)
    archive.write_archive(archive.archive_rows(lines.where((lines.arrival_time >= start) & (lines.arrival_time < end))), roots[0])
    archive.write_backfill(archive.backfill_rows(backfill_lines(spark, small_dir)), roots[1])
    got = publish.run_archived_day(spark, roots, f"{scratch}/metrics", DAY, database="archived_day")
    want = daily.daily_product_metrics(spark, small_dir, DAY)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
    with pytest.raises(ValueError, match="no archived lines"):
        publish.run_archived_day(spark, roots, f"{scratch}/metrics", "2030-01-01", database="archived_day")
