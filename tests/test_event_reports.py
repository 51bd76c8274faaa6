"""Event reports on a few hand-made lines: missing types, odd numbers, windows, text of instants."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse.functions.formats import utc_text
from storepulse.plans import trends


@pytest.fixture()
def folder(spark, scratch):
    def write(*lines):
        arrival = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
        rows = [(i, arrival + dt.timedelta(seconds=i), "raw/f", line) for i, line in enumerate(lines)]
        columns = "line_id long, arrival_time timestamp, file_path string, line string"
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/event_lines.parquet")
        schema = "load_id long, file_name string, target_hour timestamp, line_no int, line string, loaded_at timestamp"
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/backfill_lines.parquet")
        return scratch

    return write


def test_event_lies_in_four_windows(spark, folder):
    event = {"event_id": "e", "event_type": "click", "product_id": "p", "event_time": "2025-06-01T12:00:07.500Z"}
    path = folder(*[json.dumps(event | {"event_id": f"e{i}"}) for i in range(3)])
    starts = sorted({r.window_start.second for r in trends.assign_windows(spark, path).where("line_id = 0").collect()})
    assert starts == [0, 5, 50, 55]
    alerts = trends.trend_alerts(spark, path).collect()
    assert len(alerts) == 4 and {r["count"] for r in alerts} == {3}
    assert trends.closed_window_alerts(spark, path).count() == 0


def test_instants_print_in_utc_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = int(dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp())
        text = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(seconds)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2025-03-09T02:30:00Z"
