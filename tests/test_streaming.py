"""The streaming jobs on small hand-made arrivals: stream against batch, restarts, replays."""

import datetime as dt
import json

import pytest

from storepulse.plans import trends as batch_trends
from storepulse.sources import alert_store
from storepulse.streaming import feed, ingest, trends

T0 = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _line(i, product, seconds, etype="click"):
    # A made-up event for the test.
    t = T0 + dt.timedelta(seconds=seconds)
    return json.dumps(
        {
            "event_id": f"e{i}",
            "event_type": etype,
            "event_time": t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z",
            "user_id": "u",
            "session_id": "s",
            "product_id": product,
        },
        separators=(",", ":"),
    )


# Arrival files, one per micro-batch: (product, seconds after T0). The fifth
# file carries an event that is late for its earliest windows.
FILES = [
    [("A", 1), ("A", 2), ("A", 3)],
    [("B", 15)],
    [("A", 4)],
    [("B", 40)],
    [("A", 2.5), ("A", 2.6)],
    [("Z", 1000)],
]


def _records(files):
    out, i = [], 0
    for n, batch in enumerate(files):
        part = []
        for product, seconds in batch:
            i += 1
            part.append((i, T0 + dt.timedelta(seconds=60 + n), _line(i, product, seconds)))
        out.append(part)
    # Lines a collector could also deliver: junk, a shipment, a bad time. Made up for the test.
    out[2].append((100, T0 + dt.timedelta(seconds=62), "not json"))
    out[2].append((101, T0 + dt.timedelta(seconds=62), _line(101, None, 5, "shipment_update")))
    out[2].append((102, T0 + dt.timedelta(seconds=62), _line(102, "A", 3).replace("Z", "")))
    return out


def _stage(spark, root, parts, start=0):
    for n, part in enumerate(parts, start=start):
        spark.createDataFrame(part, "line_id long, arrival_time timestamp, line string").coalesce(1).write.parquet(
            f"{root}/landing/f={n:03d}"
        )


def _counts(rows):
    return {(r.product_id, r.window_start): r["count"] for r in rows}


def test_stream_counts_lie_between_on_time_and_full(spark, scratch):
    parts = _records(FILES)
    _stage(spark, scratch, parts)
    landing = f"{scratch}/landing/f=*"
    feed.publish_feed(ingest.read_landing(spark, landing, 1), f"{scratch}/feed", f"{scratch}/cp1", replay=True).awaitTermination()
    trends.stream_trend_counts(
        feed.read_feed(spark, f"{scratch}/feed", 1), f"{scratch}/counts", f"{scratch}/cp2", replay=True
    ).awaitTermination()
    streamed = _counts(trends.read_sink(spark, f"{scratch}/counts").collect())

    data_dir = f"{scratch}/data"
    rows = [r for part in parts for r in part]
    spark.createDataFrame(rows, "line_id long, arrival_time timestamp, line string").write.parquet(
        f"{data_dir}/event_lines.parquet"
    )
    full = _counts(batch_trends.trend_counts(spark, data_dir).collect())
    on_time = _counts(batch_trends.trend_counts_on_time(spark, data_dir).collect())
    closed = {
        (r.product_id, r.window_start)
        for r in batch_trends.trend_counts(spark, data_dir).collect()
        if r.window_end <= (T0 + dt.timedelta(seconds=995)).replace(tzinfo=None)
    }
    assert streamed
    for key, c in streamed.items():
        assert on_time.get(key, 0) <= c <= full[key]
    assert {k for k in closed if k in on_time} <= set(streamed)
    assert set(streamed) <= closed


def test_feed_restart_emits_each_line_once(spark, scratch):
    parts = _records(FILES)
    _stage(spark, scratch, parts[:3])
    landing = f"{scratch}/landing/f=*"
    for stage_rest in (False, True):
        if stage_rest:
            _stage(spark, scratch, parts[3:], start=3)
        feed.publish_feed(ingest.read_landing(spark, landing), f"{scratch}/feed", f"{scratch}/cp1", replay=True).awaitTermination()
        feed.stream_feed(feed.read_feed(spark, f"{scratch}/feed"), f"{scratch}/out", f"{scratch}/cp2", replay=True).awaitTermination()
    ids = [r.line_id for r in trends.read_sink(spark, f"{scratch}/out").collect()]
    assert sorted(ids) == sorted(r[0] for part in parts for r in part)


def test_alert_stream_replay_changes_nothing(spark, scratch):
    parts = _records(FILES)
    _stage(spark, scratch, parts)
    landing = f"{scratch}/landing/f=*"
    feed.publish_feed(ingest.read_landing(spark, landing), f"{scratch}/feed", f"{scratch}/cp1", replay=True).awaitTermination()
    store = f"{scratch}/store"
    empty = spark.createDataFrame(
        [], "row_key string, product_id string, count bigint, window_start timestamp, window_end timestamp"
    )
    alert_store.write_store(empty, store)
    trends.stream_trend_alerts(feed.read_feed(spark, f"{scratch}/feed"), store, f"{scratch}/cp3", replay=True).awaitTermination()
    first = sorted(alert_store.read_store(spark, store).collect())
    alert_store.compact(spark, store)
    trends.stream_trend_alerts(feed.read_feed(spark, f"{scratch}/feed"), store, f"{scratch}/cp3", replay=True).awaitTermination()
    assert sorted(alert_store.read_store(spark, store).collect()) == first
    assert {r.product_id for r in first} == {"A"}
    assert all(r["count"] >= 3 for r in first)


def test_live_jobs_with_own_checkpoints_share_a_store(spark, scratch):
    store = f"{scratch}/store"
    for product in ("left", "right"):
        events = [(product, second) for second in (0, 1, 2)]
        _stage(spark, f"{scratch}/{product}", _records([events, [("later", 300)], [("later", 301)]]))
        lines = ingest.read_landing(spark, f"{scratch}/{product}/landing/f=*")
        trends.stream_trend_alerts(lines, store, f"{scratch}/cp-{product}", replay=True).awaitTermination()
        alert_store.compact(spark, store)
    assert {r.product_id for r in alert_store.read_store(spark, store).collect()} == {"left", "right"}


def test_archive_check_sees_a_lost_copy(spark):
    records = [(1, T0, "same"), (2, T0, "same"), (3, T0, "other")]
    delivered = spark.createDataFrame(records, "line_id long, arrival_time timestamp, line string")
    folder = ("2025", "06", "01", "12")
    kept = [(*folder, "same"), (*folder, "same"), (*folder, "other")]
    schema = "year string, month string, day string, hour string, line string"
    found = ingest.archived_lines_with_ids(spark.createDataFrame(kept, schema), delivered)
    assert sorted(r.line_id for r in found.collect()) == [1, 2, 3]
    with pytest.raises(ValueError, match="1 texts"):
        ingest.archived_lines_with_ids(spark.createDataFrame(kept[1:], schema), delivered)


def test_archived_hours_are_compared_by_totals(spark):
    # Made-up texts: one sits in the wrong hour, one is there twice in place of another, all others match.
    digest = "sha2(concat('text ', id), 256)"
    right = spark.range(200).selectExpr("'2025' year", "'06' month", "'01' day", "cast(id % 4 + 10 as string) hour", f"{digest} digest", "-1 n")

    def found(moved):
        kept = right.selectExpr("year", "month", "day", "hour", "digest", "1 n")
        copies = kept.where(f"digest != {digest.replace('id', str(moved[0]))}").unionByName(
            spark.range(1).selectExpr("'2025' year", "'06' month", "'01' day", f"'{moved[2]}' hour", f"{digest.replace('id', str(moved[1]))} digest", "1 n")
        )
        return sorted(r.hour for r in ingest.differing_hours(copies.unionByName(right)).collect())

    assert found((4, 4, 10)) == []
    assert found((4, 4, 11)) == ["10", "11"]
    assert found((4, 8, 10)) == ["10"]
