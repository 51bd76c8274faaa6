"""Audits and the curated event table against plain Python over the same tables."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path
from storepulse.plans import audits, daily, publish, trends
from storepulse.sources import alert_store, warehouse
from storepulse.sources.storage import shared_root
from storepulse.sources.tables import archive_lines, event_lines, read_table


def _hour(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


def test_feed_and_archive_hours(spark, mid_dir, scratch):
    archived = {r.line_id: r for r in event_lines(spark, mid_dir).collect()}
    fed = defaultdict(list)
    for row in read_table(spark, mid_dir, "feed_log").collect():
        fed[row.line_id].append(row)
    hours, missing = defaultdict(lambda: [0, 0, 0]), {}
    for line_id in archived.keys() | fed.keys():
        own = archived.get(line_id)
        counts = hours[_hour(own.arrival_time if own else min(r.arrival_time for r in fed[line_id]))]
        if own is None:
            counts[0] += 1
            missing[line_id] = "archive"
        elif line_id not in fed:
            counts[1] += 1
            missing[line_id] = "feed"
        elif zlib.crc32(own.line.encode()) not in {r.line_crc32 for r in fed[line_id]}:
            counts[2] += 1
    got = audits.reconcile_feed_archive(spark, mid_dir, f"{scratch}/missing").collect()
    assert {r.hour: list(r)[1:] for r in got} == dict(hours)
    assert {r.line_id: r.missing_in for r in spark.read.parquet(f"{scratch}/missing").collect()} == missing and missing


def _by_date(rows):
    dates = defaultdict(Counter)
    for r in rows:
        dates[r.reference_date][(*r[:6], round(r.revenue, 2), round(r.conversion_rate_pct, 2))] += 1
    return dates


def test_published_dates(spark, small_dir):
    expected = _by_date(daily.daily_metrics_all_days(spark, small_dir).collect())
    published = _by_date(read_table(spark, small_dir, "metric_history").collect())
    archived = {r.day.isoformat() for r in archive_lines(spark, small_dir).select("day").distinct().collect()}
    want = {}
    for date in expected.keys() | published.keys() | archived:
        own, due = published[date], expected[date]
        status = "no_source" if date not in archived else "current" if own == due else "stale" if own else "unpublished"
        want[date] = (own.total(), due.total(), own.total() - len({row[:2] for row in own}), status)
    got = {r.reference_date: tuple(r)[1:] for r in audits.audit_published_metrics(spark, small_dir).collect()}
    assert got == want
    assert {"no_source", "stale", "unpublished"} <= {row[3] for row in got.values()}


def test_dates_are_current_once_published(spark, small_dir, scratch):
    days = ["2025-06-03", "2025-06-04"]
    name = warehouse.register_table(spark, f"{scratch}/metrics", database="audited", database_dir=f"{scratch}/db")
    publish.write_daily_metrics(spark, small_dir, name, days)
    status = {r.reference_date: r.status for r in audits.audit_published_metrics(spark, small_dir, name).collect()}
    assert [status.pop(day) for day in days] == ["current", "current"]
    assert set(status.values()) == {"unpublished"}


def test_live_audit_decodes_the_lines_once(spark, small_dir, scratch):
    def decoded():
        return {p.name for p in Path(shared_root(spark)).glob("engagement-events-*")}

    before = decoded()
    alert_store.create_store(spark, f"{scratch}/store")
    rows = audits.audit_live_alerts(spark, small_dir, f"{scratch}/store").collect()
    assert len(decoded() - before) == 1
    on_time = trends.trend_counts_on_time(spark, small_dir)
    counts = {(r.product_id, r.window_end): r["count"] for r in on_time.collect()}
    alerts = {r.row_key: r for r in trends.closed_window_alerts(spark, small_dir).collect()}
    assert {r.row_key: (r.store_count, r.on_time_count, r.batch_count) for r in rows} == {
        key: (None, counts.get((r.product_id, r.window_end), 0), r["count"]) for key, r in alerts.items()
    }
