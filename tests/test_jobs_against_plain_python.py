"""The batch jobs against straightforward Python versions on the smallest tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from storepulse.plans import daily, trends

import plain_python as ref


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(small_dir):
    lines = pq.read_table(f"{small_dir}/event_lines.parquet").to_pylist()
    backfill = pq.read_table(f"{small_dir}/backfill_lines.parquet").to_pylist()
    return lines, backfill


def _effective_backfill(backfill):
    latest = {}
    for r in backfill:
        k = (r["file_name"], r["target_hour"])
        latest[k] = max(latest.get(k, r["load_id"]), r["load_id"])
    seen, out = set(), []
    for r in backfill:
        if r["load_id"] == latest[(r["file_name"], r["target_hour"])] and (r["load_id"], r["line_no"]) not in seen:
            seen.add((r["load_id"], r["line_no"]))
            out.append(r)
    return out


def test_daily_metrics_all_days(spark, small_dir, raw):
    lines, backfill = raw
    by_day = [(_utc(r["arrival_time"]).date().isoformat(), r["line"]) for r in lines]
    by_day += [(_utc(r["target_hour"]).date().isoformat(), r["line"]) for r in _effective_backfill(backfill)]
    expected = ref.daily_rows(by_day)
    got = {
        (r.reference_date, r.product_id, r.category): (
            r.clicks, r.add_to_cart, r.purchases, r.units_sold, r.revenue, r.conversion_rate_pct
        )
        for r in daily.daily_metrics_all_days(spark, small_dir).collect()
    }
    assert got == expected


def test_trend_counts_and_laws(spark, small_dir, raw):
    lines, _ = raw
    eng = ref.engagement([(r["line_id"], _utc(r["arrival_time"]), r["line"]) for r in lines])
    expected = ref.window_counts(eng)
    got = {
        (r.product_id, _ms(r.window_start), _ms(r.window_end)): r["count"]
        for r in trends.trend_counts(spark, small_dir).collect()
    }
    assert got == dict(expected)
    assert sum(got.values()) == 4 * len(eng)
    tumbling = trends.trend_counts_tumbling(spark, small_dir).collect()
    assert sum(r["count"] for r in tumbling) == len(eng)


def _ms(ts):
    return int(_utc(ts).timestamp() * 1000)


def test_late_pairs_match_arrival_order_rule(spark, mid_dir):
    lines = pq.read_table(f"{mid_dir}/event_lines.parquet").to_pylist()
    eng = ref.engagement([(r["line_id"], _utc(r["arrival_time"]), r["line"]) for r in lines])
    expected = ref.late_pairs(eng)
    got = {(r.line_id, _ms(r.window_start)) for r in trends.drop_late_events(spark, mid_dir).collect()}
    assert got == expected
    summary = trends.late_data_summary(spark, mid_dir).collect()
    assert sum(r.late_pairs for r in summary) == len(expected)
    on_time = {
        (r.product_id, _ms(r.window_start)): r["count"]
        for r in trends.trend_counts_on_time(spark, mid_dir).collect()
    }
    full = ref.window_counts(eng)
    assert all(on_time[(p, s)] <= full[(p, s, e)] for (p, s, e) in full if (p, s) in on_time)
    assert sum(on_time.values()) == 4 * len(eng) - len(expected)


def test_lateness_does_not_depend_on_range_count(spark, mid_dir):
    from storepulse.operators import lateness, windows
    from storepulse.sources.tables import event_lines

    eng = windows.engagement_events(event_lines(spark, mid_dir), keep=("line_id", "arrival_time"))
    one = {(r.line_id, r.prior_max_ms) for r in lateness.with_prior_max(eng, slot_ms=10**12).collect()}
    many = {(r.line_id, r.prior_max_ms) for r in lateness.with_prior_max(eng, slot_ms=1000).collect()}
    assert one == many


def test_alerts_per_product_day(spark, small_dir, raw):
    from storepulse.plans import alerts

    lines, _ = raw
    eng = ref.engagement([(r["line_id"], _utc(r["arrival_time"]), r["line"]) for r in lines])
    expected = {}
    for (product, start, end), n in ref.window_counts(eng).items():
        if n < 3:
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=end)).date()
        windows_, peak = expected.get((product, day), (0, 0))
        expected[(product, day)] = (windows_ + 1, max(peak, n))
    got = {
        (r.product_id, r.day): (r.alert_windows, r.peak_count)
        for r in alerts.alerts_per_product_day(spark, small_dir).collect()
    }
    assert got == expected


def test_reconcile_alerts(spark, small_dir, raw):
    import re

    from storepulse.plans import alerts

    lines, _ = raw
    eng = ref.engagement([(r["line_id"], _utc(r["arrival_time"]), r["line"]) for r in lines])
    latest = max(ms for *_, ms in eng)
    earliest = min(ms for *_, ms in eng)
    batch = {
        f"{p}-{e}": n for (p, s, e), n in ref.window_counts(eng).items() if n >= 3 and e <= latest - 5000
    }
    cells = pq.read_table(f"{small_dir}/alert_cells.parquet").to_pylist()
    counts = {}
    for c in cells:
        if c["qualifier"] == "m:count":
            prev = counts.get(c["row_key"])
            if prev is None or c["write_time"] > prev[0]:
                counts[c["row_key"]] = (c["write_time"], c["value"])
    stored = {}
    for key in {c["row_key"] for c in cells}:
        m = re.search(r"-([0-9]+)$", key)
        if m and earliest <= int(m.group(1)) <= latest - 5000:
            value = counts.get(key, (None, None))[1]
            stored[key] = int(value) if value is not None and value.isdigit() else None
    expected = {}
    for key in set(batch) | set(stored):
        if key not in batch:
            expected[key] = (stored[key], None, "only_in_store")
        elif key not in stored:
            expected[key] = (None, batch[key], "missing_in_store")
        else:
            status = "match" if stored[key] == batch[key] else "count_differs"
            expected[key] = (stored[key], batch[key], status)
    got = {r.row_key: (r.store_count, r.batch_count, r.status) for r in alerts.reconcile_alerts(spark, small_dir).collect()}
    assert got == expected


def test_upsert_alerts_store_afterwards(spark, small_dir, scratch, raw):
    from storepulse.plans import alerts

    lines, _ = raw
    eng = ref.engagement([(r["line_id"], _utc(r["arrival_time"]), r["line"]) for r in lines])
    prior = {r.row_key: tuple(r) for r in alerts.scan_alerts(spark, small_dir).collect()}
    new = {}
    for (p, s, e), n in ref.window_counts(eng).items():
        if n >= 3:
            key = f"{p}-{e}"
            new[key] = (key, p, n, dt.datetime.fromtimestamp(s / 1000, dt.timezone.utc), dt.datetime.fromtimestamp(e / 1000, dt.timezone.utc))
    expected = {**prior, **new}
    got = {r.row_key: tuple(r) for r in alerts.upsert_alerts(spark, small_dir, f"{scratch}/store").collect()}
    assert set(got) == set(expected)
    for key, row in got.items():
        want = expected[key]
        assert row[:3] == want[:3]
        assert [None if v is None else _utc(v) for v in row[3:]] == [None if v is None else _utc(v) for v in want[3:]]


def test_watermarks_and_tumbling_counts(spark, mid_dir):
    lines = pq.read_table(f"{mid_dir}/event_lines.parquet").to_pylist()
    eng = ref.engagement([(r["line_id"], _utc(r["arrival_time"]), r["line"]) for r in lines])
    expected, latest = {}, None
    for line_id, _, _, ms in sorted(eng, key=lambda e: (e[1], e[0])):
        latest = ms if latest is None else max(latest, ms)
        expected[line_id] = latest - 5000
    got = {r.line_id: _ms(r.watermark) for r in trends.watermark_events(spark, mid_dir).collect()}
    assert got == expected
    tumbling = {
        (r.product_id, _ms(r.window_start), _ms(r.window_end)): r["count"]
        for r in trends.trend_counts_tumbling(spark, mid_dir).collect()
    }
    assert tumbling == dict(ref.window_counts(eng, size=20_000, slide=20_000))
