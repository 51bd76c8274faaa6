"""Reports whose result plain SQL states, checked against DuckDB over the same tables."""

import math

import duckdb
import pytest

from storepulse.plans import alerts, archive, publish
from storepulse.plans import sql_statements as sql

TABLES = ("event_lines", "backfill_lines", "alert_cells", "metric_history", "metric_runs")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


CASES = [
    ("scan_alerts", lambda s, d: alerts.scan_alerts(s, d), sql.STORED_ALERTS_SQL),
    ("first_alerts", lambda s, d: alerts.first_alerts(s, d), sql.FIRST_STORED_ALERTS_SQL),
    ("partial_alerts", lambda s, d: alerts.partial_alerts(s, d), sql.PARTIAL_ALERTS_SQL),
    ("alert_write_delay", lambda s, d: alerts.alert_write_delay(s, d), sql.ALERT_WRITE_DELAY_SQL),
    ("resolve_run_dates", lambda s, d: publish.resolve_run_dates(s, d), sql.RUN_DATES_SQL),
    ("archive_raw", lambda s, d: archive.archive_raw(s, d), sql.ARCHIVED_LINES_SQL),
    ("backfill_history", lambda s, d: archive.backfill_history(s, d), sql.BACKFILLED_LINES_SQL),
    (
        "scan_raw_day",
        lambda s, d: archive.scan_raw_day(s, d, "2025-05-27"),
        sql.RAW_DAY_SQL.format(day="2025-05-27"),
    ),
]


@pytest.mark.parametrize("name,run,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small_dir, duck, name, run, statement):
    got = run(spark, small_dir).collect()
    want = duck.execute(statement).fetchall()
    assert _bag(got) == _bag(want)
