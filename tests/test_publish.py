"""Run requests, date arguments and the single-date daily job."""

import datetime as dt
from collections import Counter

import pytest

from storepulse.plans import daily, publish
from storepulse.sources.tables import read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_run_dates(spark, small_dir):
    runs = {r.run_id: r for r in publish.resolve_run_dates(spark, small_dir).collect()}
    raw = {r.run_id: r for r in read_table(spark, small_dir, "metric_runs").collect()}
    for run_id, r in runs.items():
        arg = raw[run_id].date_arg
        if arg is None:
            assert r.valid and (raw[run_id].requested_at.date() - r.run_date).days in (0, 1)
        elif r.valid:
            assert r.run_date.isoformat() == arg


def test_daily_job_for_one_date(spark, small_dir, scratch):
    with pytest.raises(ValueError):
        publish.run_daily_job(spark, small_dir, f"{scratch}/t", "2025-6-3")
    with pytest.raises(ValueError):
        publish.run_daily_job(spark, small_dir, f"{scratch}/t", "2025-07-01")
    got = _bag(publish.run_daily_job(spark, small_dir, f"{scratch}/t", "2025-06-07"))
    assert got == _bag(daily.daily_product_metrics(spark, small_dir, day="2025-06-07"))
    assert publish.resolve_date_arg(None, dt.datetime(2025, 6, 8, 1, 0)) == "2025-06-07"
