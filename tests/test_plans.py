"""Physical plans: filters reach the scan, no Python in the row path, results
independent of partitioning."""

import io
from contextlib import redirect_stdout

from storepulse.plans import alerts, daily, publish, trends
from storepulse.sources import warehouse


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_reaches_the_parquet_scan(spark, small_dir):
    plan = _plan(daily.daily_product_metrics(spark, small_dir, day="2025-06-07"))
    assert "GreaterThanOrEqual(arrival_time," in plan
    assert "GreaterThanOrEqual(target_hour," in plan


def test_published_date_report_prunes_partitions(spark, scratch):
    rows = spark.createDataFrame(
        [("p", "c", 1, 0, 0, 0, 0.0, 0.0, d) for d in ("2025-05-19", "2025-05-20", "2025-05-21")],
        "product_id string, category string, clicks bigint, add_to_cart bigint, purchases bigint, "
        "units_sold bigint, revenue double, conversion_rate_pct double, reference_date string",
    )
    warehouse.write_partitions(rows, f"{scratch}/metrics")
    name = warehouse.register_table(spark, f"{scratch}/metrics", database="plan_test", database_dir=f"{scratch}/db")
    warehouse.recover_partitions(spark, name)
    report = publish.metrics_for_date(spark, name, "2025-05-20")
    assert report.count() == 1
    plan = _plan(report)
    assert "PartitionFilters: [isnotnull(reference_date" in plan
    assert "2025-05-20" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_lateness_and_recounts_decode_no_line_again(spark, small_dir):
    jobs = (trends.watermark_events, trends.drop_late_events, trends.trend_counts_on_time, trends.late_data_summary)
    for job in (*jobs, trends.closed_window_alerts, alerts.reconcile_alerts):
        assert "from_json" not in _plan(job(spark, small_dir))


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    sorted(map(tuple, daily.daily_metrics_all_days(spark, small_dir).collect())),
                    sorted(map(tuple, trends.late_data_summary(spark, small_dir).collect())),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
