"""Writers that must replace exactly what they own: the alert store, the metrics
table and the backfill archive."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storepulse.sources import alert_store, archive, warehouse
from storepulse.sources.tables import effective_backfill

UTC = dt.timezone.utc


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _store_rows(spark, rows):
    return spark.createDataFrame(
        rows, "row_key string, product_id string, count bigint, window_start timestamp, window_end timestamp"
    )


def test_upsert_replaces_whole_rows_and_replays_change_nothing(spark, scratch):
    path = f"{scratch}/store"
    base = _store_rows(
        spark,
        [
            ("p-1-1000", "p-1", 3, _ts("1970-01-01T00:00:00"), _ts("1970-01-01T00:00:01")),
            ("q-2000", None, None, None, None),  # a partial row left by an interrupted writer
            ("r-3000", "r", 9, None, None),
        ],
    )
    alert_store.write_store(base, path)
    new = _store_rows(spark, [("q-2000", "q", 4, _ts("1970-01-01T00:00:00"), _ts("1970-01-01T00:00:02"))])
    alert_store.upsert(spark, path, new, label="b1")
    first = sorted(alert_store.read_store(spark, path).collect())
    alert_store.upsert(spark, path, new, label="b1")
    again = sorted(alert_store.read_store(spark, path).collect())
    assert first == again
    by_key = {r.row_key: r for r in again}
    assert by_key["q-2000"].product_id == "q" and by_key["q-2000"]["count"] == 4
    assert by_key["r-3000"]["count"] == 9 and by_key["r-3000"].window_end is None
    assert alert_store.read_versions(spark, path).where("batch = 'b1'").count() == 1


def test_store_is_merged_in_place(spark, scratch):
    path = f"{scratch}/store"
    start, end = _ts("1970-01-01T00:00:00"), _ts("1970-01-01T00:00:02")

    def write(label, count, keys):
        rows = [(f"{p}-{ms}", p, count, start, end) for p, ms in keys]
        alert_store.upsert(spark, path, _store_rows(spark, rows), label=label)

    keys = [("p", 2000), ("p-x", 2000), ("p", 9000)]
    alert_store.create_store(spark, path)
    alert_store.compact(spark, path)
    for batch in range(3):
        write(f"b{batch}", batch, keys[: 3 - batch])
    expected = [("p-2000", 2), ("p-9000", 0), ("p-x-2000", 1)]

    def content():
        return sorted((r.row_key, r["count"]) for r in alert_store.read_store(spark, path).collect())

    before = alert_store.read_store(spark, path)  # lists the files that it will read
    alert_store.compact(spark, path)
    assert sorted((r.row_key, r["count"]) for r in before.collect()) == content() == expected
    write("b2", 7, keys[:1])  # a batch that is replayed after it was merged, with another result
    write("b3", 8, keys[2:])
    expected[:2] = [("p-2000", 7), ("p-9000", 8)]
    assert content() == expected
    for _ in range(3):
        alert_store.compact(spark, path)
        assert content() == expected
    versions = alert_store.read_versions(spark, path)
    assert versions.count() == 3 and versions.select("batch").distinct().count() == 1

    def found(product, first, last):
        return [r.row_key for r in alert_store.lookup(spark, path, product, first, last).orderBy("row_key").collect()]

    assert found("p", 0, 9001) == ["p-2000", "p-9000"] and found("p", 2000, 9000) == ["p-2000"]
    assert found("p-x", 0, 9000) == ["p-x-2000"] and found("none", 0, 9000) == []


def test_cells_to_rows_and_missing(spark):
    t = _ts
    cells = spark.createDataFrame(
        [
            ("a-b-5000", "m:product_id", "a-b", t("2025-01-01T00:00:00")),
            ("a-b-5000", "m:count", "3", t("2025-01-01T00:00:00")),
            ("a-b-5000", "m:count", "7", t("2025-01-01T00:00:09")),
            ("a-b-5000", "m:window_start", "1970-01-01T00:00:00Z", t("2025-01-01T00:00:00")),
            ("a-b-5000", "m:window_end", "1970-01-01T00:00:05Z", t("2025-01-01T00:00:00")),
            ("c-1000", "m:count", "4", t("2025-01-01T00:00:00")),
        ],
        "row_key string, qualifier string, value string, write_time timestamp",
    )
    rows = {r.row_key: r for r in alert_store.store_rows(cells).collect()}
    assert rows["a-b-5000"]["count"] == 7 and rows["a-b-5000"].product_id == "a-b"
    assert rows["c-1000"].product_id is None
    missing = {r.row_key: (r.cells, r.missing) for r in alert_store.missing_cells(cells).collect()}
    assert missing == {"c-1000": (1, "product_id,window_start,window_end")}
    ends = [r[0] for r in cells.select(alert_store.key_window_end_ms(F.col("row_key"))).distinct().collect()]
    assert sorted(ends) == [1000, 5000]


def _metrics(spark, rows):
    return spark.createDataFrame(
        [(p, "c", 1, 0, 0, 0, 0.0, 0.0, d) for p, d in rows],
        "product_id string, category string, clicks bigint, add_to_cart bigint, purchases bigint, "
        "units_sold bigint, revenue double, conversion_rate_pct double, reference_date string",
    )


def test_overwrite_dates_keeps_others_and_clears_empty(spark, scratch):
    folder = f"{scratch}/metrics"
    warehouse.write_partitions(
        _metrics(spark, [("a", "2025-01-01"), ("b", "2025-01-02"), ("c", "2025-01-03"), ("c", "2025-01-03")]),
        folder,
    )
    name = warehouse.register_table(spark, folder, database="test_shop", database_dir=f"{scratch}/db")
    assert warehouse.register_table(spark, folder, database="test_shop", database_dir=f"{scratch}/db") == name
    warehouse.recover_partitions(spark, name)
    new = _metrics(spark, [("z", "2025-01-02")])
    warehouse.overwrite_dates(spark, name, new, ["2025-01-02", "2025-01-03"])
    got = sorted((r.product_id, r.reference_date) for r in spark.table(name).collect())
    assert got == [("a", "2025-01-01"), ("z", "2025-01-02")]
    warehouse.overwrite_dates(spark, name, new, ["2025-01-02", "2025-01-03"])
    assert sorted((r.product_id, r.reference_date) for r in spark.table(name).collect()) == got
    spark.sql(f"DROP TABLE {name}")
    assert spark.read.parquet(folder).count() == 2


def test_publishing_a_date_lists_no_other(spark, scratch):
    folder = f"{scratch}/metrics"
    warehouse.write_partitions(_metrics(spark, [("a", "2025-01-01")]), folder)
    name = warehouse.register_table(spark, folder, database="dates_test", database_dir=f"{scratch}/db")

    def dates():
        return sorted(r.reference_date for r in spark.table(name).collect())

    assert dates() == ["2025-01-01"]  # a new table shows what its folder holds
    warehouse.write_partitions(_metrics(spark, [("b", "2025-01-02")]), folder)  # by another writer, not announced
    warehouse.overwrite_dates(spark, name, _metrics(spark, [("c", "2025-01-03")]), ["2025-01-03", "2025-01-04"])
    assert dates() == ["2025-01-01", "2025-01-03"]
    warehouse.recover_partitions(spark, name)
    assert dates() == ["2025-01-01", "2025-01-02", "2025-01-03"]


def test_backfill_reload_replaces_only_its_hour(spark, scratch):
    h1, h2 = _ts("2025-05-27T05:00:00"), _ts("2025-05-27T06:00:00")
    loaded = _ts("2025-06-01T00:00:00")
    rows = [
        (1, "f.jsonl", h1, 1, "old\r", loaded),
        (1, "f.jsonl", h1, 2, "old2", loaded),
        (2, "f.jsonl", h1, 1, "new", loaded),
        (2, "f.jsonl", h1, 1, "new", loaded),  # a retried write
        (3, "f.jsonl", h2, 1, "other hour", loaded),
        (4, "g.jsonl", h1, 1, "g line\r", loaded),
    ]
    df = spark.createDataFrame(
        rows, "load_id long, file_name string, target_hour timestamp, line_no int, line string, loaded_at timestamp"
    )
    eff = sorted((r.file_name, r.target_hour.hour, r.line_no, r.line) for r in effective_backfill(df).collect())
    assert eff == [("f.jsonl", 5, 1, "new"), ("f.jsonl", 6, 1, "other hour"), ("g.jsonl", 5, 1, "g line\r")]
    root = f"{scratch}/backfill"
    archive.write_backfill(archive.backfill_rows(effective_backfill(df)), root)
    archive.write_backfill(archive.backfill_rows(effective_backfill(df)), root)
    day = sorted((r.hour, r.line) for r in archive.read_archive_day(spark, [root], "2025-05-27").collect())
    assert day == [(5, "g line\r"), (5, "new"), (6, "other hour")]


def test_archive_starts_a_file_every_ten_seconds(spark, scratch):
    # Made-up lines that name their own roll: two each in all 360 rolls of two neighbouring hours.
    start = F.lit("2025-06-01T22:00:00Z").cast("timestamp")
    lines = spark.range(2 * 2 * archive.ROLLS_PER_HOUR).select(
        F.col("id").alias("line_id"),
        F.timestamp_millis(F.unix_millis(start) + F.col("id") * 5000).alias("arrival_time"),
        F.floor(F.col("id") / 2).cast("string").alias("line"),
    )
    root = f"{scratch}/rolled"
    archive.write_archive(archive.archive_rows(lines), root)
    per_file = spark.read.text(root).groupBy(F.input_file_name()).agg(F.countDistinct("value").alias("rolls"), F.count("*").alias("lines"))
    assert {(r.rolls, r["lines"]) for r in per_file.collect()} == {(1, 2)}
    assert per_file.count() == 2 * archive.ROLLS_PER_HOUR


def test_rewritten_hour_holds_only_its_new_rolls(spark, scratch):
    # Made-up received lines; a roll of five lines reaches its file in three parts.
    t, root = _ts("2025-06-01T22:00:00"), f"{scratch}/raw"

    def write(seconds):
        rows = [(k, t + dt.timedelta(seconds=second), f"line {k}") for k, second in enumerate(seconds)]
        archive.write_archive(archive.archive_rows(spark.createDataFrame(rows, "line_id long, arrival_time timestamp, line string")), root)

    def files(hour):
        folder = Path(root, "year=2025", "month=06", "day=01", f"hour={hour}")
        return {p.name: p.read_text() for p in folder.iterdir() if p.name[0] not in "._"}

    start = int(t.timestamp() * 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        write([1, 2, 3, 4, 5, 15, 3600])
        assert files(22) == {
            f"events-{start}.txt": "line 0\nline 1\nline 2\nline 3\nline 4\n",
            f"events-{start + 10_000}.txt": "line 5\n",
        }
        write([25])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert files(22) == {f"events-{start + 20_000}.txt": "line 0\n"}
    assert files(23) == {f"events-{start + 3_600_000}.txt": "line 6\n"}
    assert [p.name for p in Path(root).iterdir() if p.name[0] not in "._"] == ["year=2025"]
    assert not list(Path(root).glob("_staging*"))


def test_archive_round_trip_keeps_lines_verbatim(spark, scratch):
    # Made-up received lines: blank, repeated, junk and a trailing carriage return.
    t = _ts("2025-06-01T23:59:55")
    rows = [
        (1, t, '{"event_id":"a"}'),
        (2, t + dt.timedelta(seconds=3), ""),
        (3, t + dt.timedelta(seconds=4), '{"event_id":"a"}'),
        (4, t + dt.timedelta(seconds=6), "junk\r"),
        (5, t + dt.timedelta(seconds=7), "  spaced  "),
    ]
    df = spark.createDataFrame(rows, "line_id long, arrival_time timestamp, line string")
    root = f"{scratch}/raw"
    archive.write_archive(archive.archive_rows(df), root)
    archive.write_archive(archive.archive_rows(df), root)
    back = sorted(tuple(r) for r in archive.read_text_archive(spark, root).collect())
    assert back == sorted(
        [
            ("2025", "06", "01", "23", '{"event_id":"a"}'),
            ("2025", "06", "01", "23", ""),
            ("2025", "06", "01", "23", '{"event_id":"a"}'),
            ("2025", "06", "02", "00", "junk\r"),
            ("2025", "06", "02", "00", "  spaced  "),
        ]
    )
    assert spark.read.text(root).columns == ["value", "year", "month", "day", "hour"]


def test_failed_rewrite_keeps_published_rows(spark, scratch):
    columns = "'p' product_id, 'c' category, 1L clicks, 0L add_to_cart, 0L purchases, 0L units_sold, 0D revenue"
    old = spark.sql(f"SELECT {columns}, 0D conversion_rate_pct, '2025-01-02' reference_date")
    warehouse.write_partitions(old, f"{scratch}/m")
    name = warehouse.register_table(spark, f"{scratch}/m", database="kept_shop", database_dir=f"{scratch}/db")
    warehouse.recover_partitions(spark, name)
    broken = old.withColumn("clicks", F.raise_error(F.lit("no metrics")).cast("bigint"))
    with pytest.raises(Exception, match="no metrics"):
        warehouse.overwrite_dates(spark, name, broken, ["2025-01-02"])
    assert spark.table(name).count() == 1
    warehouse.overwrite_dates(spark, name, old.where("false"), ["2025-01-02"])
    assert spark.table(name).count() == 0


def test_table_over_another_folder_is_never_replaced(spark, scratch):
    warehouse.register_table(spark, f"{scratch}/one", database="fixed_shop", database_dir=f"{scratch}/db")
    with pytest.raises(ValueError, match="already lies over"):
        warehouse.register_table(spark, f"{scratch}/two", database="fixed_shop")


def test_store_without_alerts_reads_as_empty(spark, scratch):
    none = spark.createDataFrame([], alert_store.VERSION_SCHEMA)
    alert_store.write_store(none, f"{scratch}/store")
    assert alert_store.read_store(spark, f"{scratch}/store").count() == 0
