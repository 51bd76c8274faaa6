"""The keyed trend-alert store.

An alert is one row under ``row_key`` = product id, '-', window end in epoch
milliseconds, with four cells: product_id, count, window_start, window_end.
The recorded store is a table of cell versions (``alert_cells``); the latest
version of each cell wins.

The store written by the jobs here is an append-only log of whole-row
versions in Parquet, one partition per write (``batch=<label>``), each row
stamped with ``written_at``. An upsert writes only its own partition, never
rewriting older data; the store's content is the latest version of each
``row_key``. Rows are always written whole, so no writer can leave a partial
row. A write under an existing label replaces that partition (dynamic
partition overwrite), so replaying a streaming batch, which reuses its label,
leaves the store unchanged. A failing write task is retried by Spark; when
retries run out the job, and with it the streaming batch, fails.
:func:`compact` merges the log in place while readers and writers go on.

The order of its steps keeps every row readable. The latest versions of all
keys are first written as one more partition, which changes no reader's result.
Then the partitions they came from are noted as merged. Only the next call
replaces those by empty stubs, so that a query which still reads their files
can end. A call that stops midway leaves versions that are merged again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_COLUMNS = ("row_key", "product_id", "count", "window_start", "window_end")
QUALIFIERS = ("m:product_id", "m:count", "m:window_start", "m:window_end")
PARTITION = "batch"
BASE_LABEL = "base"
#: Merged partitions sort behind the others: of equally old versions, the one that was merged last wins.
MERGED_LABEL = "zz-merged-"
#: Which partitions are merged, and up to which write. Readers of the store skip a folder with such a name.
MERGED_PARTS = "_merged"
MERGED_SCHEMA = "batch STRING, until TIMESTAMP"
VERSION_SCHEMA = (
    "row_key STRING, product_id STRING, count BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, "
    "written_at TIMESTAMP, batch STRING"
)


def key_window_end_ms(row_key: Column) -> Column:
    """Window end (epoch ms) encoded after the last '-' of a row key.

    Product ids may themselves contain '-', so the key is never split on the
    first dash.
    """
    return F.regexp_extract(row_key, r"-([0-9]+)$", 1).try_cast("bigint")


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per row_key with the latest value of each of the four cells.

    A single aggregate per key: for each qualifier, the value with the latest
    write time (``max_by`` ignores versions of other qualifiers, which carry a
    null ordering value). Missing cells stay null.
    """
    aggs = []
    for q in QUALIFIERS:
        is_q = F.col("qualifier") == F.lit(q)
        aggs.append(
            F.max_by(F.when(is_q, F.col("value")), F.when(is_q, F.col("write_time"))).alias(q[2:])
        )
        aggs.append(F.max(is_q.cast("int")).alias(f"_has_{q[2:]}"))
    return cells.groupBy("row_key").agg(*aggs)


def store_rows(cells: DataFrame) -> DataFrame:
    """Typed store rows (the five store columns) from cell versions."""
    latest = latest_cells(cells)
    return latest.select(
        "row_key",
        "product_id",
        F.col("count").try_cast("bigint").alias("count"),
        F.col("window_start").try_cast("timestamp").alias("window_start"),
        F.col("window_end").try_cast("timestamp").alias("window_end"),
    )


def missing_cells(cells: DataFrame) -> DataFrame:
    """Row keys lacking at least one cell: ``cells`` present (0..3) and the
    ``missing`` qualifiers without their family prefix, in store order."""
    latest = latest_cells(cells)
    names = [q[2:] for q in QUALIFIERS]
    present = sum((F.col(f"_has_{n}") for n in names), F.lit(0))
    missing = F.concat_ws(",", *[F.when(F.col(f"_has_{n}") == 0, F.lit(n)) for n in names])
    return latest.select(
        "row_key", present.cast("int").alias("cells"), missing.alias("missing")
    ).where(F.col("cells") < len(names))


def _versioned(rows: DataFrame, written_at: Column) -> DataFrame:
    return rows.select(*STORE_COLUMNS, written_at.cast("timestamp").alias("written_at"))


def create_store(spark: SparkSession, path: str) -> None:
    """Make sure that there is a store at ``path``; one that exists stays as it is."""
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("append").partitionBy(PARTITION).parquet(path)


def write_store(rows: DataFrame, path: str, label: str = BASE_LABEL, written_at: Column | None = None) -> None:
    """Start a store at ``path`` from whole rows (the base partition)."""
    stamp = written_at if written_at is not None else F.lit(0).cast("timestamp")
    _write_partition(_versioned(rows, stamp), path, label)


def _write_partition(versions: DataFrame, path: str, label: str) -> None:
    (
        versions.withColumn(PARTITION, F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions; a store that has no alert yet gives no row."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path).where("row_key IS NOT NULL")


def latest_rows(versions: DataFrame, keep_stamp: bool = False) -> DataFrame:
    """The latest whole row of each key: one aggregate, partial before its shuffle.

    Versions are ordered by ``written_at``, then by partition label.
    """
    values = [c for c in STORE_COLUMNS if c != "row_key"] + (["written_at"] if keep_stamp else [])
    order = F.struct(F.col("written_at"), F.col(PARTITION))
    latest = versions.groupBy("row_key").agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_row")
    )
    return latest.select("row_key", *[F.col(f"_row.{c}").alias(c) for c in values])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows: latest version per row key."""
    return latest_rows(read_versions(spark, path))


def upsert(
    spark: SparkSession,
    path: str,
    alerts: DataFrame,
    label: str,
    written_at: Column | None = None,
) -> None:
    """Append ``alerts`` (store columns) as whole-row versions under ``label``.

    Only the partition of ``label`` is written; writing the same label again
    replaces it, so a replay changes nothing.
    """
    stamp = written_at if written_at is not None else F.current_timestamp()
    _write_partition(_versioned(alerts, stamp), path, label)


def lookup(spark: SparkSession, path: str, product_id: str, start_ms: int, end_ms: int) -> DataFrame:
    """A product's alerts with a window end (epoch ms) from ``start_ms`` up to but not including ``end_ms``.

    The row key alone decides. Its range is compared first, so that files of
    other keys are skipped; merged partitions are sorted by key.
    """
    prefix = F.lit(f"{product_id}-")
    key, ends = F.col("row_key"), key_window_end_ms(F.col("row_key"))
    near = (key >= prefix) & (key < F.lit(f"{product_id}."))  # "." is the next character after "-"
    same = F.regexp_replace(key, r"-[0-9]+$", "") == F.lit(product_id)
    return latest_rows(read_versions(spark, path).where(near & same & (ends >= start_ms) & (ends < end_ms)))


def _parts(spark: SparkSession, path: str) -> dict:
    """Partitions that hold versions, each with its latest write."""
    parts = read_versions(spark, path).groupBy(PARTITION).agg(F.max("written_at").alias("until"))
    return {row[PARTITION]: row.until for row in parts.collect()}


def _free_merged(spark: SparkSession, path: str) -> None:
    """Replace the partitions that an earlier call merged by a stub each, unless they were written again since."""
    noted = spark.read.schema(MERGED_SCHEMA).parquet(f"{path}/{MERGED_PARTS}").groupBy("batch").agg(F.max("until").alias("until"))
    merged = {row.batch: row.until for row in noted.collect()}
    done = [part for part, until in _parts(spark, path).items() if part in merged and until <= merged[part]]
    if done:
        stubs = spark.createDataFrame([(part,) for part in done], "batch STRING").select(
            *[F.lit(None).cast(kind).alias(name) for name, kind in (x.split() for x in VERSION_SCHEMA.split(", ")[:-1])], PARTITION
        )
        writer = stubs.repartition(PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PARTITION).parquet(path)


def compact(spark: SparkSession, path: str) -> None:
    """Merge superseded versions away in place; see the module's text. One call at a time.

    Right after a call the store holds the merged rows and what they were merged
    from; the next call frees the latter. With nothing new written, further
    calls change nothing.
    """
    spark.createDataFrame([], MERGED_SCHEMA).write.mode("append").parquet(f"{path}/{MERGED_PARTS}")
    _free_merged(spark, path)
    parts = _parts(spark, path)
    if not parts or (len(parts) == 1 and next(iter(parts)).startswith(MERGED_LABEL)):
        return
    versions = read_versions(spark, path).where(F.col(PARTITION).isin(list(parts)))
    current = latest_rows(versions, keep_stamp=True).repartitionByRange("row_key").sortWithinPartitions("row_key")
    _write_partition(current, path, f"{MERGED_LABEL}{uuid.uuid4().hex[:12]}")
    noted = spark.createDataFrame(list(parts.items()), MERGED_SCHEMA)
    noted.coalesce(1).write.mode("append").parquet(f"{path}/{MERGED_PARTS}")
