"""The published daily metrics table: files partitioned by date plus a catalog entry.

The table is Parquet under one folder, one ``reference_date=YYYY-MM-DD``
sub-folder per day, registered as an external table so SQL users query it by
name. Writers replace whole dates and leave all others untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.metrics import METRIC_COLUMNS

DATABASE = "ecommerce"
TABLE = "daily_product_metrics"

TABLE_DDL_COLUMNS = (
    "product_id STRING, category STRING, clicks BIGINT, add_to_cart BIGINT, "
    "purchases BIGINT, units_sold BIGINT, revenue DOUBLE, conversion_rate_pct DOUBLE, "
    "reference_date STRING"
)


def qualified_name(database: str = DATABASE, table: str = TABLE) -> str:
    return f"`{database}`.`{table}`"


def write_partitions(metrics: DataFrame, table_dir: str) -> None:
    """Write metric rows by path, replacing only the dates present in ``metrics``."""
    (
        metrics.select(*METRIC_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reference_date")
        .parquet(table_dir)
    )


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table is registered over."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location")
    found = rows.select("data_type").take(1)
    return found[0][0] if found else None


def _same_folder(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")

    return a is not None and norm(a) == norm(b)


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.schema(TABLE_DDL_COLUMNS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def register_table(
    spark: SparkSession,
    table_dir: str,
    database: str = DATABASE,
    table: str = TABLE,
    database_dir: str | None = None,
) -> str:
    """Create the database and the external partitioned table if absent.

    Idempotent: a second call changes nothing. A new table shows the dates that
    its folder already holds. A table of that name over another folder is never
    touched: that is an error. Returns the qualified name.
    """
    location = f" LOCATION '{database_dir}'" if database_dir else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    name = qualified_name(database, table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        location = table_location(spark, name)
        if not _same_folder(location, table_dir):
            raise ValueError(f"{name} already lies over {location}, not {table_dir}")
        return name
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_DDL_COLUMNS}) "
        f"USING PARQUET PARTITIONED BY (reference_date) LOCATION '{table_dir}'"
    )
    if _exists(spark, table_dir):
        recover_partitions(spark, name)
    return name


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Make every date folder under the table visible to queries by name."""
    spark.catalog.recoverPartitions(name)


def add_dates(spark: SparkSession, name: str, dates: Iterable[str]) -> None:
    """Make these dates' folders visible to queries by name; no other folder is listed."""
    partitions = " ".join(f"PARTITION (reference_date = '{day}')" for day in dates)
    if partitions:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def described_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns in order with their types and partition flag."""
    cols = spark.catalog.listColumns(name.replace("`", ""))
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "position INT, col_name STRING, data_type STRING, is_partition BOOLEAN"
    )


def clear_dates(spark: SparkSession, name: str, dates: Iterable[str]) -> None:
    """Empty the partitions of ``dates`` (a static overwrite with no rows each)."""
    empty_row = ", ".join(
        f"CAST(NULL AS {spec.split()[1]}) AS {spec.split()[0]}"
        for spec in TABLE_DDL_COLUMNS.split(", ")
        if not spec.startswith("reference_date")
    )
    for day in sorted({dt.date.fromisoformat(d).isoformat() for d in dates}):
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (reference_date = '{day}') "
            f"SELECT {empty_row} WHERE false"
        )


def write_dates(spark: SparkSession, name: str, metrics: DataFrame, dates: Iterable[str]) -> list[str]:
    """Replace the partitions of the dates in ``dates`` that ``metrics`` has rows for; return the others.

    Written by path with a dynamic partition overwrite (honoured there for
    every session, whatever its default overwrite mode), then made visible.
    """
    wanted = sorted({dt.date.fromisoformat(d).isoformat() for d in dates})
    if not wanted:
        return []
    seen = Observation("written_dates")
    rows = metrics.select(*METRIC_COLUMNS).where(F.col("reference_date").isin(*wanted))
    rows = rows.observe(seen, *[F.count(F.when(F.col("reference_date") == d, 1)).alias(d) for d in wanted])
    write_partitions(rows, table_location(spark, name))
    counts = seen.get
    add_dates(spark, name, [d for d in wanted if counts.get(d)])
    return [d for d in wanted if not counts.get(d)]


def overwrite_dates(spark: SparkSession, name: str, metrics: DataFrame, dates: Iterable[str]) -> None:
    """Replace the rows of each date in ``dates`` by the rows of ``metrics`` for it.

    The new rows are written first, in one dynamic partition overwrite, and only
    then are dates left without rows emptied: if the metrics can't be computed,
    the published rows stay. Other dates are untouched.
    """
    empty = write_dates(spark, name, metrics, dates)
    if empty:
        clear_dates(spark, name, empty)
