"""Sorted shards and the two-step commit of the files written from them.

Tasks write files of their own formats under temporary names and return a
manifest row for each. Only rows of tasks that succeeded reach the staged
manifest, so a lost executor or a second attempt leaves stray temporary files
but never a stray result. A second job gives the files their final names.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.storage import new_folder

MOST_SHARDS = 10_000
KEYS_PER_SHARD = 64
SHARD = "_shard"
TEMPORARY = "_temporary"
MANIFEST_SCHEMA = "name string, temporary string, entries long, amount long"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared folder and read them back: later steps never compute them again."""
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shard_bounds(rows: DataFrame, key: str, rows_per_shard: int) -> list[float]:
    """Bounds of key ranges with about ``rows_per_shard`` rows each, or more where that gives over 10,000 ranges.

    They are quantiles of the keys whose hash falls in a fixed class, so equal
    tables always give equal bounds. About 640,000 keys at most reach the driver.
    """
    keys = rows.select(F.col(key).alias("key")).where(F.col(key).isNotNull())
    total = keys.count()
    shards = max(1, min(MOST_SHARDS, -(-total // rows_per_shard)))
    every = max(1, total // (shards * KEYS_PER_SHARD))
    picked = keys.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0) if shards > 1 else keys.limit(0)
    sample = sorted(float(row.key) for row in picked.distinct().toLocalIterator())
    cuts = sorted({sample[i * len(sample) // shards] for i in range(1, shards)} if sample else {0.0})
    return [float("-inf"), *cuts, float("inf")]


def deal_out(rows: DataFrame, key: str, bounds: list[float]) -> DataFrame:
    """One partition for each key range, numbered in ``_shard``. Rows without a key go to the first."""
    numbered = rows.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    numbered = Bucketizer(splits=bounds, inputCol="_key", outputCol=SHARD).transform(numbered)
    numbered = numbered.withColumn(SHARD, F.col(SHARD).cast("int")).drop("_key")
    return numbered.repartitionById(len(bounds) - 1, F.col(SHARD))


class ShardFiles:
    """Opens the files of one task under temporary names and keeps their manifest rows."""

    def __init__(self, folder: str, shard: int, suffix: str) -> None:
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.attempt = uuid.uuid4().hex
        self.shard, self.suffix, self.made = shard, suffix, 0

    def open(self) -> tuple[pa.NativeFile, dict]:
        name = f"part-{self.shard:05d}-{self.made:05d}{self.suffix}"
        temporary = f"{TEMPORARY}/{self.attempt}-{name}"
        self.store.create_dir(posixpath.join(self.path, TEMPORARY), recursive=True)
        self.made += 1
        row = {"name": name, "temporary": temporary, "entries": 0, "amount": 0}
        return self.store.open_output_stream(posixpath.join(self.path, temporary), compression=None), row


def manifest_batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("name", pa.string()), ("temporary", pa.string()), ("entries", pa.int64()), ("amount", pa.int64())])
    return pa.RecordBatch.from_pylist(rows, schema)


def commit_files(
    shards: DataFrame, folder: str, write: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Run ``write`` on every shard, give the files their final names and return the manifest.

    The manifest (``<folder>/_manifest``, a row for each file) says which files
    belong to the result. The folder must be new.
    """
    spark = shards.sparkSession
    shards.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/_staged")
    staged = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_staged")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source, target = posixpath.join(path, row["temporary"]), posixpath.join(path, row["name"])
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt moved it
                    store.move(source, target)
            yield batch

    staged.mapInArrow(rename, MANIFEST_SCHEMA).write.parquet(f"{folder}/_manifest")
    store, path = fs.FileSystem.from_uri(folder)
    strays = posixpath.join(path, TEMPORARY)  # only this run's failed attempts wrote there
    if store.get_file_info(strays).type == fs.FileType.Directory:
        store.delete_dir(strays)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a committed folder, one row each."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest")


def open_file(folder: str, name: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(posixpath.join(path, name))
