"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of many documents, one after another, in blocks of 1,024
ids. A block stores its smallest id, then the distance of each id to it in as
many bits as a chosen share of the ids need; the few larger distances follow in
an exception list with their positions. An index of block starts and one of the
documents end the file, so any document can be read by itself.

Layout (little endian): blocks; then an Arrow stream with ``block_start``, one
with ``doc_id`` and ``n_tokens``; then five 64-bit numbers (number of ids, start
of each index, end of the second, format version) and the mark ``PFORIDS1``.
A block is its minimum (32 bits), its width (16), its number of exceptions (16),
16 interleaved lanes of packed distances, exception positions (16 bits each)
and exception distances (32 bits each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.pretokens import encoder
from storepulse.llm.shards import (
    SHARD,
    ShardFiles,
    commit_files,
    deal_out,
    manifest_batch,
    open_file,
    read_manifest,
    shard_bounds,
)

BLOCK = 1024
LANES = 16
ROWS = BLOCK // LANES
MARK = b"PFORIDS1"
HEADER = np.dtype([("minimum", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
SUFFIX = ".ids"
#: Blocks packed or unpacked at once.
BATCH_BLOCKS = 256
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _places(width: int) -> Iterator[tuple[int, int, int]]:
    """For each row of a lane: its row number, 64-bit word and shift."""
    return ((row, *divmod(row * width, 64)) for row in range(ROWS if width else 0))


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Distances below 2**width of some blocks, in 64-bit words: (blocks, width, lanes)."""
    rows = values.reshape(-1, ROWS, LANES)
    words = np.zeros((len(rows), width, LANES), dtype=np.uint64)
    for row, word, shift in _places(width):
        words[:, word] |= rows[:, row] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= rows[:, row] >> np.uint64(64 - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    rows = np.zeros((len(words), ROWS, LANES), dtype=np.uint64)
    for row, word, shift in _places(width):
        rows[:, row] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            rows[:, row] |= words[:, word + 1] << np.uint64(64 - shift)
    return rows.reshape(-1, BLOCK) & np.uint64((1 << width) - 1)


def pack_blocks(ids: np.ndarray, percentile: float) -> list[bytes]:
    """Blocks of ids (32 bits); the last one is filled up with its own last id."""
    if not len(ids):
        return []
    filled = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], dtype=np.uint32)]).reshape(-1, BLOCK)
    minimum = filled.min(axis=1)
    distances = filled - minimum[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    widths = np.frexp(np.partition(distances, rank, axis=1)[:, rank].astype(np.float64))[1]
    blocks: list[bytes] = [b""] * len(filled)
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        own = distances[which]
        large = own >= np.uint64(1 << width)
        packed = _pack(own.astype(np.uint64) & np.uint64((1 << width) - 1), width)
        block, position = np.nonzero(large)
        bounds = np.searchsorted(block, np.arange(len(which) + 1))
        values = own[large]
        for i, at in enumerate(which.tolist()):
            a, b = bounds[i], bounds[i + 1]
            header = np.array((minimum[at], width, b - a), dtype=HEADER)
            exceptions = position[a:b].astype("<u2").tobytes() + values[a:b].astype("<u4").tobytes()
            blocks[at] = header.tobytes() + packed[i].tobytes() + exceptions
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, dtype=np.uint8)
    heads = np.ascontiguousarray(raw[starts[:, None] + np.arange(HEADER.itemsize)]).view(HEADER)[:, 0]
    out = np.empty((len(starts), BLOCK), dtype=np.uint32)
    for width in np.unique(heads["width"]).tolist():
        which = np.flatnonzero(heads["width"] == width)
        size = width * LANES * 8
        bodies = b"".join(data[s : s + size] for s in (starts[which] + HEADER.itemsize).tolist())
        out[which] = _unpack(np.frombuffer(bodies, dtype="<u8").reshape(len(which), width, LANES), width)
    for i in np.flatnonzero(heads["exceptions"]).tolist():
        many = int(heads["exceptions"][i])
        at = int(starts[i]) + HEADER.itemsize + int(heads["width"][i]) * LANES * 8
        positions = np.frombuffer(data, dtype="<u2", count=many, offset=at)
        out[i, positions] = np.frombuffer(data, dtype="<u4", count=many, offset=at + 2 * many)
    return (out + heads["minimum"][:, None]).reshape(-1)


def _table_bytes(columns: dict[str, pa.Array]) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class _Writer:
    """One file being written: packs ids as they come and keeps less than a batch of blocks waiting."""

    def __init__(self, file: pa.NativeFile, percentile: float) -> None:
        self.file, self.percentile = file, percentile
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.at = 0
        self.starts: list[int] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BATCH_BLOCKS * BLOCK:
            ready = np.concatenate(self.waiting)
            whole = len(ready) // BLOCK * BLOCK
            self.waiting, self.n_waiting = [ready[whole:].copy()], len(ready) - whole
            for first in range(0, whole, BATCH_BLOCKS * BLOCK):
                self._put(ready[first : min(whole, first + BATCH_BLOCKS * BLOCK)])

    def _put(self, ids: np.ndarray) -> None:
        for block in pack_blocks(ids, self.percentile):
            self.starts.append(self.at)
            self.at += len(block)
            self.file.write(block)

    def close(self) -> None:
        if self.n_waiting:
            self._put(np.concatenate(self.waiting))
        blocks = _table_bytes({"block_start": pa.array(self.starts, pa.int64())})
        documents = _table_bytes({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": pa.array(self.lengths, pa.int64())})
        self.file.write(blocks + documents)
        ends = np.array([self.n_ids, self.at, self.at + len(blocks), self.at + len(blocks) + len(documents), 1], "<u8")
        self.file.write(ends.tobytes() + MARK)
        self.file.close()


def write_token_files(
    documents: DataFrame,
    folder: str,
    settings: str,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    order: Column | None = None,
    percentile: float = 0.99,
    ids_per_file: int = 1 << 27,
    rows_per_shard: int = 4000,
) -> DataFrame:
    """Encode every whole text, end each with ``end_id``, and write the ids in ascending key order.

    With ``order``, a number for each row, the rows are written in its order
    instead; rows without one come first.

    ``settings`` is the content of a tokenizer file. A null text is an empty
    one (only its end id is written). Rows without a key come first; rows with
    equal keys all stay, ordered by text. An empty table gives no file. Other
    columns are ignored. Returns the manifest: per file its documents
    (``entries``) and ids (``amount``).
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    by = "doc_id"
    if order is not None:
        by, rows = "place", documents.select(order.alias("place"), F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shards = deal_out(rows, by, shard_bounds(rows, by, rows_per_shard)).sortWithinPartitions(by, "doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, writer, done = None, None, []
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            if not keys:
                continue
            files = files or ShardFiles(folder, batch.column(SHARD)[0].as_py(), SUFFIX)
            at = 0
            for ids, counts in encoder(settings).encode(batch.column("text")):
                # Every document's ids, with the end id behind them.
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                lengths = (counts + 1).tolist()
                if writer is None:
                    file, row = files.open()
                    writer = _Writer(file, percentile)
                writer.add(ids)
                writer.doc_ids += keys[at : at + len(lengths)]
                writer.lengths += lengths
                at += len(lengths)
                if writer.n_ids >= ids_per_file:
                    done.append(_closed(writer, row))
                    writer = None
        if writer is not None:
            done.append(_closed(writer, row))
        encoder(settings).forget()
        yield manifest_batch(done)

    return commit_files(shards, folder, write)


def _closed(writer: _Writer, row: dict) -> dict:
    writer.close()
    return row | {"entries": len(writer.lengths), "amount": writer.n_ids}


def read_file(folder: str, name: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Documents of one file in order: first the document index with no ids, then ids, batch after batch."""
    with open_file(folder, name) as file:
        size = file.size()
        file.seek(size - 48)
        tail = file.read(48)
        if tail[40:] != MARK:
            raise ValueError(f"{name} is no token-id file")
        n_ids, blocks_at, documents_at, end, _ = np.frombuffer(tail[:40], dtype="<u8").tolist()
        file.seek(blocks_at)
        index = file.read(end - blocks_at)
        starts = pa.ipc.open_stream(index[: documents_at - blocks_at]).read_all()["block_start"].to_numpy()
        yield pa.ipc.open_stream(index[documents_at - blocks_at :]).read_all(), np.zeros(0, np.uint32)
        bounds = np.append(starts, blocks_at)
        for first in range(0, len(starts), BATCH_BLOCKS):
            own = bounds[first : first + BATCH_BLOCKS + 1]
            file.seek(int(own[0]))
            ids = unpack_blocks(file.read(int(own[-1] - own[0])), own[:-1] - own[0])
            yield None, ids[: max(0, n_ids - first * BLOCK)]


def _digests(folder: str, name: str, start: int) -> pa.RecordBatch:
    """Start, length and CRC-32 of every document of a file, with one batch of ids in memory."""
    parts = read_file(folder, name)
    documents, _ = next(parts)
    lengths = documents["n_tokens"].to_numpy()
    ends = np.cumsum(lengths)
    checks = np.zeros(len(lengths), dtype=np.int64)
    seen = doc = 0
    for _, ids in parts:
        raw, at = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B"), 0
        while at < len(ids):
            stop = min(len(ids), int(ends[doc]) - seen)
            checks[doc] = zlib.crc32(raw[4 * at : 4 * stop], int(checks[doc]))
            doc += int(ends[doc]) == seen + stop
            at = stop
        seen += len(ids)
    columns = [documents["doc_id"].combine_chunks(), pa.array(start + ends - lengths), pa.array(lengths), pa.array(checks)]
    return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: its place in the whole id sequence, length and CRC-32 of its ids."""
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)  # over files, not documents
    files = read_manifest(spark, folder).select("name", F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _digests(folder, row["name"], row["start"])

    at_once = 3 * spark.sparkContext.defaultParallelism
    return files.repartition(at_once, "name").mapInArrow(read, DOCUMENT_SCHEMA)
