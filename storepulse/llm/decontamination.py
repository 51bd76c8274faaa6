"""Finds benchmark passages in training documents.

A benchmark item's windows are its runs of 13 words; an item of fewer words is
one window. Every batch of documents gets an index (see ``fm_index``) of those
parts that could hold a window at all: runs in which every word and its
neighbour also stand side by side in the benchmark. The windows are searched in
it and the words they cover are merged into spans.
"""

from __future__ import annotations

import pickle
import posixpath
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.fm_index import FIRST_WORD, SEPARATOR, FmIndex
from storepulse.llm.shards import open_file
from storepulse.llm.textscan import byte_words, text_slices, word_codes
from storepulse.sources.storage import new_folder

WINDOW = 13
#: Benchmark text searched at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 1 << 24

_BYTES = np.arange(256)
#: Words are made of digits, letters and everything beyond ASCII; A-Z count as a-z.
WORD_CODES = word_codes(
    ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 65) & (_BYTES < 91)) | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES > 127)
)


class Phrases(NamedTuple):
    """A block of the benchmark: its words, neighbours and distinct windows with the items that have them."""

    words: np.ndarray
    neighbours: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray
    items: list[str]


def phrases_of(items: list[tuple[str, str | None]]) -> Phrases:
    """Windows of the items given as (id, text)."""
    hashes: list[np.ndarray] = []
    for _, _, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
        found = byte_words(data, offsets, WORD_CODES)
        hashes += np.split(found.hashes, np.cumsum(found.counts)[:-1])
    words = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    numbers = [np.searchsorted(words, own) + FIRST_WORD for own in hashes]
    base = len(words) + FIRST_WORD
    neighbours = np.unique(np.concatenate([*(own[:-1] * base + own[1:] for own in numbers), np.zeros(0, np.int64)]))
    windows: dict[tuple[int, ...], set[str]] = {}
    for (item, _), own in zip(items, numbers, strict=True):
        sequence = own.tolist()
        for start in range(max(1, len(sequence) - WINDOW + 1) if sequence else 0):
            windows.setdefault(tuple(sequence[start : start + WINDOW]), set()).add(item)
    table = np.zeros((len(windows), WINDOW), dtype=np.int64)
    for row, window in enumerate(windows):
        table[row, WINDOW - len(window) :] = window
    names = sorted(set().union(*windows.values())) if windows else []
    number = {name: i for i, name in enumerate(names)}
    owners = [sorted(number[x] for x in own) for own in windows.values()]
    bounds = np.cumsum([0, *map(len, owners)])
    flat = np.array([x for own in owners for x in own], dtype=np.int64)
    return Phrases(words, neighbours, table, np.array([*map(len, windows)], np.int64), flat, bounds, names)


def _known(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted table and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def possible_parts(hashes: np.ndarray, counts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and places of the words in runs long enough for a window, each run followed by a separator."""
    place, known = _known(hashes, phrases.words)
    numbers = np.where(known, place + FIRST_WORD, SEPARATOR)
    at = np.flatnonzero(known[:-1] & known[1:])
    at = at[_known(numbers[at] * (len(phrases.words) + FIRST_WORD) + numbers[at + 1], phrases.neighbours)[1]]
    joined = np.zeros(len(hashes) + 1, dtype=bool)  # with the word before
    joined[at + 1] = True
    joined[np.cumsum(counts)] = False  # not across documents
    starts = np.flatnonzero(known & ~joined[:-1])
    stops = np.flatnonzero(~joined)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    long = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long] + 1
    first = np.cumsum(sizes) - sizes
    places = np.repeat(starts - first, sizes) + np.arange(sizes.sum())
    text = numbers[np.minimum(places, len(numbers) - 1)]
    text[first + sizes - 1] = SEPARATOR
    return text, places


class Hits(NamedTuple):
    """For the documents of a batch: words, spans (document, first word, end) and (document, item) pairs."""

    n_words: np.ndarray
    spans: np.ndarray
    pairs: set[tuple[int, str]]


def find_windows(texts: pa.Array, blocks: Iterator[Phrases]) -> Hits:
    """Search every window of the benchmark in the whole texts."""
    hashes, own_counts = [], [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_slices(texts):
        found = byte_words(data, offsets, WORD_CODES)
        hashes.append(found.hashes)
        own_counts.append(found.counts)
    counts = np.concatenate(own_counts)
    total = int(counts.sum())
    ends = np.cumsum(counts)
    cover = np.zeros(total + 1, dtype=np.int32)
    pairs: set[tuple[int, str]] = set()
    for phrases in blocks:
        if not len(phrases.windows):
            continue
        parts, offset = [], 0
        for own, per_text in zip(hashes, own_counts[1:], strict=True):
            text, places = possible_parts(own, per_text, phrases) if len(own) else (np.zeros(0, np.int64),) * 2
            parts.append((text, places + offset))
            offset += len(own)
        text, places = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 2
        if not len(text):
            continue
        index = FmIndex(text, len(phrases.words) + FIRST_WORD)
        low, high = index.search(phrases.windows, phrases.lengths)
        many = high - low
        which = np.repeat(np.arange(len(many)), many)
        rows = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        at = places[index.locate(rows)]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + phrases.lengths[which], -1)
        documents = np.searchsorted(ends, at, side="right")
        for document, window in np.unique(np.stack([documents, which], axis=1), axis=0).tolist():
            own = phrases.owners[phrases.owner_bounds[window] : phrases.owner_bounds[window + 1]]
            pairs.update((document, phrases.items[item]) for item in own.tolist())
    hit = np.concatenate([[False], np.cumsum(cover, dtype=np.int32)[:-1] > 0, [False]])
    begins = hit[1:-1] & ~hit[:-2]
    begins[ends[(ends < total)]] |= hit[1:-1][ends[(ends < total)]]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(np.append(~hit[1:-1] | begins, True))
    span_ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    documents = np.searchsorted(ends, starts, side="right")
    before = (ends - counts)[documents] if len(starts) else starts
    return Hits(counts, np.stack([documents, starts - before, span_ends - before], axis=1), pairs)


def _save_blocks(benchmark: DataFrame, key: str, text: str) -> tuple[str, int]:
    """Write the benchmark's windows to the shared folder, a file for each block, with one block in memory."""
    folder = new_folder(benchmark.sparkSession, "benchmark")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    n_blocks = size = 0
    items: list[tuple[str, str | None]] = []

    def save() -> int:
        with store.open_output_stream(posixpath.join(path, str(n_blocks))) as file:
            file.write(pickle.dumps(phrases_of(items)))
        return n_blocks + 1

    rows = benchmark.select(F.coalesce(F.col(key).cast("string"), F.lit("null")), F.col(text))
    for item, words in rows.toLocalIterator():
        items.append((item, words))
        size += len(words or "")
        if size >= BLOCK_BYTES:
            n_blocks, size = save(), 0
            items = []
    return folder, save() if items else n_blocks


@lru_cache(maxsize=1)
def _block(folder: str, number: int) -> Phrases:
    with open_file(folder, str(number)) as file:
        return pickle.loads(file.read())


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents' own columns in ``row`` and what the benchmark has in common with each.

    ``n_words``; ``spans``, the merged runs of words (first, end) that windows
    cover; ``n_hit``, the words in them; ``items``, the ids of items with a
    window in the text, sorted as strings. Null and empty texts have no words;
    null and empty items have no windows. Items that share an id count as one;
    a null id reads ``null``.
    """
    folder, n_blocks = _save_blocks(benchmark, item_key, item_text)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = find_windows(batch.column(1), (_block(folder, i) for i in range(n_blocks)))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            items: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for document, first, end in hits.spans.tolist():
                spans[document].append({"first": first, "end": end})
            for document, item in sorted(hits.pairs):
                items[document].append(item)
            n_hit = [sum(x["end"] - x["first"] for x in own) for own in spans]
            kind = pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))
            columns = [batch.column(0), pa.array(hits.n_words, pa.int64()), pa.array(n_hit, pa.int64())]
            columns += [pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=["row", "n_words", "n_hit", "spans", "items"])

    added = "n_words long, n_hit long, spans array<struct<first: long, end: long>>, items array<string>"
    return rows.mapInArrow(search, f"row {rows.schema['row'].dataType.simpleString()}, {added}")
