"""Scores document quality from word vectors and a small neural network.

1. Random indexing: every word has a fixed random sparse vector, and its word
   vector is the sum of those of its neighbours throughout the corpus. Words
   are counted in a fixed number of buckets, so the table has a fixed size.
2. A document is described by the mean of its word vectors and by how much its
   words repeat.
3. A network with one hidden layer learns the labels of a bounded sample. A
   temperature, fitted on rows set aside, makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.textscan import byte_words, mix, text_slices, word_codes

BUCKETS = 1 << 14
DIMENSIONS = 64
REACH = 2
#: The table travels and is summed in this many parts.
PARTS = 64
SALTS = 16
#: Words whose contexts or vectors are worked on at once.
WORDS_AT_ONCE = 500_000
HIDDEN = 48
EPOCHS = 40

_BYTES = np.arange(256)
_LETTERS = (_BYTES > 127) | ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 65) & (_BYTES < 91)) | ((_BYTES >= 97) & (_BYTES < 123))
_KINDS = np.where(_LETTERS, 1, np.where((_BYTES > 32) & (_BYTES < 127), 2, 0)).astype(np.int8)
_CODES = word_codes(_KINDS > 0, fold_case=False)


def _signs() -> tuple[np.ndarray, np.ndarray]:
    """Two dimensions of every bucket's own random vector: one holds 1, the other -1."""
    draws = mix((np.arange(BUCKETS, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    plus = (draws % np.uint64(DIMENSIONS)).astype(np.int64)
    minus = (plus + 1 + ((draws >> np.uint64(32)) % np.uint64(DIMENSIONS - 1)).astype(np.int64)) % DIMENSIONS
    return plus, minus


PLUS, MINUS = _signs()


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows (first, end): bucket of each word (letters and digits, or punctuation) and words of each text."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    start = words = 0
    for _, end, data, offsets in text_slices(texts):
        found = byte_words(data, offsets, _CODES, _KINDS)
        waiting.append(((found.hashes % np.uint64(BUCKETS)).astype(np.int64), found.counts))
        words += len(found.hashes)
        if words >= WORDS_AT_ONCE or end == len(texts):
            yield start, end, *(np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting, start, words = [], end, 0


def add_contexts(table: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> None:
    """Add to each word's row of ``table`` the random vectors of its neighbours in the same text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    flat = table.reshape(-1)
    for distance in range(1, REACH + 1):
        same = owner[distance:] == owner[:-distance]
        left, right = buckets[:-distance][same], buckets[distance:][same]
        for word, neighbour in ((left, right), (right, left)):
            flat += np.bincount(word * DIMENSIONS + PLUS[neighbour], minlength=len(flat))
            flat -= np.bincount(word * DIMENSIONS + MINUS[neighbour], minlength=len(flat))


def _added_up(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum of the table parts (arrays as bytes) with equal keys, with one sum for each part in memory."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, salt, values in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                own = np.frombuffer(values, dtype=np.int64)
                key = (part, salt if "salt" in keys else 0)
                sums[key] = sums[key] + own if key in sums else own
        columns = [pa.array([k[i] for k in sums], pa.int32()) for i in (0, 1)]
        yield pa.record_batch([*columns, pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "salt", "sums"])

    return parts.repartition(*keys).mapInArrow(add, parts.schema)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Word vectors (a row of length one for each bucket) from all rows of a one-column table of texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((BUCKETS, DIMENSIONS), dtype=np.int64)
        salt = 0
        for batch in batches:
            for _, _, buckets, counts in word_buckets(batch.column(0)):
                add_contexts(table, buckets, counts)
                salt = (salt + int(buckets.sum())) % SALTS
        rows = [x.tobytes() for x in np.split(table, PARTS)]
        columns = [pa.array(range(PARTS), pa.int32()), pa.array([salt] * PARTS, pa.int32()), pa.array(rows, pa.binary())]
        yield pa.record_batch(columns, names=["part", "salt", "sums"])

    parts = texts.mapInArrow(gather, "part int, salt int, sums binary")
    summed = _added_up(_added_up(parts, "part", "salt"), "part").collect()  # always PARTS rows at most
    table = np.zeros((PARTS, BUCKETS * DIMENSIONS // PARTS))
    for row in summed:
        table[row.part] = np.frombuffer(row.sums, dtype=np.int64)
    table = table.reshape(BUCKETS, DIMENSIONS)
    return (table / np.maximum(1e-9, np.linalg.norm(table, axis=1, keepdims=True))).astype(np.float32)


def document_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, how much the words repeat overall and at once, and the logarithm of their number."""
    out = np.zeros((len(texts), DIMENSIONS + 3), dtype=np.float32)
    for first, end, buckets, counts in word_buckets(texts):
        n, size = end - first, np.maximum(1, counts)
        owner = np.repeat(np.arange(n), counts)
        pairs, many = np.unique(owner * BUCKETS + buckets, return_counts=True)
        owners = pairs // BUCKETS
        for start in range(0, len(pairs), WORDS_AT_ONCE // 10):  # these pairs' vectors are in memory
            part = slice(start, start + WORDS_AT_ONCE // 10)
            own, starts = np.unique(owners[part], return_index=True)
            weighted = vectors[pairs[part] % BUCKETS] * many[part, None].astype(np.float32)
            out[first + own, :DIMENSIONS] += np.add.reduceat(weighted, starts, axis=0)
        out[first:end, :DIMENSIONS] /= size[:, None]
        again = np.flatnonzero((buckets[1:] == buckets[:-1]) & (owner[1:] == owner[:-1]))
        out[first:end, DIMENSIONS] = np.sqrt(np.bincount(owners, many.astype(np.float64) ** 2, minlength=n)) / size
        out[first:end, DIMENSIONS + 1] = np.bincount(owner[again], minlength=n) / size
        out[first:end, DIMENSIONS + 2] = np.log1p(counts)
    return out


class Network(NamedTuple):
    """Two layers, the scale of their inputs, and the temperature of their output."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(0, (features - self.mean) / self.scale @ self.w1 + self.b1)
        return (hidden @ self.w2 + self.b2)[:, 0] / self.temperature

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features).astype(np.float64), -50, 50)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train(features: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network on nine tenths of the rows and its temperature on the rest."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    aside, rows = order[: len(order) // 10], order[len(order) // 10 :]
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    weights = [
        draw.normal(0, np.sqrt(2 / features.shape[1]), (features.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        draw.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 1)),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    inputs = (features - mean) / scale
    steps = 0
    for epoch in range(EPOCHS):
        rate = 0.003 * (1 - epoch / EPOCHS)
        shuffled = draw.permutation(rows)
        for first in range(0, len(shuffled), 128):
            own = shuffled[first : first + 128]
            x, y = inputs[own], labels[own, None]
            hidden = np.maximum(0, x @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -50, 50))) - y) / len(own)
            back = error @ weights[2].T * (hidden > 0)
            slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(axis=0)]
            steps += 1
            for i, slope in enumerate(slopes):
                m, v = moments[i]
                moments[i] = (m, v) = (0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2)
                weights[i] = weights[i] - rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    plain = Network(mean, scale, *weights, 1.0)
    if not len(aside):
        return plain
    raw = plain.logits(features[aside])
    best = min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(raw / t, labels[aside]))
    return plain._replace(temperature=float(best))


def score_quality(
    documents: DataFrame, labels: DataFrame, *, most_labels: int = 20_000, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents' own columns in ``row`` and ``score``, the probability of label 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) of the rows to learn from;
    of more than ``most_labels``, those with the smallest hashes count. Word
    vectors come from all documents. Null and empty texts are scored as texts
    without words. Without any labelled document every score is 0.5.
    """
    spark = documents.sparkSession
    vectors = word_vectors(documents.select(text))
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), "quality")
    known = known.orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(most_labels)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in document_features(batch.column(0), shared.value[0])]
            yield pa.record_batch([batch.column(1), batch.column(2), pa.array(rows, pa.binary())], names=["id", "quality", "features"])

    shared = spark.sparkContext.broadcast((vectors,))
    chosen = documents.select(text, F.col(key).alias("id")).join(F.broadcast(known), F.col("id") == F.col("labelled"))
    found = chosen.select(text, F.col("id").cast("long"), F.col("quality").cast("int"))
    sample = found.mapInArrow(describe, "id long, quality int, features binary").toArrow().sort_by([("id", "ascending"), ("features", "ascending")])
    network = None
    if sample.num_rows:
        features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(sample.num_rows, -1)
        network = train(features.astype(np.float64), sample["quality"].to_numpy().astype(np.float64))
    model = spark.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = model.value
        for batch in batches:
            features = document_features(batch.column(1), vectors)
            scores = network.scores(features) if network else np.full(len(features), 0.5)
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["row", "score"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
