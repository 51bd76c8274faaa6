"""Finds near-duplicate vectors with an inverted multi-index.

Vectors of length one are cut in two halves, each with a codebook of its own.
The pairs of codes form a grid of cells. A vector lies in the cell of its
nearest codes; to find its neighbours, cells are visited in order of distance
until the target recall is reached, and every vector met there is compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import components
from storepulse.llm.shards import stored

#: Vectors that the codebooks are fitted on.
SAMPLE = 20_000
#: Vectors a cell has on average; the codebooks' size follows from it and the number of vectors.
CELL_VECTORS = 8
MOST_CODES = 4096
ROUNDS = 8
#: Vectors of a cell compared at once; fuller cells are split.
BLOCK = 4096


class MultiIndex(NamedTuple):
    """Codebooks of both halves and how many cells a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of each half to each of its codes."""
        half = self.first.shape[1]
        return _squares(vectors[:, :half], self.first), _squares(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.distances(vectors)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def nearest_cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The grid's nearest cells in order, for each vector.

        Cell (i, j) in order of both codebooks can only be among the first n if
        (i + 1) * (j + 1) <= n, since all cells before it in both are nearer.
        """
        a, b = self.distances(vectors)
        visits = min(visits, a.shape[1] * b.shape[1])
        by_a, by_b = np.argsort(a, axis=1)[:, :visits], np.argsort(b, axis=1)[:, :visits]
        i, j = np.divmod(np.arange(by_a.shape[1] * by_b.shape[1]), by_b.shape[1])
        possible = (i + 1) * (j + 1) <= visits
        i, j = by_a[:, i[possible]], by_b[:, j[possible]]
        order = np.argsort(np.take_along_axis(a, i, 1) + np.take_along_axis(b, j, 1), axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(i * b.shape[1] + j, order, 1)


def _squares(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ codes.T + (codes**2).sum(axis=1)


def _codebook(x: np.ndarray, size: int, draw: np.random.Generator) -> np.ndarray:
    codes = x[draw.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(ROUNDS):
        own = _squares(x, codes).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        used, starts = np.unique(own[order], return_index=True)
        codes = codes.copy()
        codes[used] = np.add.reduceat(x[order], starts, axis=0) / np.diff(np.append(starts, len(x)))[:, None]
    return codes


def fit_index(sample: np.ndarray, total: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for ``total`` vectors like those of the sample, and the visits that give the recall.

    The visits are counted on made-up partners of the sampled vectors that are
    only just similar enough, the hardest ones to find.
    """
    draw = np.random.default_rng(11)
    size = int(min(MOST_CODES, max(1, round((total / CELL_VECTORS) ** 0.5))))
    half = max(1, sample.shape[1] // 2)
    index = MultiIndex(_codebook(sample[:, :half], size, draw), _codebook(sample[:, half:], size, draw), 1)
    own = sample[:2000]
    side = draw.normal(size=own.shape)
    side -= (side * own).sum(axis=1, keepdims=True) * own
    side /= np.maximum(1e-12, np.linalg.norm(side, axis=1, keepdims=True))
    partners = cosine * own + (1 - cosine**2) ** 0.5 * side
    most = min(256, len(index.first) * len(index.second))
    met = index.nearest_cells(own, most) == index.cells(partners)[:, None]
    found = np.where(met.any(axis=1), met.argmax(axis=1) + 1, most)
    return index._replace(visits=int(np.quantile(found, recall, method="higher")))


def unit_vectors(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that can be compared, as vectors of length one, and their places.

    Null, zero and non-finite vectors and those with a null component are left out.
    """
    lengths = np.array([-1 if x is None else x for x in pa.compute.list_value_length(values).to_pylist()], np.int64)
    if not (lengths > 0).any():
        return np.zeros((0, 1)), np.zeros(0, np.int64)
    width = int(np.bincount(lengths[lengths > 0]).argmax())
    at = np.flatnonzero(lengths == width)
    flat = values.take(pa.array(at)).flatten().cast(pa.float64())
    rows = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    largest = np.abs(rows).max(axis=1)
    fine = np.isfinite(largest) & (largest > 0)
    rows, at = rows[fine] / largest[fine, None], at[fine]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), at


def similar_pairs(table: pa.Table, cosine: float) -> pa.Table:
    """Compare a block of searching vectors with a block of those at home in the cell.

    Each pair is found from its smaller id only. Gives for every vector the copies
    of its partners, and enough links to connect all that are connected.
    """
    home = np.array(table["home"])
    ids, copies = np.array(table["id"]), np.array(table["copies"])
    vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
    own, other = np.flatnonzero(~home), np.flatnonzero(home)
    links = np.zeros(len(ids), dtype=np.int64)
    leader: dict[int, int] = {}
    a: list[int] = []
    b: list[int] = []

    def top(x: int) -> int:
        while leader.get(x, x) != x:
            leader[x] = leader.get(leader[x], leader[x])
            x = leader[x]
        return x

    for first in range(0, len(own), 512):
        part = own[first : first + 512]
        near = (vectors[part] @ vectors[other].T >= cosine) & (ids[part][:, None] < ids[other])
        links[part] += near @ copies[other]
        links[other] += copies[part] @ near
        for i, j in zip(*(x.tolist() for x in np.nonzero(near)), strict=True):
            x, y = top(int(ids[part[i]])), top(int(ids[other[j]]))
            if x != y:
                leader[max(x, y)] = min(x, y)
                a.append(x)
                b.append(y)
    met = np.flatnonzero(links)
    none = np.zeros(len(a), np.int64)
    columns = [np.concatenate(x) for x in ((ids[met], np.array(a, np.int64)), (links[met], none))]
    partners = pa.concat_arrays([pa.nulls(len(met), pa.int64()), pa.array(b, pa.int64())])
    return pa.table({"id": columns[0], "links": columns[1], "partner": partners})


def link_vectors(
    vectors: DataFrame, *, cosine: float = 0.95, recall: float = 0.99, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (whether it is the component's smallest id).

    Vectors that are null, zero, hold null or non-finite numbers or have another
    length than most in their batch link with nothing. Equal vectors are
    searched once and all count as links of each other. A row without a key is
    left alone: no links, no component, and it is kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, at = unit_vectors(batch.column(1))
            lists = pa.ListArray.from_arrays(np.arange(len(at) + 1) * units.shape[1], units.reshape(-1))
            yield pa.record_batch([batch.column(0).take(pa.array(at)), lists], names=["vec_id", "vector"])

    units = rows.where("vec_id IS NOT NULL").mapInArrow(normalise, "vec_id long, vector array<double>")
    classes = units.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "distinct-vectors")
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    values = np.array(sample["vector"].combine_chunks().flatten()).reshape(sample.num_rows, -1)
    shared = spark.sparkContext.broadcast(fit_index(values, total, cosine, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                own = batch.slice(first, 1024)
                values = np.array(own.column("vector").flatten()).reshape(own.num_rows, -1)
                near = shared.value.nearest_cells(values, shared.value.visits)
                which = np.repeat(np.arange(own.num_rows), near.shape[1] + 1)
                cells = np.column_stack([shared.value.cells(values), near]).reshape(-1)
                home = np.arange(len(cells)) % (near.shape[1] + 1) == 0
                taken = own.select(["id", "copies", "vector"]).take(pa.array(which))
                yield pa.record_batch([pa.array(cells), pa.array(home), *taken.columns], names=["cell", "home", "id", "copies", "vector"])

    placed = classes.mapInArrow(place, "cell long, home boolean, id long, copies long, vector array<double>")
    sizes = placed.groupBy("cell").agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("searches"))
    split = sizes.where("homes > 0").select("cell", F.ceil(F.col("homes") / BLOCK).alias("rows"), F.ceil(F.col("searches") / BLOCK).alias("columns"))
    blocks = placed.join(split, "cell")
    draw = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("rows")).otherwise(F.col("columns")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("home"), F.col("columns")).otherwise(F.col("rows")) - 1)
    blocks = blocks.withColumn("own", draw).withColumn("other", F.explode(others))
    pair = F.when(F.col("home"), F.struct(F.col("own").alias("i"), F.col("other").alias("j"))).otherwise(F.struct(F.col("other").alias("i"), F.col("own").alias("j")))
    blocks = blocks.select("cell", pair.alias("pair"), "home", "id", "copies", "vector")
    found = blocks.groupBy("cell", "pair").applyInArrow(lambda table: similar_pairs(table, cosine), "id long, links long, partner long")
    found = stored(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.where("partner IS NOT NULL").select("id", "partner")).withColumnRenamed("node", "id")
    each = classes.join(links, "id", "left").join(joined, "id", "left")
    each = each.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    named = units.join(each, "vector").select(F.col("vec_id").alias("found"), "n_links", "component_id").distinct()
    result = rows.select("vec_id").join(named, F.col("vec_id") == F.col("found"), "left")
    component = F.coalesce("component_id", "vec_id")
    kept = F.coalesce(component == F.col("vec_id"), F.lit(True))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), kept.alias("kept"))
