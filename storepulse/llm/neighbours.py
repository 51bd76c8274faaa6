"""Finds the nearest neighbours of vectors by greedy search in a neighbour graph.

The graph (NN-descent) links each vector with the nearest ones known so far. In
every round, the neighbours of a vector are compared with each other, since
neighbours of neighbours are likely neighbours. A search starts at the query's
own place, follows the links of the nearest vectors met and ends when none of
them leads any nearer. Its width grows until enough of the true neighbours of
some sampled queries are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shards import stored

#: Links kept for each vector.
LINKS = 32
#: Neighbours in each direction that one round compares with each other.
COMPARED = 8
ROUNDS = 2
#: Vectors nearest to a query that a search keeps and follows at first.
WIDTH = 192
#: The first links come from the leaves of this many random trees.
TREES = 4
LEAF = 1024
#: Vectors that the trees are fitted on, and queries that the recall is measured on.
SAMPLE = 10_000
MEASURED = 64
#: Queries searched together, about; their vectors go to all tasks.
BLOCK = 1 << 16

LINK_TYPE = pa.struct({"distance": pa.float32(), "node": pa.int64(), "since": pa.int32()})
LINKS_SQL = "array<struct<distance: float, node: long, since: int>>"


class Trees(NamedTuple):
    """Random trees that halve the vectors at each level, and the unit that vectors are rounded in."""

    directions: np.ndarray
    middles: list[list[np.ndarray]]
    unit: float

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector in each tree."""
        found = np.zeros((len(vectors), len(self.middles)), dtype=np.int64)
        for tree, levels in enumerate(self.middles):
            for level, middle in enumerate(levels):
                found[:, tree] = 2 * found[:, tree] + (vectors @ self.directions[tree, level] > middle[found[:, tree]])
        return found


def fit_trees(sample: np.ndarray, total: int) -> Trees:
    """Trees whose leaves hold about ``LEAF`` of ``total`` vectors like the sample's, or more if the sample is too small for that."""
    draw = np.random.default_rng(5)
    depth = int(np.log2(max(1, min(total / LEAF, len(sample) / 8))))
    directions = draw.normal(size=(TREES, depth, sample.shape[1]))
    middles: list[list[np.ndarray]] = []
    for tree in range(TREES):
        leaf, levels = np.zeros(len(sample), dtype=np.int64), []
        for level in range(depth):
            along = sample @ directions[tree, level]
            middle = np.array([np.median(along[leaf == i]) if (leaf == i).any() else 0.0 for i in range(1 << level)])
            levels.append(middle)
            leaf = 2 * leaf + (along > middle[leaf])
        middles.append(levels)
    return Trees(directions, middles, float(np.median(np.abs(sample).max(axis=1))))


def matrix(values: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of numbers."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def half_floats(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.float16).reshape(len(codes), -1).astype(np.float32)


def nearest_links(row: np.ndarray, distance: np.ndarray, node: np.ndarray, since: np.ndarray, rows: int) -> pa.ListArray:
    """Each row's ``LINKS`` nearest different nodes, as a list column. Of equal ones the oldest stays."""
    order = np.lexsort((since, node, row))
    row, distance, node, since = (x[order] for x in (row, distance, node, since))
    first = np.append(True, (row[1:] != row[:-1]) | (node[1:] != node[:-1]))[: len(row)]
    row, distance, node, since = (x[first] for x in (row, distance, node, since))
    order = np.lexsort((distance, row))
    row, distance, node, since = (x[order] for x in (row, distance, node, since))
    kept = np.arange(len(row)) - np.searchsorted(row, row) < LINKS
    links = pa.StructArray.from_arrays([distance[kept], node[kept], since[kept]], fields=list(LINK_TYPE))
    return pa.ListArray.from_arrays(np.searchsorted(row[kept], np.arange(rows + 1)).astype(np.int32), links)


def compare_groups(batches: Iterator[pa.RecordBatch], each: int, since: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of every group with each other.

    Gives for each vector the ``each`` nearest of its group that are nearer than all its links.
    """
    for batch in batches:
        groups = batch.column(0)
        ends = np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False))
        members = groups.flatten()
        nodes, bounds = (members.field(x).to_numpy(zero_copy_only=False) for x in ("node", "bound"))
        vectors = half_floats(members.field("code"))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            if end - start < 2:
                continue
            own, size = vectors[start:end], min(each, end - start - 1)
            squares = (own**2).sum(axis=1)
            apart = squares[:, None] + squares - 2 * own @ own.T
            np.fill_diagonal(apart, np.inf)
            near = np.argpartition(apart, size - 1, axis=1)[:, :size]
            distance = np.take_along_axis(apart, near, 1)
            i, j = np.nonzero(distance < bounds[start:end, None])
            found.append((nodes[start + i], nodes[start + near[i, j]], distance[i, j]))
        if found:
            node, other, distance = (np.concatenate(x) for x in zip(*found, strict=True))
            known, row = np.unique(node, return_inverse=True)
            links = nearest_links(row, distance, other, np.full(len(row), since, np.int32), len(known))
            yield pa.record_batch([pa.array(known), links], names=["node", "found"])


def renew_links(graph: DataFrame, groups: DataFrame, each: int, since: int) -> DataFrame:
    """The graph with the nearer neighbours that comparing the ``groups`` (group, node, bound, code) gives."""
    members = groups.groupBy("group").agg(F.collect_list(F.struct("node", "bound", "code")).alias("members")).select("members")
    found = members.mapInArrow(lambda batches: compare_groups(batches, each, since), f"node long, found {LINKS_SQL}")
    found = found.groupBy("node").agg(F.flatten(F.collect_list("found")).alias("found"))
    every = graph.join(found, "node", "left").select("node", "code", F.concat("links", F.coalesce("found", F.array())).alias("links"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column(2)
            row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy(zero_copy_only=False))
            flat = links.flatten()
            columns = (flat.field(x).to_numpy(zero_copy_only=False) for x in ("distance", "node", "since"))
            yield pa.record_batch([*batch.columns[:2], nearest_links(row, *columns, len(links))], names=["node", "code", "links"])

    return stored(every.mapInArrow(choose, f"node long, code binary, links {LINKS_SQL}"), "neighbour-graph")


def neighbour_graph(points: DataFrame, total: int) -> DataFrame:
    """``node``, ``code`` (the vector in half precision) and ``links`` (nearest first) of the points ``node``, ``vector``."""
    sample = matrix(points.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
    shared = points.sparkSession.sparkContext.broadcast(fit_trees(sample, total))
    leaves = 1 << len(shared.value.middles[0])
    parts = max(1, round(total / leaves / LEAF / 2))  # of leaves that are far too large

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            vectors = matrix(batch.column(1))
            codes = np.clip(vectors / trees.unit, -60_000, 60_000).astype(np.float16)
            groups = pa.array(list(trees.leaves(vectors) + np.arange(TREES) * leaves), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in codes], pa.binary()), groups], names=["node", "code", "leaves"])

    placed = stored(points.select("node", "vector").mapInArrow(place, "node long, code binary, leaves array<long>"), "placed-vectors")
    part = F.pmod(F.xxhash64("node"), F.lit(parts))
    far = F.lit(float("inf")).cast("float").alias("bound")
    blocks = placed.select(F.explode("leaves").alias("leaf"), "node", "code")
    blocks = blocks.select((F.col("leaf") * parts + part).alias("group"), "node", far, "code")
    graph = renew_links(placed.select("node", "code", F.expr(f"CAST(array() AS {LINKS_SQL})").alias("links")), blocks, LINKS, 0)
    for since in range(1, ROUNDS + 1):
        mark = f"xxhash64(node, x.node, {since})"  # new links first, else at random
        newest = F.expr(f"slice(sort_array(transform(links, x -> struct(-x.since AS age, {mark} AS mark, x.node AS other))), 1, {COMPARED})")
        forward = graph.select("node", F.explode(newest).alias("link")).select(F.col("node").alias("group"), F.col("link.other").alias("node"))
        back = graph.select("node", F.explode("links").alias("link")).select(F.col("link.node").alias("group"), "node", "link.since")
        order = Window.partitionBy("group").orderBy(F.desc("since"), F.xxhash64("group", "node", F.lit(since)))
        back = back.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMPARED).select("group", "node")
        full = F.expr(f"IF(size(links) < {LINKS}, CAST('infinity' AS FLOAT), element_at(links, -1).distance)").alias("bound")
        members = forward.union(back).distinct().join(graph.select("node", full, "code"), "node")
        graph = renew_links(graph, members, COMPARED // 2, since)
    return graph


def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact distance of the vectors in the last two columns; the others stay."""
    for batch in batches:
        apart = np.sqrt(((matrix(batch.column(2)) - matrix(batch.column(3))) ** 2).sum(axis=1))
        yield pa.record_batch([*batch.columns[:2], pa.array(apart)], names=["query", "node", "distance"])


def greedy_search(graph: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """``query``, ``node`` and rounded ``distance`` of the up to ``width`` nearest nodes that a search from each ``node`` meets.

    The queries' own vectors go to all tasks; call it with at most ``BLOCK`` queries.
    """
    codes = graph.select("node", "code")
    own = codes.join(queries, "node", "left_semi").orderBy("node").toArrow()
    names, vectors = np.array(own["node"]), half_floats(own["code"].combine_chunks())
    spark = graph.sparkSession
    found = stored(queries.selectExpr("node AS query", "node", "CAST(0 AS FLOAT) AS distance", "true AS ahead"), "search")
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    farthest = F.when(F.count("*") >= width, F.max("distance")).otherwise(float("inf")).alias("farthest")
    while True:
        state = found.groupBy("query").agg(F.max("ahead").alias("ahead"), farthest).orderBy("query").toArrow()
        if not pa.compute.any(state["ahead"]).as_py():
            return found.drop("ahead")
        shared = spark.sparkContext.broadcast((names, vectors, np.array(state["farthest"], np.float32)))

        def measure(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, vectors, farthest = shared.value
            for batch in batches:
                codes, asking = half_floats(batch.column(1)), batch.column(2)
                row = np.repeat(np.arange(len(asking)), asking.value_lengths().to_numpy(zero_copy_only=False))
                query = np.searchsorted(names, asking.flatten().to_numpy())
                for first in range(0, len(row), 1 << 16):
                    i, j = row[first : first + (1 << 16)], query[first : first + (1 << 16)]
                    apart = np.sqrt(((codes[i] - vectors[j]) ** 2).sum(axis=1))
                    near = apart < farthest[j]
                    columns = [pa.array(names[j[near]]), batch.column(0).take(pa.array(i[near])), pa.array(apart[near])]
                    yield pa.record_batch(columns, names=["query", "node", "distance"])

        steps = found.where("ahead").select("query", "node").join(graph, "node").select("query", F.explode("links.node").alias("node"))
        asking = steps.groupBy("node").agg(F.collect_set("query").alias("asking"))
        met = codes.join(asking, "node").mapInArrow(measure, "query long, node long, distance float").withColumn("ahead", F.lit(True))
        every = found.withColumn("ahead", F.lit(False)).unionByName(met)
        every = every.groupBy("query", "node").agg(F.min("distance").alias("distance"), F.min("ahead").alias("ahead"))
        found = stored(every.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= width).drop("place"), "search")


def search_in_blocks(graph: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """``greedy_search`` of any number of queries, one block of them after the other."""
    blocks = -(-queries.count() // BLOCK) * 2 if queries.count() > BLOCK else 1
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    return reduce(DataFrame.union, [greedy_search(graph, queries.where(block == i), width) for i in range(blocks)])


def true_reach(points: DataFrame, queries: DataFrame, k: int) -> dict[int, float]:
    """For up to ``MEASURED`` of the queries, how far their k nearest other nodes lie, from comparing them with all."""
    sample = queries.select("node").join(points, "node").orderBy(F.xxhash64("node")).limit(MEASURED).select("node", "vector").toArrow()
    nodes, vectors = np.array(sample["node"]), matrix(sample["vector"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, all_vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            for query, vector in zip(nodes, vectors, strict=True):
                apart = np.sqrt(((all_vectors - vector) ** 2).sum(axis=1))
                apart = np.sort(apart[others != query])[:k]
                yield pa.record_batch([pa.array(np.full(len(apart), query)), pa.array(apart)], names=["query", "distance"])

    near = points.select("node", "vector").mapInArrow(compare, "query long, distance double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    near = near.withColumn("place", place).where(F.col("place") <= k).groupBy("query").agg(F.max("distance").alias("reach"))
    return {row.query: row.reach for row in near.collect()}


def nearest_neighbours(
    vectors: DataFrame, queries: str, *, k: int = 10, recall: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows found for every row that meets the condition ``queries``.

    Gives ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance; of equally near rows the smaller id comes first. Of sampled
    queries' true neighbours, at least the share ``recall`` is found. Rows
    without a key take no part, nor do vectors that are null or zero, hold null
    or non-finite numbers, or have another length than most. Equal vectors
    are one node of the graph; rows that repeat a key and a vector count once.
    """
    usable = f"forall({vector}, x -> x IS NOT NULL AND abs(x) < CAST('infinity' AS DOUBLE)) AND exists({vector}, x -> x != 0)"
    rows = vectors.where(f"{key} IS NOT NULL AND {usable}").select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(queries).alias("asked")
    )
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (lengths.size if lengths else 0)).distinct()
    first_ids = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = rows.withColumn("place", first_ids).where(F.col("place") <= k + 1)
    points = stored(points.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")), "points")
    total = points.count()
    asked = stored(rows.where("asked").select("id", "vector").join(points, "vector").select(F.col("id").alias("query_id"), "node"), "queries")
    starts = asked.select("node").distinct()
    if not total:
        return asked.selectExpr("query_id", "1 AS rank", "node AS vec_id", "0D AS score")

    graph = neighbour_graph(points, total)
    reach = true_reach(points, starts, k)
    width = max(WIDTH, 2 * k)
    while True:
        near = search_in_blocks(graph, starts, width)
        own = points.select(F.col("node").alias("query"), F.col("vector").alias("own"))
        pairs = near.join(points, "node").join(own, "query").select("query", "node", "own", "vector")
        near = stored(pairs.mapInArrow(distances, "query long, node long, distance double"), "neighbours")
        measured = near.where(F.col("query").isin(list(reach)) & (F.col("query") != F.col("node"))).select("query", "distance")
        hits = sum(row.distance <= reach[row.query] * (1 + 1e-12) for row in measured.toLocalIterator())
        if width >= total or hits >= recall * sum(min(k, total - 1) for _ in reach):
            break
        width *= 2

    by_distance = ("score", "vec_id")
    named = near.join(points, "node").select("query", F.explode("ids").alias("vec_id"), F.col("distance").alias("score"))
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by_distance))).where(F.col("rank") <= k + 1)
    result = asked.join(named.drop("rank"), F.col("node") == F.col("query")).where("vec_id != query_id")
    result = result.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_distance))).where(F.col("rank") <= k)
    return result.select("query_id", "rank", "vec_id", "score")
