"""Nearest vectors against comparing all of them. The vectors are made up."""

import numpy as np
import pytest

from storepulse.llm.neighbours import LINKS, fit_trees, nearest_links, nearest_neighbours

ROW = "vec_id long, embedding array<double>, rank string, node long"


def by_comparing(rows, asked, k):
    usable = [(key, np.array(v, float)) for key, v in rows if key is not None and v and None not in v and len(v) == 12]
    usable = [(key, v) for key, v in usable if np.isfinite(v).all() and v.any()]
    result = {}
    for key, vector in usable:
        if asked(key):
            others = sorted((float(np.sqrt(((vector - v) ** 2).sum())), other) for other, v in usable if other != key)
            result[key] = [(other, pytest.approx(distance, abs=1e-12)) for distance, other in others[:k]]
    return result


def found_by(table, **settings):
    got = {}
    for row in sorted(nearest_neighbours(table, "vec_id % 10 = 0", **settings).collect()):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(got[row.query_id])
    return got


def test_nearest_of_all_rows(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(30, 12)).repeat(10, axis=0) + draw.normal(scale=0.2, size=(300, 12)), 3)
    vectors[40:75] = vectors[40]  # more copies than neighbours asked for
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors, start=-50)]
    none = float("nan")
    odd = [None, [], [0.0] * 12, [None] * 12, [1.0] * 5, [none] * 12, [float("inf")] * 12, [1e100] * 12]
    rows += [(1000 + 10 * i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    table = spark.createDataFrame([(*row, "x", 7) for row in [*rows, rows[5]]], ROW)
    assert found_by(table) == by_comparing(rows, lambda key: key % 10 == 0, 10)


def test_few_or_no_candidates(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], "", 1)], ROW)
    assert found_by(one) == {} and found_by(one.limit(0)) == {}
    two = one.union(spark.createDataFrame([(3, [1.0, 5.0], "", 1)], ROW))
    assert found_by(two) == {0: [(3, 3.0)]}


def test_trees_halve_the_sample():
    sample = np.random.default_rng(1).normal(size=(4096, 8))
    counts = [np.bincount(column) for column in fit_trees(sample, 1 << 20).leaves(sample).T]
    assert all(len(x) == 512 and x.min() >= 4 and x.max() <= 16 for x in counts)


def test_the_nearest_different_links_stay():
    row = np.array([2, 2, 2, 0] + [1] * 50)
    distance = np.array([3.0, 1.0, 3.0, 5.0, *range(50)], np.float32)
    node = np.array([8, 9, 8, 7, *range(50)])
    links = nearest_links(row, distance, node, np.arange(54, dtype=np.int32), 4).to_pylist()
    assert [[x["node"] for x in own] for own in links] == [[7], list(range(LINKS)), [9, 8], []]
    assert links[2][1]["since"] == 0
