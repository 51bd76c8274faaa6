"""Repeating passages against a search that tries every period. All texts are made up."""

import random

import pyarrow as pa
import pytest

from storepulse.llm import queries
from storepulse.llm.word_runs import collapse_runs, find_runs, runs_of_texts


def runs_by_trial(words, shortest):
    found = []
    for period in range(1, len(words) // 2 + 1):
        first = 0
        for end in range(period, len(words) + 1):
            if end < len(words) and words[end] == words[end - period]:
                continue
            run = words[first:end]
            smaller = any(run[:-p] == run[p:] for p in range(1, period))
            if len(run) >= max(shortest, 2 * period) and not smaller:
                found.append((first, len(run), period))
            first = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", ["ab", "abcd"])
def test_every_run_is_found_once(letters):
    draw = random.Random(3)
    for _ in range(600):
        words = draw.choices(letters, k=draw.randint(0, 40))
        words += draw.choices(letters, k=draw.randint(1, 12)) * draw.randint(1, 4) + draw.choices(letters, k=3)
        shortest = draw.choice([2, 7, 12])
        expected = runs_by_trial(words, shortest)
        assert [tuple(run) for run in find_runs(words, shortest)] == expected
        found, _ = runs_of_texts(pa.array([" ".join(words), None, " ".join(words[1:])]), shortest)
        assert [[tuple(run) for run in own] for own in found] == [expected, [], runs_by_trial(words[1:], shortest)]


def test_first_periods_stay(spark):
    loop = "so it goes on\tand"
    texts = {1: f"It began, {loop} {loop}\n{loop} so ended", 2: None, 3: "", 4: " \x0b ", 5: "one\xa0word", 6: "w " * 30_000, 7: "W w " * 5}
    rows = spark.createDataFrame([(k, t, "mine") for k, t in texts.items()] + [(1, texts[1], None)], "doc_id long, text string, runs string")
    got = sorted(collapse_runs(rows).collect(), key=lambda r: (r.row.doc_id, r.row.runs or ""))
    assert [r.row.runs for r in got[:3]] == [None, "mine", "mine"]
    assert [(r.collapsed, [tuple(x) for x in r.runs]) for r in got] == [
        ("It began, so it goes on and ended", [(2, 16, 5)]),
        ("It began, so it goes on and ended", [(2, 16, 5)]),
        ("", []),
        ("", []),
        ("", []),
        ("one\xa0word", []),
        ("w", [(0, 30_000, 1)]),
        ("W w W w W w W w W w", []),
    ]
    assert collapse_runs(rows.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    texts = ["a b c " * 5 + "x " + "d e " * 9, "a b " * 6 + "x " + "c d e " * 4, "none here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in queries.run_report(rows).collect()}
    assert got == {0: (2, 16, 18, 2, 9000), 1: (2, 0, 12, 2, 6000), 2: (0, None, None, None, None)}
