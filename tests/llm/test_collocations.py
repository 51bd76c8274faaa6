"""Phrases that belong together, against counts of every phrase. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from storepulse.llm.collocations import mine_collocations

SMALL_LETTERS = {code: code + 32 for code in range(65, 91)}


def phrases_by_counting(rows, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL_LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            for size in range(1, 5):
                counts[language].update(zip(*[words[i:] for i in range(size)], strict=False))
    result = []
    for language, known in counts.items():
        frequent = {phrase: n for phrase, n in known.items() if len(phrase) > 1 and n >= least}
        scored = []
        for phrase, n in frequent.items():
            longer = [m for other, m in frequent.items() if len(other) > len(phrase) and phrase in zip(*[other[i:] for i in range(len(phrase))], strict=False)]
            if not any(100 * m >= covered * n for m in longer):
                score, cut = min((2_000_000 * n // (known[phrase[:k]] + known[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -n, " ".join(phrase).encode(), known[phrase[:cut]], known[phrase[cut:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            result.append((language, rank, phrase.decode(), -n, left, right, totals[language], -score))
    return sorted(result)


@pytest.mark.parametrize(("range_size", "top"), [(1 << 20, 2000), (600, 7)])
def test_phrases_and_their_counts(spark, range_size, top):
    draw = random.Random(12)
    rows = [("en", None), (None, "Pur pur " * 40), ("und", "pur pur"), ("en", ""), ("de", "x" * 70_000), ("fr", "a b " * 9000)]
    for _ in range(700):
        words = draw.choices(["New", "york", "CITY", "hall", "é", "É", "the", "the", "the"], k=draw.randint(0, 25))
        rows.append((draw.choice(["en", "de"]), draw.choice([" ", "\t ", " "]).join(words) + draw.choice(["", ". new york", "\nnew", ",york city hall"])))
    rows += [rows[-1]] * 50
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    got = mine_collocations(table, least=10, top=top, range_size=range_size).collect()
    assert sorted(tuple(r) for r in got) == phrases_by_counting(rows, 10, 80, top)


def test_nothing_to_find(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_collocations(spark.createDataFrame([(None, None), ("en", "once only")], "lang string, text string")).count() == 0
