"""Finds word pairs, triples and quadruples that occur together far more often than apart.

Every word starts a suffix, of which four words count. Suffixes are routed by
their leading words: each task gets a range of them in sorted order, of equal
size however common a word or a pair is. There a three-way quicksort moves
pointers to the suffixes, one word deeper with each set of equal ones. The size
of such a set is how often the phrase occurs; sets that are too small are left
as they are. Only phrases at the ends of a range can go on in the next one, so
their parts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shards import stored
from storepulse.llm.textscan import byte_words, mix, text_slices, word_codes

MOST_WORDS = 4
#: Suffixes sorted by one task, about.
RANGE_SIZE = 1 << 20
MOST_RANGES = 10_000
#: Range ends are chosen among this many suffixes for each range.
SAMPLED = 16
#: Suffixes combined before they are sent to their ranges.
COMBINED = 1 << 20

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = word_codes(~(PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))))
UNKNOWN_LANGUAGE = "und"


@lru_cache(maxsize=4096)
def _language_code(language: str) -> int:
    return xxhash.xxh64_intdigest(language.encode())


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]]:
    """Slices of the texts (language, text), as their words' keys, four for each suffix, 0 beyond the end of its piece.

    A key stands for a word in a language. With them come each word's text
    number, the texts' languages, and the bytes of the slice with the words' spans.
    """
    for batch in batches:
        languages = batch.column(0).to_pylist()
        codes = np.array([_language_code(x) for x in languages], dtype=np.uint64)
        for row, end, data, offsets in text_slices(batch.column(1)):
            words = byte_words(data, offsets, WORD_BYTES)
            text = np.repeat(np.arange(row, end), words.counts)
            keys = mix(words.hashes ^ codes[text]) | np.uint64(1)
            piece = np.cumsum(PIECE_ENDS[data])[words.starts] if len(keys) else text
            table = np.zeros((MOST_WORDS, len(keys)), dtype=np.uint64)
            table[0] = keys
            for ahead in range(1, min(MOST_WORDS, len(keys))):
                same = (piece[ahead:] == piece[:-ahead]) & (text[ahead:] == text[:-ahead])
                table[ahead, :-ahead] = np.where(same, keys[ahead:], np.uint64(0))
            yield table, text, data, languages, words.starts, words.ends


def _lower(word: bytes) -> str:
    return word.lower().decode()  # bytes.lower changes A-Z only


def count_words(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    """Words with their counts in each slice, and one of ``every`` different suffixes to choose the ranges by."""
    for table, text, data, languages, starts, ends in suffixes(batches):
        keys, first, counts = np.unique(table[0], return_index=True, return_counts=True)
        words = [_lower(data[a:b].tobytes()) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        own = [languages[i] for i in text[first].tolist()]
        nothing = pa.nulls(len(keys), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(own, pa.string()), pa.array(words, pa.string()), pa.array(counts), nothing], names=WORD_COLUMNS)
        mark = mix(table[0] ^ mix(table[1] ^ mix(table[2] ^ mix(table[3]))))
        drawn = table[:, mark % np.uint64(every) == 0].T.view(np.int64).tolist()
        empty = [pa.nulls(len(drawn), kind) for kind in (pa.int64(), pa.string(), pa.string(), pa.int64())]
        yield pa.record_batch([*empty, pa.array(drawn, pa.list_(pa.int64()))], names=WORD_COLUMNS)


WORD_COLUMNS = ["key", "language", "word", "n", "suffix"]


def range_ends(counted: DataFrame, total: int, range_size: int) -> np.ndarray:
    """Suffixes (rows of four keys, sorted) that begin the second and later ranges. At most 160,000 reach the driver."""
    ranges = min(MOST_RANGES, -(-total // range_size))
    if ranges < 2:
        return np.zeros((0, MOST_WORDS), dtype=np.uint64)
    drawn = counted.where("suffix IS NOT NULL").select("suffix").distinct()
    every = max(1, total // range_size // MOST_RANGES)
    rows = drawn.where(F.pmod(F.xxhash64("suffix"), F.lit(every)) == 0).toArrow()["suffix"].combine_chunks()
    sample = np.array(rows.flatten(), dtype=np.int64).view(np.uint64).reshape(-1, MOST_WORDS)
    sample = sample[np.lexsort(sample.T[::-1])]
    return sample[np.unique(np.arange(1, ranges) * len(sample) // ranges)] if len(sample) else sample


def combine(tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes in sorted order and how often each occurs."""
    table = np.concatenate(tables, axis=1)
    table = table[:, np.lexsort(table[::-1])]
    first = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0))[: table.shape[1]])
    return table[:, first], np.diff(np.append(first, table.shape[1]))


def cut_at(table: np.ndarray, ends: np.ndarray) -> list[int]:
    """Where sorted suffixes are cut so that each part lies between two range ends."""
    cuts = [0]
    for end in ends:
        low, high = cuts[-1], table.shape[1]
        for depth, word in enumerate(end):
            part = table[depth, low:high]
            low, high = low + int(np.searchsorted(part, word)), low + int(np.searchsorted(part, word, side="right"))
        cuts.append(low)
    return [*cuts, table.shape[1]]


def frequent_phrases(table: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases of two words and more that occur at least ``least`` times: a suffix that starts with it, its length, its count.

    A set of suffixes that have ``depth`` words in common is parted by the next
    word into smaller, equal and greater ones.
    """
    todo = [(np.arange(table.shape[1]), 0)]
    while todo:
        pointers, depth = todo.pop()
        size = int(counts[pointers].sum())
        if size < least:
            continue
        words = table[depth, pointers]
        pivot = np.sort(words[:: max(1, len(words) // 9)])[min(9, len(words)) // 2]
        equal = words == pivot
        if not equal.all():
            less = words < pivot
            todo += [(pointers[less], depth), (pointers[~(less | equal)], depth)]
            pointers = pointers[equal]
            size = int(counts[pointers].sum())
        if pivot and size >= least:
            if depth:
                yield int(pointers[0]), depth + 1, size
            if depth + 1 < MOST_WORDS:
                todo.append((pointers, depth + 1))


def count_range(table: np.ndarray, counts: np.ndarray, edges: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Phrases of a range with their counts. Those that a range end starts with may go on elsewhere and come whatever their count."""
    open_phrases = {tuple(edge[:size].tolist()) for edge in edges for size in range(2, MOST_WORDS + 1) if edge[:size].all()}
    for phrase in open_phrases:
        inside = np.ones(table.shape[1], dtype=bool)
        for depth, word in enumerate(phrase):
            inside &= table[depth] == np.uint64(word)
        if size := int(counts[inside].sum()):
            yield list(phrase), size
    for pointer, length, size in frequent_phrases(table, counts, least):
        phrase = table[:length, pointer].tolist()
        if tuple(phrase) not in open_phrases:
            yield phrase, size


def phrase_counts(texts: DataFrame, ends: np.ndarray, least: int) -> DataFrame:
    """``words`` (keys) and count ``f`` of all phrases of two to four words that occur at least ``least`` times."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(tables: list[np.ndarray]) -> pa.RecordBatch:
            table, counts = combine(tables)
            cuts = cut_at(table, ends)
            used = [i for i in range(len(cuts) - 1) if cuts[i] < cuts[i + 1]]
            blocks = [[x[..., cuts[i] : cuts[i + 1]].tobytes() for i in used] for x in (table, counts)]
            return pa.record_batch([pa.array(used, pa.int32()), *(pa.array(x, pa.binary()) for x in blocks)], names=["part", "suffixes", "counts"])

        waiting: list[np.ndarray] = []
        for table, *_ in suffixes(batches):
            waiting.append(table)
            if sum(x.shape[1] for x in waiting) >= COMBINED:
                yield parts(waiting)
                waiting = []
        if waiting:
            yield parts(waiting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts, part = [], [], 0
        for batch in batches:
            for part, suffix, n in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                tables.append(np.frombuffer(suffix, np.uint64).reshape(MOST_WORDS, -1))
                counts.append(np.frombuffer(n, np.int64))
        if tables:
            found = list(count_range(np.concatenate(tables, axis=1), np.concatenate(counts), ends[max(0, part - 1) : part + 1], least))
            words = [np.array(phrase, np.uint64).view(np.int64) for phrase, _ in found]
            yield pa.record_batch([pa.array(words, pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())], names=["words", "f"])

    routed = texts.mapInArrow(route, "part int, suffixes binary, counts binary").repartitionById(len(ends) + 1, F.col("part"))
    return routed.mapInArrow(count, "words array<long>, f long").groupBy("words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def mine_collocations(
    documents: DataFrame,
    *,
    least: int = 30,
    covered: int = 80,
    top: int = 2000,
    text: str = "text",
    language: str = "lang",
    range_size: int = RANGE_SIZE,
) -> DataFrame:
    """Each language's ``top`` phrases of two to four words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs (``least`` times or more), ``l`` and
    ``r`` how often the two parts do that it falls into at its weakest cut, ``n``
    the language's number of words. The score is 2,000,000 a / (l + r), rounded
    down. A phrase that a longer one contains goes if the longer one has
    ``covered`` percent or more of its occurrences.

    A-Z count as a-z; phrases do not cross ``.,;:!?`` or line ends. Null texts
    have no words, a null language is ``und``. Repeated rows count each time.
    """
    texts = documents.select(F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("language"), F.col(text).alias("text"))
    every = max(1, range_size // SAMPLED)
    counted = texts.mapInArrow(lambda batches: count_words(batches, every), "key long, language string, word string, n long, suffix array<long>")
    counted = stored(counted.groupBy("key", "language", "word", "suffix").agg(F.sum("n").alias("n")), "words")
    words = counted.where("key IS NOT NULL").drop("suffix")
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = words.where(F.col("n") >= least)

    phrases = stored(phrase_counts(texts, range_ends(counted, total, range_size), least), "phrases")
    every = phrases.union(known.select(F.array("key"), "n"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> slice(words, i, s))))")
    inside = phrases.where("size(words) > 2").select(F.explode(inner).alias("words"), F.col("f").alias("longer"))
    longest = inside.groupBy("words").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longest, "words", "left").where(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {covered} * CAST(f AS DECIMAL(20, 0))")

    cuts = kept.select("words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.selectExpr("words", "a", "k", "slice(words, 1, k) AS first", "slice(words, k + 1, size(words)) AS rest")
    cuts = cuts.join(every.toDF("first", "l"), "first").join(every.toDF("rest", "r"), "rest")
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    weakest = cuts.select("words", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("words", "a").agg(F.min("cut").alias("cut"))

    scored = weakest.join(known.select(F.col("key").alias("head"), "language"), F.col("words")[0] == F.col("head"))
    scored = scored.select("language", "words", "a", "cut.l", "cut.r", "cut.score")
    best_first = [F.desc("score"), F.desc("a")]
    by_language = Window.partitionBy("language")
    best = scored.withColumn("place", F.rank().over(by_language.orderBy(*best_first))).where(F.col("place") <= top).drop("place")
    spelled = best.select("*", F.posexplode("words").alias("i", "key")).join(known.select("key", "word"), "key")
    spelled = spelled.groupBy("language", "words", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("spelled"))
    named = spelled.withColumn("phrase", F.array_join(F.col("spelled.word"), " "))
    ranked = named.withColumn("rank", F.row_number().over(by_language.orderBy(*best_first, "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "language").select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
