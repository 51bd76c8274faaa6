"""Finds passages that repeat themselves over and over, as looping text generators write.

A run is a stretch of words with a smallest period, at least twice as long as
it: words that far apart are equal, and no neighbouring word extends it.

The words are appended to a suffix automaton one at a time. Its suffix links
form a tree, in which the path from a word's state to the root holds all
suffixes that end there. A link-cut tree keeps for the parts of such paths
where they occurred last. If a suffix occurred last as far back as it is long,
two equal blocks lie side by side, and the run they belong to is known.

Only stretches that can hold a run go through the automaton. Words of a run
start equal n-grams close to each other, which array operations find.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.textscan import Words, byte_words, span_hashes, text_slices, word_codes

#: Words are parted by ASCII white space.
WORD_BYTES = word_codes(~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]), fold_case=False)
RUN_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


class Run(NamedTuple):
    """A run's first word, number of words and smallest period."""

    start: int
    length: int
    period: int


class SuffixTree(NamedTuple):
    """Suffix links and greatest lengths of the automaton's states, and the state of each prefix. State 1 is the root."""

    links: list[int]
    lengths: list[int]
    prefixes: list[int]


def suffix_automaton(words: Sequence) -> SuffixTree:
    """Build the automaton by appending one word after the other."""
    moves: list[dict] = [{}, {}]
    links, lengths, prefixes = [0, 0], [0, 0], []
    last = 1
    for word in words:
        state = len(links)
        moves.append({})
        links.append(1)
        lengths.append(lengths[last] + 1)
        at, last = last, state
        while at and word not in moves[at]:
            moves[at][word] = state
            at = links[at]
        if at:
            target = moves[at][word]
            if lengths[target] > lengths[at] + 1:  # only the shorter suffixes of the target occur here too
                part = len(links)
                moves.append(moves[target].copy())
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                links[target] = part
                while at and moves[at].get(word) == target:
                    moves[at][word] = part
                    at = links[at]
                target = part
            links[state] = target
        prefixes.append(state)
    return SuffixTree(links, lengths, prefixes)


class LastOccurrences:
    """Link-cut tree over the suffix links: each path part knows where its suffixes occurred last.

    A part is a splay tree ordered by length; ``up`` leads from its top to the
    state above the part.
    """

    def __init__(self, links: list[int]) -> None:
        self.up = list(links)
        self.left, self.right, self.seen = ([0] * len(links) for _ in range(3))

    def _raise_once(self, state: int, above: int) -> None:
        up, left, right = self.up, self.left, self.right
        top = up[above]
        if left[above] == state:
            inner = left[above] = right[state]
            right[state] = above
        else:
            inner = right[above] = left[state]
            left[state] = above
        if inner:
            up[inner] = above
        if left[top] == above:
            left[top] = state
        elif right[top] == above:
            right[top] = state
        up[state], up[above] = top, state
        self.seen[state] = self.seen[above]

    def to_top(self, state: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            above = up[state]
            if not above or (left[above] != state and right[above] != state):
                return
            top = up[above]
            if top and (left[top] == above or right[top] == above):
                same_side = (left[top] == above) == (left[above] == state)
                self._raise_once(*((above, top) if same_side else (state, above)))
            self._raise_once(state, up[state])

    def occur(self, state: int, end: int) -> list[tuple[int, int]]:
        """Mark all suffixes up to the root as occurring at ``end`` (from 1).

        Gives the path's former parts from the longest suffix down: the
        deepest state of each that lies on the path, and where it occurred
        last (0: never).
        """
        parts = []
        below = 0
        while state:
            self.to_top(state)
            seen, cut = self.seen[state], self.right[state]
            if cut:
                self.seen[cut] = seen
            self.right[state] = below
            parts.append((state, seen))
            below, state = state, self.up[state]
        self.seen[below] = end
        return parts


def find_runs(words: Sequence, shortest: int) -> list[Run]:
    """All runs of at least ``shortest`` words and two periods, by start, then period."""
    links, lengths, prefixes = suffix_automaton(words)
    tree = LastOccurrences(links)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes, start=1):
        period = common = 0
        for part, seen in [*tree.occur(state, end), (0, 0)]:
            if lengths[part] < period <= common:
                ends[end - period - common, period] = end
            period, common = (end - seen, lengths[part]) if seen else (0, 0)
    runs = (Run(start, end - start, period) for (start, period), end in ends.items())
    return sorted((run for run in runs if run.length >= shortest), key=lambda run: (run.start, run.period))


def repetitive_stretches(words: Words, shortest: int) -> list[tuple[int, int, int]]:
    """Text, first and end word of the stretches outside of which no run lies.

    In a run of period p, an n-gram of at most p words comes again p words
    later, or earlier. So n-grams of doubling lengths n are looked up, and those
    that come again within 2n words span the stretches.
    """
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    text_end = np.cumsum(words.counts)[text]
    change = np.zeros(len(text) + 1, np.int64)
    at, size = np.arange(len(text)), max(1, shortest // 2)
    while len(at := at[at + size <= text_end[at]]):
        grams = span_hashes(words.hashes, at, at + size)
        order = np.argsort(grams, kind="stable")
        grams, at = grams[order], at[order]
        again = (grams[1:] == grams[:-1]) & (text[at[1:]] == text[at[:-1]])
        first, second = at[:-1][again], at[1:][again]
        near = second - first < 2 * size
        np.add.at(change, first[near], 1)
        np.add.at(change, second[near] + size, -1)
        at, size = np.union1d(first, second), 2 * size
    inside = np.cumsum(change[:-1]) > 0
    edge = np.diff(text, prepend=-1) != 0
    starts = np.flatnonzero(inside & (edge | ~np.roll(inside, 1)))
    stops = np.flatnonzero(np.append(~inside | edge, True))
    ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    return list(zip(text[starts].tolist(), starts.tolist(), ends.tolist(), strict=True))


def runs_of_texts(texts: pa.Array, shortest: int) -> tuple[list[list[Run]], list[bytes]]:
    """The runs of each text, and the text with only the first period of each run, words joined by one space."""
    runs: list[list[Run]] = [[] for _ in range(len(texts))]
    collapsed: list[bytes] = []
    for row, end, data, offsets in text_slices(texts):
        found = byte_words(data, offsets, WORD_BYTES)
        first = np.cumsum(found.counts) - found.counts
        for text, start, stop in repetitive_stretches(found, shortest):
            spans = zip(found.starts[start:stop].tolist(), found.ends[start:stop].tolist(), strict=True)
            words = [data[a:b].tobytes() for a, b in spans]
            before = start - int(first[text])
            runs[row + text] += [run._replace(start=run.start + before) for run in find_runs(words, shortest)]
        raw, bounds = data.tobytes(), offsets.tolist()
        for text in range(end - row):
            words = raw[bounds[text] : bounds[text + 1]].split()
            if own := runs[row + text]:
                keep = np.ones(len(words), dtype=bool)
                for run in own:
                    keep[run.start + run.period : run.start + run.length] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            collapsed.append(b" ".join(words))
    return runs, collapsed


def collapse_runs(documents: DataFrame, *, text: str = "text", shortest: int = 12) -> DataFrame:
    """The documents' own columns in ``row``, their ``runs`` and their ``collapsed`` text.

    ``runs`` (start, length, period, in words from 0) are all runs of at least
    ``shortest`` words, by start, then period. The collapsed text keeps of each
    run its first period only. A null text has no words, no runs and an empty
    collapsed text. Every row is handled on its own, so repeated rows stay. A
    text is held by one task, with about a kilobyte for each word that may
    belong to a run.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    rows = documents.select(own, F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = runs_of_texts(batch.column(1), shortest)
            spans = pa.array([[run._asdict() for run in own] for own in runs], RUN_TYPE)
            kept = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.record_batch([batch.column(0), spans, kept], names=["row", "runs", "collapsed"])

    added = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(search, f"row {rows.schema['row'].dataType.simpleString()}, {added}")
