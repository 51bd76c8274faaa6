"""Exact, fast use of a byte-level BPE tokenizer: each distinct pre-token is encoded once.

A byte-level tokenizer first cuts a text into pre-tokens (a word with its
leading space, a number, punctuation, white space) and then encodes each by
itself. Texts repeat the same pre-tokens over and over, so this module finds
the cuts with array operations and asks the library only for pre-tokens it has
not seen. Tokenizers set up in another way are given whole texts.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from storepulse.llm.textscan import span_hashes, text_slices

OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
#: White space in the sense of Unicode, which the split pattern uses.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that the split pattern cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Places for encoded pre-tokens that a worker remembers, and ids it keeps for them before it starts afresh.
PLACES = 1 << 21
KEPT_IDS = 6_000_000


class Pretokens(NamedTuple):
    """Pre-tokens of some texts: hash, span in ``text``, and how many each text has."""

    text: str
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@cache
def character_classes() -> np.ndarray:
    """Class of every code point; unknown are those that Python's character tables don't assign."""
    kinds = {"L": LETTER, "N": NUMBER}
    names = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter((UNKNOWN if x == "Cn" else kinds.get(x[0], OTHER) for x in names), np.uint8)
    table[SPACES] = SPACE
    return table


def settle_unknown(codes: np.ndarray, splitter: PreTokenizer) -> None:
    """Class the unknown code points among ``codes`` as the library does, whose tables may be newer."""
    classes = character_classes()
    for code in np.unique(codes[classes[codes] == UNKNOWN]).tolist():
        spans = [span for _, span in splitter.pre_tokenize_str(f"a{chr(code)}1")]
        classes[code] = {2: LETTER, 1: NUMBER}[spans[0][1]] if len(spans) == 2 else OTHER


def pretoken_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mark where pre-tokens begin; ``first`` marks the first code of each text and has one entry more."""
    size = len(codes)
    kinds = np.full(size + 1, OTHER, dtype=np.uint8)
    kinds[:-1] = character_classes()[codes]
    space = kinds == SPACE
    begins = first.copy()
    same = kinds[1:] == kinds[:-1]
    after_space = space[:-1]
    # Another kind of character begins a pre-token, but one blank before it belongs to it.
    begins[1:] |= ~same & ~(after_space & (np.append(codes, 0)[:-1] == 32))
    # Of several white spaces, the last before a word stands apart from the others.
    last_of_run = space[1:-1] & after_space[:-1] & ~space[2:] & ~first[2:]
    begins[1:-1] |= last_of_run
    apostrophes = np.flatnonzero((codes == 39) & begins[:-1])
    for ending in ENDINGS:
        at = apostrophes[apostrophes + len(ending) < size]
        for step, letter in enumerate(ending, 1):
            at = at[(codes[at + step] == ord(letter)) & ~first[at + step]]
        begins[at + 1] = False
        begins[at + 1 + len(ending)] = True
    return begins


def _cut(data: np.ndarray, offsets: np.ndarray, specials: tuple[str, ...], splitter: PreTokenizer) -> Pretokens:
    text = data.tobytes().decode("utf-8", "replace")
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    settle_unknown(codes, splitter)
    # Row offsets in code points: bytes that continue a character don't count.
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    rows = leads[offsets]
    first = np.zeros(len(codes) + 1, dtype=bool)
    first[rows] = True
    first[-1] = True
    within = []
    for special in specials:
        at = text.find(special)
        while at >= 0:
            end = at + len(special)
            if not first[at + 1 : end].any():
                within.append((at, end))
                at = text.find(special, end)
            else:
                at = text.find(special, at + 1)
    for at, end in within:
        first[[at, end]] = True
    begins = pretoken_starts(codes, first)
    for at, end in within:
        begins[at + 1 : end] = False
    bounds = np.flatnonzero(begins)
    starts, ends = bounds[:-1], bounds[1:]
    hashes = span_hashes(codes + np.uint64(1), starts, ends)
    return Pretokens(text, hashes, starts, ends, np.diff(np.searchsorted(starts, rows)))


def tokenizer_settings(path: str) -> str:
    """Text of a tokenizer file, which tasks get from the driver instead of a path they may not have."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@cache
def encoder(settings: str) -> PretokenEncoder:
    """This worker's encoder for the tokenizer, for all of its tasks. What it remembers should go with the task."""
    return PretokenEncoder(settings)


class Remembered:
    """Ids of pre-tokens by hash, in flat arrays. A hash has one place, where a newer one replaces it."""

    def __init__(self) -> None:
        self.hashes = np.zeros(PLACES, dtype=np.uint64)
        self.starts = np.zeros(PLACES, dtype=np.int64)
        self.lengths = np.zeros(PLACES, dtype=np.int32)
        self.ids = np.zeros(KEPT_IDS, dtype=np.uint32)
        self.used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash is known, and where its ids begin and how many they are."""
        places = (hashes % np.uint64(PLACES)).astype(np.int64)
        return self.hashes[places] == hashes, self.starts[places], self.lengths[places].astype(np.int64)

    def add(self, hashes: np.ndarray, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of these new hashes begin and how many they are."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = self.used + np.cumsum(lengths) - lengths
        end = self.used + int(lengths.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(end - self.used, np.uint32)])
        self.ids[self.used : end] = np.fromiter((x for own in ids for x in own), np.uint32, end - self.used)
        self.used = end
        places = (hashes % np.uint64(PLACES)).astype(np.int64)
        self.hashes[places], self.starts[places], self.lengths[places] = hashes, starts, lengths
        return starts, lengths


class PretokenEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` of the library does.

    Null texts count as empty ones. Strings of added tokens inside a text are
    treated as the library does by default.
    """

    def __init__(self, settings: str) -> None:
        self.tokenizer = Tokenizer.from_str(settings)
        setup = json.loads(settings)
        before, added = setup.get("pre_tokenizer") or {}, setup.get("added_tokens") or []
        self.splits = (
            before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and not setup.get("normalizer")
            and len(added) <= 1
            and not any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added)
        )
        self.specials = tuple(x["content"] for x in added)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known: Remembered | None = None

    def pretokens(self, texts: pa.Array) -> Iterator[tuple[int, int, Pretokens]]:
        """Pre-tokens of slices of the column: first row, end row, what is in them."""
        for row, end, data, offsets in text_slices(texts):
            if self.splits:
                yield row, end, _cut(data, offsets, self.specials, self.tokenizer.pre_tokenizer)
            else:
                whole = [x or "" for x in texts.slice(row, end - row).to_pylist()]
                ends = np.cumsum([len(x) for x in whole])
                starts = np.concatenate([[0], ends[:-1]])
                codes = np.frombuffer("".join(whole).encode("utf-32-le"), dtype=np.uint32)
                hashes = span_hashes(codes + np.uint64(1), starts, ends)
                yield row, end, Pretokens("".join(whole), hashes, starts, ends, np.ones(len(whole), np.int64))

    def encode_strings(self, strings: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def forget(self) -> None:
        """Free what was remembered, so that the worker's memory serves other tasks."""
        self._known = None
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of slices of the column: all ids in order, and how many each text has."""
        for _, _, found in self.pretokens(texts):
            distinct, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            if self._known is None or self._known.used > KEPT_IDS * 9 // 10:
                self._known = Remembered()
            known, starts, lengths = self._known.find(distinct)
            new = np.flatnonzero(~known)
            if len(new):
                spans = zip(found.starts[at[new]].tolist(), found.ends[at[new]].tolist(), strict=True)
                encoded = self.encode_strings([found.text[a:b] for a, b in spans])
                starts[new], lengths[new] = self._known.add(distinct[new], encoded)
            sizes = lengths[which]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            first = starts[which] - (ends - sizes)
            ids = self._known.ids[np.repeat(first, sizes) + np.arange(total)]
            row_ends = np.concatenate([[0], ends])[np.cumsum(found.counts)]
            yield ids, np.diff(row_ends, prepend=0)
