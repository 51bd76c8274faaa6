"""Word and token boundaries found with whole-array operations.

A column of texts is read as one long array of codes (UTF-8 bytes or code
points). Boundaries and word hashes then come from a few array passes, however
many words there are, and no string object is made for a word unless a caller
asks for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Codes handled at once; keeps working arrays small. A longer text is a slice of its own.
SLICE_CODES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: A prime of 31 bits. Sums modulo a power of two alone are the same for some patterned texts, such as Thue-Morse words.
_PRIME = (1 << 31) - 1
_PRIME_FACTOR = 1_220_703_125


class Words(NamedTuple):
    """Words of a slice of texts: hash, span in the slice's codes, and how many each text has."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that sums and sort order behave like random draws."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@cache
def _prime_powers(size: int) -> np.ndarray:
    powers = np.ones(size, dtype=np.uint32)
    done = 1
    while done < size:
        step = np.uint64(pow(_PRIME_FACTOR, done, _PRIME))
        powers[done : 2 * done] = powers[: min(done, size - done)] * step % np.uint64(_PRIME)
        done *= 2
    return powers


def _prime_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, room: int) -> np.ndarray:
    """Sum of every span's values, weighted by powers modulo the prime that count from the span's start."""
    prime, powers = np.uint64(_PRIME), _prime_powers(room)
    weighted = (values & prime) * powers[: len(values)]
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((weighted & prime) + (weighted >> np.uint64(31)), dtype=np.uint64, out=total[1:])
    # Powers from the far end bring all spans to one place, and a constant brings that to the start.
    level = (total[ends] - total[starts]) % prime * powers[room - 1 - starts] % prime
    return level * np.uint64(pow(_PRIME_FACTOR, 1 - room, _PRIME)) % prime


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span of ``values`` (uint64); equal spans hash alike wherever they lie."""
    room = max(SLICE_CODES, 1 << int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, room)[: len(values)], dtype=np.uint64, out=total[1:])
    sums = (total[ends] - total[starts]) * _powers(_INVERSE, room)[starts]
    lengths = (ends - starts).astype(np.uint64)
    return mix(sums + mix(_prime_sums(values, starts, ends, room) + (lengths << np.uint64(31))))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, end row, UTF-8 bytes, row offsets in them.

    A null text is an empty one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_CODES, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of texts given as bytes; ``codes`` has a nonzero uint64 for each byte value of a word, else 0.

    With ``kinds``, a number for each byte value, a word also ends where the kind changes.
    """
    values = codes[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = values != 0
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1] | (False if kinds is None else np.append(np.diff(kinds[data]) != 0, False))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[edges] = inside[edges]
    starts = np.flatnonzero(starts_here)
    gap_or_start = ~inside | starts_here
    stops = np.flatnonzero(gap_or_start)
    ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(span_hashes(values, starts, ends), starts, ends, counts)


def word_codes(is_word: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Table for ``byte_words``: a random-looking value per word byte, A-Z the same as a-z if case is folded."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32 * fold_case)
    return np.where(is_word, mix((folded + np.uint64(1)) * np.uint64(_MULTIPLIER)) | np.uint64(1), np.uint64(0))
