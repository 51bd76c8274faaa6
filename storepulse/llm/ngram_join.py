"""Joins documents whose sets of word n-grams are nearly equal, and finds their groups.

1. Each text gives its set of distinct n-grams as ordered hashes, and
   signatures. Those of a small set are the pairs among its first n-grams: two
   sets that link have so many in common that they always share such a pair.
   Those of a large set are hashes of the parts that fixed ranges of the hash
   order cut from it. Two sets that link differ in a bounded number of n-grams,
   so some part is the same in both; the chance that a pair at the very limit has
   no common part is a few in a million at most.
2. Sets that share a signature are candidates; their connected groups are small.
3. Within each group a prefix tree (see ``prefix_tree``) finds the real links.

Equal sets are one set from the start, and a group too large for one task is
split into blocks that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import components
from storepulse.llm.prefix_tree import spanning_links
from storepulse.llm.shards import stored
from storepulse.llm.textscan import byte_words, mix, text_slices, word_codes

#: Words are set apart by blanks and the control characters from tab to carriage return.
_BYTES = np.arange(256)
WORD_CODES = word_codes((_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13)))
#: Sets of up to so many n-grams never miss a partner.
SMALL_SET = 40
#: Parts beyond the number of n-grams that may differ, since a part can be empty.
SPARE_PARTS = 3
#: Parts without a difference that a pair at the limit has on average, if it has many parts.
COMMON_PARTS = 14
#: Of many parts, those with fewer n-grams than this give no signature: unrelated texts share them.
FEWEST_NGRAMS = 3
#: N-grams that one task compares at once.
BLOCK_NGRAMS = 4_000_000
#: Bits of the filter by which texts without a candidate partner stay where they are: 4 MB for any input.
FILTER_BITS = 1 << 25
SIGNATURE, LINK = range(2)


class Similarity(NamedTuple):
    """Two sets link if their intersection is at least ``part``/``whole`` of their union."""

    words: int
    part: int
    whole: int

    def differing(self, size: np.ndarray) -> np.ndarray:
        """Most n-grams in only one of two linked sets, the larger of which has this size."""
        return 2 * size * (self.whole - self.part) // (self.whole + self.part)


def parts_for(differing: int) -> int:
    """Into how many parts to cut sets of which linked ones differ in so many n-grams."""
    most = differing + SPARE_PARTS
    return next((m for m in range(1, most) if m * np.exp(-differing / m) >= COMMON_PARTS), most)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ordered distinct n-gram hashes of each text, one after another, and how many each has.

    A text of fewer words has one n-gram of all of them; one without words has none.
    """
    found = byte_words(data, offsets, WORD_CODES)
    words, counts = found.hashes, found.counts
    if not len(words):
        return words, np.zeros_like(counts)
    hashes = words.copy()
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    room = np.repeat(counts, counts) - place
    for step in range(1, n):
        more = np.flatnonzero(room > step)
        hashes[more] = mix(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + words[more + step])
    kept = (room >= n) | (place == 0)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[kept]
    hashes = hashes[kept]
    order = np.lexsort((hashes, owner)) if len(counts) > 1 else np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh].astype(np.int64), minlength=len(counts))


def set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets; 0 for empty ones."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), dtype=np.uint64, out=total[1:])
    ends = np.cumsum(sizes)
    ids = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)) >> np.uint64(1)
    return np.where(sizes > 0, ids.astype(np.int64), 0)


def small_set_signatures(hashes: np.ndarray, sizes: np.ndarray, similarity: Similarity) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Signatures, and the places of their sets, that a small set shares with every set it links with.

    Linked sets have at least ``least`` n-grams in common. The second of these in
    hash order has ``least - 2`` more after it, so it is among the first
    ``size - least + 2`` of either set. Where one common n-gram is enough for a
    link, single n-grams are signatures too.
    """
    starts = np.cumsum(sizes) - sizes
    out, owners = [], []
    for size in np.unique(sizes[(sizes > 0) & (sizes * similarity.part <= SMALL_SET * similarity.whole)]).tolist():
        if not similarity.differing(size * similarity.whole // similarity.part):
            continue  # only equal sets link
        least = -(-size * similarity.part // similarity.whole)
        own = np.flatnonzero(sizes == size)
        first = hashes[starts[own][:, None] + np.arange(min(size, size - least + 2))]
        a, b = np.triu_indices(first.shape[1], int(least > 1))
        out.append(mix(first[:, a] ^ mix(first[:, b] + np.uint64(1))).ravel().view(np.int64))
        owners.append(np.repeat(own, len(a)))
    return out, owners


def signatures(hashes: np.ndarray, sizes: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets and the place of the set that each belongs to."""
    # Sizes fall into classes, each with its number of parts; a set also joins the next class if a partner may be there.
    largest = int(sizes.max(initial=1))
    limits = [1]
    while limits[-1] <= largest * similarity.whole // similarity.part + 1:
        limits.append(max(limits[-1] + 1, limits[-1] * 3 // 2))
    limits = np.array(limits)
    first = np.searchsorted(limits, sizes, side="right")
    reach = np.searchsorted(limits, sizes * similarity.whole // similarity.part, side="right")
    ends = np.cumsum(sizes)
    out, owners = small_set_signatures(hashes, sizes, similarity)
    for step in range(int((reach - first).max(initial=0)) + 1):
        own = np.flatnonzero((first + step <= reach) & (sizes > SMALL_SET))
        top = limits[np.minimum(first[own] + step, len(limits) - 1)] - 1
        differing = similarity.differing(top)
        own, differing = own[differing > 0], differing[differing > 0]
        if not len(own):
            continue
        many = sizes[own]
        at = np.repeat(ends[own] - np.cumsum(many), many) + np.arange(many.sum())
        classes, which = np.unique(differing, return_inverse=True)
        parts = np.repeat(np.array([parts_for(int(x)) for x in classes], np.uint64)[which], many)
        part = ((hashes[at] >> np.uint64(32)) * parts) >> np.uint64(32)
        owner = np.repeat(own, many)
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        sums = np.add.reduceat(mix(hashes[at]), starts)
        telling = (np.diff(np.append(starts, len(at))) >= FEWEST_NGRAMS) | (parts[starts] <= 2 * COMMON_PARTS)
        starts, sums = starts[telling], sums[telling]
        label = part[starts] + (parts[starts] << np.uint64(32))
        out.append(mix(sums ^ mix(label)).view(np.int64))
        owners.append(owner[starts])
    empty = np.zeros(0, np.int64)
    return np.concatenate([*out, empty]), np.concatenate([*owners, empty])


def _pairs(kind: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(len(a), kind, np.int32)), pa.array(a), pa.array(b)], names=["kind", "a", "b"])


def describe_sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row of (key, text): ``doc_id``, ``set`` (a number for its n-gram set, 0 if empty) and ``size``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                hashes, sizes = ngram_sets(data, offsets, similarity.words)
                columns = [batch.column(0)[first:end], pa.array(set_ids(hashes, sizes)), pa.array(sizes, pa.int64())]
                yield pa.record_batch(columns, names=["doc_id", "set", "size"])

    return documents.mapInArrow(describe, "doc_id long, set long, size long")


def candidate_links(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (``a``, ``b``) between each set and the first one with the same signature.

    Sets that meet within a batch are linked there and send the signature on
    only once, so a signature that very many sets share stays small.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)
            marks, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, offsets in text_slices(batch.column(1)):
                hashes, sizes = ngram_sets(data, offsets, similarity.words)
                ids = set_ids(hashes, sizes)
                fresh = np.zeros(len(ids), dtype=bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, seen)
                seen = np.append(seen, ids[fresh])
                found, owner = signatures(hashes, sizes, similarity)
                marks.append(found[fresh[owner]])
                owners.append(ids[owner[fresh[owner]]])
            signature, owner = np.concatenate(marks), np.concatenate(owners)
            _, at, which = np.unique(signature, return_index=True, return_inverse=True)
            yield _pairs(SIGNATURE, signature[at], owner[at])
            known = owner[at][which]
            met = np.unique(np.stack([owner, known], axis=1)[owner != known], axis=0)
            yield _pairs(LINK, met[:, 0], met[:, 1])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, 0
        for batch in batches:
            kinds, marks, owners = (x.to_numpy() for x in batch.columns)
            if not len(marks):
                continue
            starts = np.concatenate([[True], marks[1:] != marks[:-1]])
            first = owners[np.maximum.accumulate(np.where(starts, np.arange(len(marks)), 0))]
            if marks[0] == last:
                first[: starts[1:].argmax() + 1 if starts[1:].any() else len(first)] = leader
            last, leader = marks[-1], first[-1]
            signed = kinds == SIGNATURE
            a, b = np.where(signed, owners, marks), np.where(signed, first, owners)
            pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    signed = documents.mapInArrow(sign, "kind int, a long, b long")
    return signed.repartition("a").sortWithinPartitions("kind", "a", "b").mapInArrow(link, "a long, b long")


def likely_in(rows: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """Rows whose key is in the one column of ``chosen``, and some others; the rows are not shuffled."""

    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))

    chosen_slot, place = slot(chosen.columns[0]), F.bitmap_bit_position(slot(key))
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(chosen_slot)).alias("bits")
    filters = chosen.groupBy(F.bitmap_bucket_number(chosen_slot).alias("bucket")).agg(bits)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    near = rows.join(F.broadcast(filters), (F.bitmap_bucket_number(slot(key)) == F.col("bucket")) & marked)
    return near.select(*[rows[c] for c in rows.columns])


def similar_groups(documents: DataFrame, similarity: Similarity, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    The component is the smallest key that chains of links reach. Texts that
    are null or have no word have an empty set and link with nothing, nor do
    rows without a key, whose component is null. Rows alike in key and text are
    one document. Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    own = stored(describe_sets(rows, similarity), "ngram-sets")
    groups = components(candidate_links(rows, similarity))

    # One document stands for each candidate set; its text goes to the group's task.
    present = own.where("doc_id IS NOT NULL AND set != 0").groupBy("set").agg(F.min("doc_id").alias("doc"), F.max("size").alias("size"))
    members = stored(groups.join(present, F.col("node") == F.col("set")).select("doc", "component", "set", "size"), "candidates")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod("set", "blocks").cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("i"), F.greatest(x, "block").alias("j")))
    placed = placed.select("doc", "component", others.alias("pairs"))
    near = likely_in(rows, "doc_id", members.select("doc"))
    texts = near.join(placed, F.col("doc_id") == F.col("doc")).select("component", F.explode("pairs").alias("pair"), "text")

    def compare(table: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for _, _, data, offsets in text_slices(table["text"].combine_chunks()):
            hashes, sizes = ngram_sets(data, offsets, similarity.words)
            parts = np.split(hashes, np.cumsum(sizes)[:-1])
            sets.update(zip(set_ids(hashes, sizes).tolist(), parts, strict=True))
        sets.pop(0, None)
        names = list(sets)
        links = spanning_links(list(sets.values()), similarity.part, similarity.whole) if len(sets) > 1 else []
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.int64()), "b": pa.array([names[j] for _, j in links], pa.int64())})

    links = texts.groupBy("component", "pair").applyInArrow(compare, "a long, b long")
    joined = components(links).select(F.col("node").alias("set"), F.col("component").alias("joined"))
    classes = present.join(joined, "set", "left").select("set", "doc", F.coalesce("joined", "set").alias("joined"))
    least = classes.groupBy("joined").agg(F.min("doc").alias("component_id"))
    named = classes.join(least, "joined").select("set", "component_id")
    result = own.join(named, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
