"""Token counts of whole texts without making their ids.

Each distinct pre-token of the corpus is encoded once. A document's count is
the sum of its pre-tokens' counts times how often it has them. Pre-tokens that
make up a fixed share of the corpus are few, so their counts go to every task;
the many rare ones are joined by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.pretokens import encoder
from storepulse.llm.shards import stored
from storepulse.llm.textscan import span_hashes

#: A pre-token is frequent if it is at least this part of all: so at most two million are.
FREQUENT_SHARE = 1 / 2_000_000
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 500_000


def distinct_pretokens(texts: DataFrame, settings: str) -> DataFrame:
    """Distinct pre-tokens of a ``text`` column: ``pretoken``, ``occurrences``, ``n_tokens``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        strings: dict[int, str] = {}

        def gathered() -> pa.RecordBatch:
            columns = [pa.array([strings[x] for x in counts], pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.record_batch(columns, names=["pretoken", "occurrences"])

        for batch in batches:
            for _, _, found in encoder(settings).pretokens(batch.column(0)):
                distinct, at, many = np.unique(found.hashes, return_index=True, return_counts=True)
                keys = distinct.tolist()
                for key, start, end in zip(keys, found.starts[at].tolist(), found.ends[at].tolist(), strict=True):
                    if key not in strings:
                        strings[key] = found.text[start:end]
                for key, n in zip(keys, many.tolist(), strict=True):
                    counts[key] += n
                if len(counts) > GATHERED:
                    yield gathered()
                    counts.clear()
                    strings.clear()
        yield gathered()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = list(map(len, encoder(settings).encode_strings(batch.column("pretoken").to_pylist())))
            yield pa.record_batch([*batch.columns, pa.array(sizes, pa.int64())], names=["pretoken", "occurrences", "n_tokens"])

    every = texts.mapInArrow(gather, "pretoken string, occurrences long")
    every = every.groupBy("pretoken").agg(F.sum("occurrences").alias("occurrences"))
    return every.mapInArrow(measure, "pretoken string, occurrences long, n_tokens long")


def count_tokens(documents: DataFrame, settings: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` as the tokenizer gives them for the whole text.

    ``settings`` is the content of a tokenizer file. A null text counts as an
    empty one: no bytes, no tokens. Every row gives one row, also where keys
    are null or repeat. Other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = stored(distinct_pretokens(documents.select(text), settings), "pretokens")
    total = pieces.agg(F.sum("occurrences")).first()[0] or 0
    frequent = F.col("occurrences") >= max(1, total * FREQUENT_SHARE)
    table = pieces.where(frequent).select("pretoken", "n_tokens").toArrow()
    strings = table["pretoken"].to_pylist()
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(x) for x in strings], dtype=np.int64)
    hashes = span_hashes(codes + np.uint64(1), np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)], ends)
    order = np.argsort(hashes)
    sizes = table["n_tokens"].to_numpy()[order]
    shared = spark.sparkContext.broadcast((np.append(hashes[order], np.uint64(2**64 - 1)), np.append(sizes, 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sizes = shared.value
        names = ["row", "doc_id", "n_bytes", "n_tokens", "pretoken"]
        for batch in batches:
            rows, keys, texts = batch.columns
            n_bytes = np.diff(np.append(0, np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy())))
            for first, end, found in encoder(settings).pretokens(texts):
                distinct, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                place = np.searchsorted(hashes[:-1], distinct)
                known = hashes[place] == distinct
                known &= place < len(hashes) - 1
                owner = np.repeat(np.arange(end - first), found.counts)
                sums = np.bincount(owner, np.where(known, sizes[place], 0)[which], minlength=end - first)
                empty = pa.nulls(end - first, pa.string())
                own = slice(first, end)
                columns = [rows[own], keys[own], pa.array(n_bytes[own], pa.int64()), pa.array(sums.astype(np.int64)), empty]
                yield pa.record_batch(columns, names=names)
                rare = ~known[which]
                pairs, many = np.unique(owner[rare] * len(distinct) + which[rare], return_counts=True)
                spelled = at[pairs % max(1, len(distinct))]
                spans = zip(found.starts[spelled].tolist(), found.ends[spelled].tolist(), strict=True)
                texts_of = pa.array([found.text[a:b] for a, b in spans], pa.string())
                owners = rows.take(pa.array(first + pairs // max(1, len(distinct))))
                none = pa.nulls(len(pairs), pa.int64())
                yield pa.record_batch([owners, none, none, pa.array(many, pa.int64()), texts_of], names=names)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc_id"), text)
    schema = "row long, doc_id long, n_bytes long, n_tokens long, pretoken string"
    found = stored(numbered.mapInArrow(look_up, schema), "pretoken-counts")
    rare = found.where(F.col("pretoken").isNotNull()).select("row", "pretoken", F.col("n_tokens").alias("times"))
    rare = rare.join(pieces.where(~frequent).select("pretoken", "n_tokens"), "pretoken")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("n_tokens")).alias("rare"))
    base = found.where(F.col("pretoken").isNull())
    counted = base.join(rare, "row", "left").withColumn("n_tokens", F.col("n_tokens") + F.coalesce("rare", F.lit(0)))
    return counted.select("doc_id", "n_bytes", "n_tokens")
