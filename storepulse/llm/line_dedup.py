"""Removal of passages that repeat: windows of three consecutive pieces.

A piece is a line that isn't blank; a long line is cut at the ends of its
sentences, and a long sentence evenly, so that 50 words hold a window however few
lines they fill. Every three consecutive pieces form a window, and a text of
fewer pieces is one window. A window's first occurrence, by document id and
position, stays; pieces that a later occurrence covers go, with overlapping
occurrences merged. Each piece that goes still stands somewhere earlier.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.ngram_join import likely_in
from storepulse.llm.shards import stored

WINDOW = 3
#: Most words of a piece: 50 words hold three whole ones wherever they begin.
MOST_WORDS = 12
#: A sentence of fewer words, or what only looks like one, stays with the next.
FEWEST_WORDS = 8
SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]* +")
#: A word with the blanks after it, but for the last one.
WORD = re.compile(r"[^ ]+(?: +(?= ))?")


def line_pieces(line: str) -> list[str]:
    """The line's pieces, which a blank between each two joins to the line without blanks around it."""
    own = line.strip(" ")
    if own.count(" ") < MOST_WORDS:
        return [own] if own else []
    sentences, start = [], 0
    for end in [*(found.end() for found in SENTENCE_END.finditer(own)), len(own) + 1]:
        if own.count(" ", start, end - 1) + 1 >= FEWEST_WORDS:
            sentences.append(own[start : end - 1])
            start = end
    if start <= len(own):
        sentences[-1] += " " + own[start:]
    pieces = []
    for sentence in sentences:
        words = WORD.findall(sentence)
        n = -(-len(words) // MOST_WORDS)
        pieces += [" ".join(words[len(words) * i // n : len(words) * (i + 1) // n]) for i in range(n)]
    return pieces


def text_windows(text: str | None) -> Iterator[bytes]:
    """A 128-bit hash of each window, in the order of their first pieces; blanks around a piece don't matter."""
    pieces = [piece.strip(" ") for line in (text or "").split("\n") for piece in line_pieces(line)]
    for start in range(max(1, len(pieces) - WINDOW + 1) if pieces else 0):
        joined = "\n".join(pieces[start : start + WINDOW]).encode("utf-8", "replace")
        yield hashlib.blake2b(joined, digest_size=16).digest()


def without_windows(text: str, starts: list[int]) -> tuple[str, int]:
    """The text without the windows that begin at these pieces, and how many lines lost some or all of their words."""
    gone = {start + i for start in starts for i in range(WINDOW)}
    lines, number, changed = [], 0, 0
    for line in text.split("\n"):
        pieces = line_pieces(line)
        kept = [piece for i, piece in enumerate(pieces, number) if i not in gone]
        number += len(pieces)
        if len(kept) == len(pieces):
            lines.append(line)
            continue
        changed += 1
        if kept:
            lines.append(" ".join(kept))
    return "\n".join(lines), changed


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "version", "start", "hash"]
    for batch in batches:
        rows: list[int] = []
        starts: list[int] = []
        hashes: list[bytes] = []
        for row, text in enumerate(batch.column(2)):
            own = list(text_windows(text.as_py()))
            rows += [row] * len(own)
            starts += range(len(own))
            hashes += own
        found = batch.select(["doc", "version"]).take(pa.array(rows, pa.int64()))
        yield pa.record_batch([*found.columns, pa.array(starts, pa.int32()), pa.array(hashes, pa.binary())], names=names)


def remove_repeated_lines(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' own columns with repeated passages cut from ``text``, and ``removed_lines``.

    ``removed_lines`` counts the lines that lost some or all of their words. Null
    texts stay null; a short text that an earlier document also consists of
    becomes empty. Rows alike in key and text are one document and keep the same
    lines. A null key counts as the smallest. A column ``removed_lines`` of the
    input is replaced.
    """
    own = [c for c in documents.columns if c != "removed_lines"]
    whole = F.struct(*[F.col(f"`{c}`") for c in own])
    rows = documents.select(whole.alias("row"))
    body = F.col("row").getField(text)
    rows = rows.select("row", F.col("row").getField(key).alias("doc"), F.xxhash64(body).alias("version"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, version long, start int, hash binary"
    windows = stored(rows.select("doc", "version", body.alias("text")).mapInArrow(_all_windows, schema), "line-windows")
    # Most windows occur once: short marks tell which may repeat, and only those are compared in full.
    marked = windows.withColumn("mark", F.xxhash64("hash"))
    repeated = marked.groupBy("mark").count().where("count > 1").select(F.col("mark").alias("repeated"))
    windows = stored(likely_in(marked, "mark", repeated).drop("mark"), "repeated-windows")
    place = F.struct("doc", "version", "start")
    first = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = windows.join(first.where("first != last").drop("last"), "hash").where(place != F.col("first"))
    covered = later.groupBy("doc", "version").agg(F.collect_set("start").alias("covered"))
    covered = covered.withColumnsRenamed({"doc": "cut_doc", "version": "cut_version"})
    same = F.col("doc").eqNullSafe(F.col("cut_doc")) & (F.col("version") == F.col("cut_version"))
    marked = rows.join(covered, same, "left").select("row.*", F.col("covered").alias("removed_lines"))
    at = own.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = batch.column(at).to_pylist(), []
            for i, starts in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                size = 0
                if starts:
                    texts[i], size = without_windows(texts[i], starts)
                sizes.append(size)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 : -1], pa.array(sizes, pa.int32())]
            yield pa.record_batch(columns, names=[str(i) for i in range(len(columns))])

    schema = marked.withColumn("removed_lines", F.lit(0)).schema
    plain = marked.toDF(*[str(i) for i in range(len(marked.columns))])
    for i, field in enumerate(schema):
        field.name = str(i)
    schema.names = [str(i) for i in range(len(schema.fields))]
    return plain.mapInArrow(cut, schema).toDF(*own, "removed_lines")
