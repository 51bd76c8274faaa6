"""Web pages to WARC archives and back.

Records lie in key order. A page whose payload another page also has is a
revisit record that points to the page with the smallest key. Files are rolled
by compressed size, one gzip member for each record, and equal tables give the
same bytes in the same files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.shards import (
    SHARD,
    ShardFiles,
    commit_files,
    deal_out,
    manifest_batch,
    open_file,
    read_manifest,
    shard_bounds,
)

SUFFIX = ".warc.gz"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
)
READ_BYTES = 1 << 20


class Page(NamedTuple):
    key: int | None
    url: str | None
    payload: bytes
    digest: str
    refers_to: int | None


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(key: int | None, copy: int) -> str:
    """Stable id of the record of the ``copy``-th row with this key."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{copy}')}>"


def _member(fields: dict[str, object], block: bytes) -> bytes:
    """A whole record as a gzip member. Fields without a value are left out."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_member(page: Page, copy: int, date: str) -> bytes:
    """The page as a response or, if it refers to another, as a revisit without its payload."""
    revisit = page.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n"
    url = page.url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page.url)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page.key, copy),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": record_id(page.refers_to, 0) if revisit else None,
        "X-Page-Key": page.key,
        "X-Refers-To-Page-Key": page.refers_to,
    }
    return _member(fields, http.encode() + (b"" if revisit else page.payload))


def info_member(name: str, date: str) -> bytes:
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(None, zlib.crc32(name.encode())), "WARC-Date": date}
    fields |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    return _member(fields, b"format: WARC File Format 1.1\r\n")


def repeated_payloads(pages: DataFrame, smallest: int) -> DataFrame:
    """Pages that repeat an earlier payload of at least ``smallest`` bytes: ``key``, ``sha1``, ``refers_to``."""
    known = pages.where(F.octet_length("payload") >= smallest).select("key", F.sha1("payload").alias("sha1"))
    first = known.groupBy("sha1").agg(F.min("key").alias("refers_to"), F.max("key").alias("last"))
    return known.join(first.where("last > refers_to").drop("last"), "sha1").where("key > refers_to")


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    smallest_revisit: int = 0,
    bytes_per_file: int = 1 << 28,
    rows_per_shard: int = 4000,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every row, in key order, and return the manifest (``entries``: records, ``amount``: bytes).

    A null html is an empty payload, a null url gives no target address. Rows
    without a key come first and are always responses, as are all rows that
    share the smallest key of a payload. An empty table gives no file. ``date``
    is the capture time to state, which pages don't carry.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    own = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    nothing = F.lit(None)
    links = repeated_payloads(own, smallest_revisit).distinct()
    links = links.select("key", nothing.cast("string").alias("url"), nothing.cast("binary").alias("payload"), "sha1", "refers_to")
    both = own.withColumns({"sha1": nothing.cast("string"), "refers_to": nothing.cast("long")}).unionByName(links)
    shards = deal_out(both, "key", shard_bounds(own, "key", rows_per_shard))
    shards = shards.sortWithinPartitions("key", F.col("refers_to").isNull(), "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = file = None
        done: list[dict] = []
        current, copy = object(), 0
        targets: dict[str, int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                files = files or ShardFiles(folder, row[SHARD], SUFFIX)
                if row["key"] != current:
                    current, copy = row["key"], 0
                    targets.clear()
                if row["refers_to"] is not None:
                    targets[row["sha1"]] = row["refers_to"]
                    continue
                if file is None:
                    file, made = files.open()
                    made["amount"] = file.write(info_member(made["name"], date))
                digest = hashlib.sha1(row["payload"])
                text = base64.b32encode(digest.digest()).decode()
                page = Page(row["key"], row["url"], row["payload"], text, targets.get(digest.hexdigest()))
                made["amount"] += file.write(page_member(page, copy, date))
                made["entries"] += 1
                copy += 1
                if made["amount"] >= bytes_per_file:
                    file.close()
                    done.append(made)
                    file = None
        if file is not None:
            file.close()
            done.append(made)
        yield manifest_batch(done)

    return commit_files(shards, folder, write)


def records(folder: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, one in memory at a time."""
    with open_file(folder, name) as file:
        rest = file.read(READ_BYTES)
        while rest:
            unpacker, parts = zlib.decompressobj(31), []
            while not unpacker.eof:
                if not rest:
                    raise ValueError(f"{name} ends within a record")
                parts.append(unpacker.decompress(rest))
                rest = unpacker.unused_data if unpacker.eof else file.read(READ_BYTES)
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            fields = {k.lower(): v for k, v in fields.items()}
            yield fields, block[: int(fields["content-length"])]
            rest = rest or file.read(READ_BYTES)


def _row(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("x-page-key"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": number("x-refers-to-page-key"),
    }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of the archives, each response checked against its digest."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    schema = pa.schema(kinds | {"record_type": pa.string(), "refers_to": pa.int64()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows: list[dict] = []
                for fields, block in records(folder, name):
                    if fields["warc-type"] != "warcinfo":
                        rows.append(_row(fields, block))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = read_manifest(spark, folder).select("name")
    return files.repartition(3 * spark.sparkContext.defaultParallelism, "name").mapInArrow(read, RECORD_SCHEMA)
