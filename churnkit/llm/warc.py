"""Web archives in dictionary-compressed WARC files.

A file starts with a skippable frame that holds a Zstandard dictionary, built from
records of the archive; every record follows as a frame of its own, so that a reader can
start at any of them.  Payloads that repeat are stored once, as a response, and the other
records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import stage
from churnkit.sources.storage import scratch_location

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64_000
SAMPLE_RECORDS = 1_000          # records from which the dictionary is built
SAMPLE_BYTES = 16_000           # bytes taken of each
PAGE = "urn:x-page:"            # record ids are this name and the page's number
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(spark: SparkSession, pages: DataFrame, least_bytes: int) -> DataFrame:
    """The records whose payload another one holds: ``page_id``, ``sha256`` and ``refers_to``."""
    rows = stage(spark, pages.select("page_id", _payload_digest(),
                                     F.octet_length("html").alias("size")).filter(F.col("size") >= least_bytes),
                 "warc-payloads")
    shared = (rows.groupBy("sha256").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1").select("sha256", "refers_to"))
    return (rows.join(shared, "sha256").filter("page_id <> refers_to")
            .select("page_id", "sha256", "refers_to").distinct())


def _payload_digest() -> Column:
    return F.sha2(F.encode("html", "UTF-8"), 256).alias("sha256")


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{PAGE}{page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())]
    if url:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def _dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from at most SAMPLE_RECORDS records; empty if there are too few to build one."""
    some = (pages.select("page_id", F.substring("url", 1, 1000).alias("url"),
                         F.substring("html", 1, SAMPLE_BYTES).alias("html"))
            .orderBy(F.xxhash64("page_id")).limit(SAMPLE_RECORDS).toLocalIterator())
    records = [_record(r.page_id, r.url, r.html.encode()[:SAMPLE_BYTES], None, date) for r in some]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 1000,
                   date: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.zst`` files below ``folder``.

    The payload is the html in UTF-8, null as empty.  Of records with equal payloads of at
    least ``least_bytes`` the one with the largest id is the response, the others revisit it;
    rows that repeat an id and its payload are written each.  A null url leaves its field out,
    and characters that a header can't hold are percent-encoded.  Other columns are ignored.
    Every executor must reach ``folder`` (a path or URI).  A task writes under a name of its own
    attempt, so a repeated task does not disturb a finished one.  Returns one row for each
    file that counts: ``path``, ``records`` and ``bytes``.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    dictionary = _dictionary(pages, date)
    revisits = plan_records(spark, pages, least_bytes)

    def write(batches):
        first = next(batches, None)
        if first is None:
            return
        files, place = FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.zst"
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        number = 0
        with files.open_output_stream(f"{place}/{name}") as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in chain([first], batches):
                number += len(batch)
                for row in batch.itertuples(index=False):
                    refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                    out.write(compressor.compress(_record(row.page_id, row.url, row.html.encode(), refers_to, date)))
            size = out.tell()
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [number], "bytes": [size]})

    # Ids as text: pandas would turn a column with nulls into floating-point numbers.
    revisits = revisits.withColumn("refers_to", F.col("refers_to").cast("string"))
    # An id may come with several payloads, of which only some are stored elsewhere.
    rows = pages.select("*", _payload_digest()).join(revisits, ["page_id", "sha256"], "left").drop("sha256")
    return stage(spark, rows.mapInPandas(write, "path string, records long, bytes long"), "warc-files")


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open archive file."""
    start = file.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary, start = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", start)[1])), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        _Joined(start, file), read_across_frames=True)
    lines = io.BufferedReader(reader)
    while version := lines.readline():
        if not re.fullmatch(rb"WARC/1\.[01]\r\n", version):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        fields = {}
        while (line := lines.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, lines.read(int(fields["Content-Length"]))
        lines.read(4)


class _Joined:
    """A file whose first bytes have been read already."""

    def __init__(self, start: bytes, file):
        self.start, self.file = start, file

    def read(self, size: int = -1) -> bytes:
        start, self.start = self.start, b""
        return start or self.file.read(size)


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archive ``files`` (``path``).

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1); the digest of a response is
    computed from what was read.
    """
    def read(batches):
        for batch in batches:
            for path in batch["path"]:
                system, place = FileSystem.from_uri(path)
                with system.open_input_stream(place) as file:
                    rows, size = [], 0
                    for fields, block in read_records(file):
                        rows.append(_row(fields, block))
                        size += len(block)
                        if size > 8_000_000 or len(rows) == 5000:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    number = max(files.count(), 1)
    return files.select("path").repartition(number, "path").mapInPandas(
        read, "page_id long, url string, record_type string, refers_to string, payload binary, "
              "payload_bytes long, payload_digest string").withColumn("refers_to", F.col("refers_to").cast("long"))


def _row(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    stored = fields["WARC-Type"] == "response"
    length = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)[1])
    digest = hashlib.sha1(payload).digest() if stored else base64.b32decode(
        fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    return {"page_id": int(fields["WARC-Record-ID"][len(PAGE) + 1:-1]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": fields["WARC-Refers-To"][len(PAGE) + 1:-1] if "WARC-Refers-To" in fields else None,
            "payload": payload if stored else None, "payload_bytes": len(payload) if stored else length,
            "payload_digest": digest.hex()}


def new_folder(spark: SparkSession) -> str:
    """A fresh folder for archives below the shared work folder."""
    return scratch_location(spark, "llm", "warc")
