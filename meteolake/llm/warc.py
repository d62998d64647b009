"""WARC archives in seekable Zstandard bundles.

Pages become WARC records. Records are grouped into frames that decompress independently;
a bundle ends with a seek table that lists the sizes of its frames. The index maps every
record to its bundle, its frame and its offset within the frame, so one record can be
read by decompressing one frame.

Of pages with equal payloads the one with the smallest id is a ``response`` record and the
others are ``revisit`` records without the payload. Rows that repeat that smallest id are
responses as well. Pages without an id revisit a page that has one. Null html is an empty
payload; a null url leaves out the target URI.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.files import new_file, stored_file
from meteolake.llm.shared import written

FRAME_BYTES = 1 << 20       # uncompressed records in a frame
BUNDLE_BYTES = 256 << 20    # uncompressed records in a bundle
CAPTURED_AT = "1970-01-01T00:00:00Z"

#: The seek table is a skippable frame: magic number, size, two sizes a frame, then a footer
#: of the number of frames, a descriptor byte and the table's own magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def record_name(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _record(page_id, url: str | None, payload: bytes, digest: str, first, captured_at: str) -> bytes:
    revisit = not pd.isna(first) and (pd.isna(page_id) or int(first) != int(page_id))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: {record_name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


class BundleWriter:
    """Appends records to frames, and frames to one bundle."""

    def __init__(self, path: str, out):
        self.path, self.out, self.sizes, self.index, self.total = path, out, [], [], 0
        self._start()

    def _start(self) -> None:
        self.frame, self.filled = [], 0

    def add(self, name: str, record: bytes) -> None:
        self.index.append((name, self.path, len(self.sizes), self.filled, len(record)))
        self.frame.append(record)
        self.filled += len(record)
        self.total += len(record)
        if self.filled >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), self.filled))
        self._start()

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


def read_frames(file, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """The frames of a bundle (or the wanted ones), found through its seek table."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    table = struct.iter_unpack("<II", file.read(8 * count))
    at = 0
    for frame, (packed, unpacked) in enumerate(list(table)):
        if wanted is None or frame in wanted:
            file.seek(at)
            yield frame, zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=unpacked)
        at += packed


def parse_records(frame: bytes, at: int = 0) -> Iterator[tuple]:
    """The records of a frame from an offset on, as rows of ``RECORDS``."""
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        block = frame[end + 4 : end + 4 + int(head["Content-Length"])]
        at = end + 4 + len(block) + 4
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
        yield (head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Target-URI"), head.get("WARC-Refers-To"),
               head["WARC-Payload-Digest"].removeprefix("sha1:"), stated, payload if head["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write all pages as bundles in ``folder`` and return the index of records (``INDEX``)."""
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = written(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(shared, "digest", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = ((r.page_id, r.url, r.html.encode(), r.digest, r.first) for batch in batches for r in _exact(batch).itertuples())
        row = next(pending, None)
        while row is not None:
            with new_file(folder, ".warc.zst") as (path, out):
                bundle = BundleWriter(path, out)
                while row is not None and bundle.total < BUNDLE_BYTES:
                    page_id, target, payload, digest, first = row
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    bundle.add(record_name(page_id), _record(page_id, target, payload, digest, first, captured_at))
                    row = next(pending, None)
                bundle.close()
            yield pd.DataFrame(bundle.index, columns=["record_id", "bundle", "frame", "offset", "length"])

    return written(rows.select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("first").cast("string")).mapInPandas(write, INDEX), "warc-index")


def _exact(batch: pd.DataFrame) -> pd.DataFrame:
    """Ids travel as text, so that a missing one does not turn the others into floats."""
    for name in ("page_id", "first"):
        batch[name] = pd.Series([None if v is None else int(v) for v in batch[name]], dtype=object, index=batch.index)
    batch["url"] = batch["url"].astype(object).where(batch["url"].notna(), None)
    return batch


def read_archives(index: DataFrame, *, payloads: bool = True) -> DataFrame:
    """All records of the bundles that an index (or a selection from it) names, as ``RECORDS``."""
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
    # By another expression than the grouping's, so that Spark keeps this shuffle, which is dealt to all readers.
    readers = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = frames.repartition(readers, F.xxhash64("bundle", "frame"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, part in batch.groupby("bundle"):
                offsets = dict(zip(part["frame"], part["offsets"], strict=True))
                with stored_file(path) as file:
                    for number, frame in read_frames(file, set(offsets)):
                        rows = [next(parse_records(frame, at)) for at in offsets[number]]
                        found = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                        yield found if payloads else found.assign(payload=None)

    return frames.mapInPandas(read, RECORDS)
