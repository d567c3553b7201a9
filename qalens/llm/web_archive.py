"""Web archives in the WARC format, compressed record by record with Zstandard.

An archive starts with a skippable frame that holds its compression dictionary;
every record is a frame of its own, so a reader needs memory for one record.
Pages with equal payloads are stored once; the others refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.stored import stored
from qalens.sources.storage import job_dir

#: Number that marks the skippable frame of the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 64 << 20
DICTIONARY_SAMPLE_BYTES = 2 << 20
_CHUNK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record's named fields and its block."""

    fields: dict[str, str]
    block: bytes


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _field(text: str) -> str:
    """Text that fits on a header line; control characters and % are escaped as in URLs."""
    return re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", text)


def _unescaped(text: str) -> str:
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), text)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record that refers to page ``first``."""
    digest = _sha1(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest}>"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Block-Digest": f"sha1:{_sha1(block)}", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = _field(url)
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": name(first)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def dictionary_of(samples: list[bytes]) -> bytes:
    """A compression dictionary for records like the samples; empty where they are too few to train one."""
    if len(samples) < 16:
        return b""
    try:
        return zstandard.train_dictionary(32 << 10, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out: BinaryIO, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> int:
    """Write records until the archive holds ``limit`` compressed bytes or none is left; return how many."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= DICTIONARY_SAMPLE_BYTES:
            break
    dictionary = dictionary_of([x[:1 << 16] for x in samples])
    written = 0
    if dictionary:
        written = out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
                                      write_content_size=True)
    count = 0
    while samples:
        written += out.write(packer.compress(samples.pop(0)))
        count += 1
        if written >= limit and not samples:
            return count
    for record in records:
        written += out.write(packer.compress(record))
        count += 1
        if written >= limit:
            break
    return count


def frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary in front, if there is one."""
    data, dictionary = source.read(8), None
    if data[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
        size = int.from_bytes(data[4:8], "little")
        raw = source.read(size)
        if len(raw) != size:
            raise ValueError("the archive ends inside its dictionary")
        if raw[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(_CHUNK):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            if not (data := source.read(_CHUNK)):
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def parsed(frame: bytes) -> Record:
    """The record in a frame; a ValueError says what is wrong with a broken one."""
    head, gap, rest = frame.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {}
    for line in lines:
        key, colon, value = line.partition(":")
        if not colon or key.lower() in fields:
            raise ValueError(f"bad or repeated header line: {line[:80]!r}")
        fields[key.lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length {length} doesn't fit a block of {len(rest) - 4} bytes")
    block = rest[:-4]
    if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{_sha1(block)}":
        raise ValueError("the block doesn't match its digest")
    return Record(fields, block)


def _page(record: Record) -> dict:
    """What a response or revisit record says about its page."""
    fields = record.fields
    head, _, payload = record.block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and (int(length[1]) != len(payload) or digest != _sha1(payload)):
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its length or digest")
    page = lambda name: int(x) if (x := fields[name].split(":")[2]) else None
    return {"page_id": page("warc-record-id"), "url": _unescaped(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
            "payload_bytes": int(length[1]), "payload_digest": digest, "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to") if revisit else None, "payload": None if revisit else payload}


def _open(path: str, mode: str):
    store, inner = fs.FileSystem.from_uri(path)
    if mode == "r":
        return store.open_input_stream(inner)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner)


def _written(folder: str, limit: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in range(batch.num_rows):
                    page, url, payload, first = (batch[i][row].as_py() for i in range(4))
                    yield record_bytes(page, url, payload, first, page != first, date)

        left = records()
        while (record := next(left, None)) is not None:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with _open(path, "w") as out:
                count = write_archive(out, (x for part in ([record], left) for x in part), limit)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, limit: int = ARCHIVE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page to archives in ``folder``; return their ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload. Of the pages with equal payloads of at least ``min_bytes`` bytes,
    that with the smallest page_id becomes a response and the others revisits of
    it; smaller payloads are all responses. A repeated row is written as often as
    it occurs. The returned list names only archives of tasks that succeeded, so
    files that a lost executor left behind are never read.
    """
    payload = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                           F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    marked = payload.withColumn("sha", F.sha1("payload"))
    firsts = stored(marked.where(F.length("payload") >= min_bytes).groupBy("sha").agg(F.min("page_id").alias("first")), "payloads")
    joined = marked.join(firsts, "sha", "left").select(
        "page_id", "url", "payload", F.when(F.length("payload") >= min_bytes, F.col("first")).otherwise(F.col("page_id")).alias("first"))
    return stored(joined.mapInArrow(_written(folder, limit, date), "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages in the archives whose ``path`` is given, each record checked.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, unless ``payloads`` is false, ``payload``.
    Records of other types are passed over.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + ", payload binary" * payloads)
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * payloads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with _open(path, "r") as source:
                    for frame in frames(source):
                        record = parsed(frame)
                        if record.fields["warc-type"] in ("response", "revisit"):
                            rows.append(_page(record))
                            if not payloads:
                                del rows[-1]["payload"]
                            size += 200 + payloads * len(record.block)
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks, "path").mapInArrow(run, schema)


def run_archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` and read the archives back."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), job_dir(spark, "warc"))
    return read_archives(archives, payloads=False)
