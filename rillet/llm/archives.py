"""Web archives (WARC) compressed with Zstandard and a dictionary.

An archive begins with a skippable frame that holds the dictionary, followed
by one frame per record, so that any record can be decoded on its own.  Every
writing task fills archives of its own, each with a dictionary trained on the
first pages it gets.  Only archives of tasks that ended well are listed, so
what a lost executor leaves behind is never read.

Of pages with an equal payload one keeps it, and the others become short
revisit records that refer to it.  The reader checks each record's version,
lengths and payload digest, and fails on a damaged archive.

Archives of other writers are read too: without a dictionary, with records of
any type, and with records that state no payload length or digest.  Their
``page_id`` is null.  The payload of a record that is no HTTP message is its whole
block.  A payload cut short by the crawler or stored in transfer coding cannot be
held against the length and digest of the page, so these are not checked for it.

Odd input: a null html is an empty payload, and a null url or page id is left
out of the header.  Of rows that share the largest page id of an equal
payload, all are responses.  Control characters in a url are percent-encoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import copied_if_small, read, stored
from rillet.session import ship_by_value, work_dir

# Payloads of fewer bytes are stored again instead of referred to.
LEAST_REVISIT = 1000
# A new archive is begun when one has reached this many bytes.
ARCHIVE_BYTES = 256 << 20
# The dictionary is trained on at most this many payload bytes.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10

# Magic number of the frame that holds the dictionary of a compressed web archive, and that of a Zstandard frame.
_DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_FRAME = 0xFD2FB528
_READ_BYTES = 1 << 20


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address; Hadoop's names for S3 mean the same store."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _record(page: dict, date: str) -> bytes:
    """One WARC record with an HTTP head; a revisit has the head alone."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Length", str(len(block))),
    ]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])))
    if page["page_id"] is not None:
        fields.append(("Page-ID", str(page["page_id"])))
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("Refers-To-Page-ID", str(page["refers_to"])))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _trained(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the records, or none where they are too few or too plain."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records)
    except zstandard.ZstdError:
        return None


def _write(folder: str, date: str):
    def one_archive(records: Iterator[bytes]) -> tuple[str, int] | None:
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return None
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.zst", 0
        words = _trained(first)
        pack = zstandard.ZstdCompressor(dict_data=words) if words else zstandard.ZstdCompressor()
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            body = words.as_bytes() if words else b""
            out.write(struct.pack("<II", _DICTIONARY_FRAME, len(body)) + body)
            while first:
                for record in first:
                    out.write(pack.compress(record))
                    count += 1
                first = [] if out.tell() >= ARCHIVE_BYTES else [x for x in [next(records, None)] if x is not None]
        return f"{folder}/{name}", count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record({k: batch.column(k)[i].as_py() for k in batch.schema.names}, date) for batch in batches for i in range(batch.num_rows))
        while (made := one_archive(records)) is not None:
            yield pa.RecordBatch.from_arrays([pa.array([made[0]]), pa.array([made[1]])], names=["archive", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``, a place that all executors reach.

    ``date`` is the capture date of the records.  Returns the archives with
    their numbers of records.
    """
    size, digest = F.octet_length(F.coalesce("html", F.lit(""))), F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = pages.select("page_id", digest.alias("digest")).filter(size >= LEAST_REVISIT)
    shared = keyed.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").select("digest", "keeper")
    shared = copied_if_small(stored(shared, "equal_pages"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("keeper")), None).otherwise(F.col("keeper")).alias("refers_to")
    # A small payload is never referred to; its page's own id as the key, which no digest equals, spreads such pages.
    key = F.when(size >= LEAST_REVISIT, digest).otherwise(F.coalesce(F.col("page_id").cast("string"), digest))
    typed = pages.select("page_id", "url", "html", key.alias("digest")).join(shared, "digest", "left")
    return stored(typed.select("page_id", "url", "html", refers_to).mapInArrow(_write(folder, date), "archive string, records bigint"), "archives")


def _frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The decoded records of an archive, one at a time."""
    rest, body = stream.read(8), b""
    if rest[:4] == struct.pack("<I", _DICTIONARY_FRAME):
        size = int.from_bytes(rest[4:], "little")
        body, rest = stream.read(size), b""
        if len(body) != size:
            raise ValueError("the dictionary is cut off")
    if body[:4] == struct.pack("<I", _ZSTD_FRAME):
        body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(body)) if body else zstandard.ZstdDecompressor()
    while rest or (rest := stream.read(_READ_BYTES)):
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := stream.read(_READ_BYTES)):
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _sha1(label: str) -> str | None:
    """The hexadecimal form of a labelled SHA-1 digest, which archives state in base 32 or 16; None for others."""
    kind, _, value = label.partition(":")
    if kind.lower().replace("-", "") != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(record: bytes) -> dict:
    """Check a record and return its fields and payload."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not head.startswith(b"WARC/1.") or not gap:
        raise ValueError("no WARC header")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"a block of {len(rest) - 4} bytes where the header says {size}")
    kind, payload, http = fields["warc-type"], rest[:size], {}
    if fields.get("content-type", "").startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(start)
    stated, digest = http.get("content-length"), _sha1(fields.get("warc-payload-digest", ""))
    if kind == "revisit":
        length = int(stated) if stated else None
    else:
        length, found = len(payload), hashlib.sha1(payload).hexdigest()
        whole = "warc-truncated" not in fields and "transfer-encoding" not in http
        if whole and (int(stated or length) != length or (digest or found) != found):
            raise ValueError("the payload does not match its length and digest")
        digest = found
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("page-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "payload_bytes": length,
        "payload_digest": digest, "refers_to": number("refers-to-page-id"), "payload": None if kind == "revisit" else payload,
    }


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _read(with_payload: bool):
    schema = _RECORD if with_payload else _RECORD.remove(len(_RECORD) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, file = _store(path)
                rows, size = [], 0
                with store.open_input_stream(file, compression=None) as stream:
                    for record in _frames(stream):
                        rows.append(parse_record(record))
                        size += len(record) if with_payload else 500
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the listed archives (column archive), one archive to a task at a time.

    Columns: page_id, url, record_type, payload_bytes, payload_digest (hex),
    refers_to and, if wanted, payload (null for revisits).
    """
    shape = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(_read(with_payload), shape + ", payload binary" * with_payload)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared work folder and list the records read back."""
    archives = write_archives(read(spark, root, "pages"), work_dir(spark, "warc"))
    records = read_archives(archives, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


ship_by_value(__name__)
