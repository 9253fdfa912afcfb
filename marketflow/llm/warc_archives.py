"""Web pages in WARC archives: zstandard-compressed, with one frame per record.

An archive begins with a skippable frame that holds the compression dictionary, followed by one
zstandard frame for each record, so a reader can stop or start between records.  Pages with equal
content are stored once: the page with the smallest id as ``response``, all others as ``revisit``
records that refer to it and carry HTTP headers only.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.tables import keep, small_text_batches
from marketflow.session import run_dir

DICTIONARY_FRAME = 0x184D2A5D          # magic number of the skippable frame that holds the dictionary
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"      # first bytes of a zstandard frame
DICTIONARY_BYTES = 1 << 15
SAMPLE_BYTES = 1 << 20                 # records that an archive's dictionary is made from
ARCHIVE_BYTES = 1 << 28                # a task begins another archive beyond this size
READ_BYTES = 1 << 16
BATCH_BYTES = 1 << 22
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
ID_PREFIX = "urn:x-page:"
END = b"\r\n\r\n"

MANIFEST = "archive string, records long"
RECORDS = ("archive string, record_id string, record_type string, refers_to string, uri string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


def stored_once(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """``pages`` with the SHA-1 of their content and, for copies, the page that holds it.

    Adds ``digest`` and ``refers_to``, the smallest ``page_id`` with the same content; it is null for
    that page itself and for content below ``smallest`` bytes.  Only ids and digests are grouped.
    A group with more than a thousandth of all pages is joined by broadcast, as there are fewer than a thousand.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.unhex(F.sha1(body)).alias("digest"))
    ids = keep(pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= smallest).select("page_id", "digest"), "digests")
    groups = keep(ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1"), "copies")
    limit = ids.count() / 1000
    large, small = groups.where(F.col("n") > limit), groups.where(F.col("n") <= limit)
    copies = ids.join(F.broadcast(large), "digest").unionByName(
        ids.join(F.broadcast(large), "digest", "left_anti").join(small, "digest"))
    revisits = keep(copies.where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    return pages.join(revisits, ["page_id", "digest"], "left")


def header_text(value: str) -> str:
    """``value`` without line breaks and other control characters, which would end a header."""
    return "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in value)


def page_record(page_id, url, html, digest: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit leaves out the content but keeps its length in the HTTP header."""
    payload = (html or "").encode()
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = ID_PREFIX + ("" if page_id is None else str(page_id))
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {header_text(url) if url else name}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return b"\r\n".join([VERSIONS[1], *(line.encode() for line in lines)]) + END + block + END


def dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary made from the first records; none where they are too few to make one."""
    sample, size = [], 0
    for record in records:
        if size >= SAMPLE_BYTES:
            break
        sample.append(record[:SAMPLE_BYTES // 8])
        size += len(sample[-1])
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write every row of ``pages`` as a record; one row per archive with its path and record count.

    ``pages`` has the columns of ``stored_once``.  Each task writes files of its own under ``folder``, which every
    executor must reach.  The returned table names only files of tasks that ended well, so files of
    lost or repeated tasks are never read.  A null ``html`` is empty, a null ``url`` gives the record's id as address.
    """
    small_text_batches(pages)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        out, path, count = None, None, 0
        for batch in batches:
            records = [page_record(*row.values(), date) for row in batch.to_pylist()]
            for record in records:
                if out is None:
                    name = f"pages-{part:06d}-{uuid.uuid4().hex}.warc.zst"
                    path, count = f"{folder}/{name}", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    words = dictionary(records)
                    if words is not None:
                        packed = zstandard.compress(words.as_bytes())
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
                    packer = zstandard.ZstdCompressor(dict_data=words, write_checksum=True)
                out.write(packer.compress(record))
                count += 1
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [path], "records": [count]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [count]})

    rows = pages.select("page_id", "url", "html", "digest", "refers_to")
    return keep(rows.mapInArrow(write, MANIFEST), "archives")


def frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading skippable frame."""
    rest = stream.read(8)
    words = None
    if len(rest) == 8 and struct.unpack("<II", rest)[0] == DICTIONARY_FRAME:
        words = stream.read(struct.unpack("<II", rest)[1])
        if words.startswith(FRAME_MAGIC):
            words = zstandard.decompress(words)
        words, rest = zstandard.ZstdCompressionDict(words), b""
    reader = zstandard.ZstdDecompressor(dict_data=words)
    while rest := rest or stream.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            rest = stream.read(READ_BYTES)
            if not rest:
                raise zstandard.ZstdError("the archive ends within a frame")
        yield b"".join(parts)


def headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    found = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon or not name.strip():
            raise ValueError("a header line has no name")
        found[name.strip().lower()] = value.strip()
    return found


def length(fields: dict[str, str]) -> int:
    text = fields.get("content-length", "")
    if not (text.isascii() and text.isdigit()):
        raise ValueError("no valid Content-Length")
    return int(text)


def parse_record(record: bytes) -> dict:
    """The fields of one record.  ``ValueError`` says which header, length or digest is wrong."""
    head, _, rest = record.partition(END)
    version, *lines = head.split(b"\r\n")
    if version not in VERSIONS:
        raise ValueError("no WARC version line")
    fields = headers(lines)
    for name in ("warc-type", "warc-record-id", "warc-date"):
        if not fields.get(name):
            raise ValueError(f"no {name}")
    size = length(fields)
    if len(rest) != size + len(END) or not rest.endswith(END):
        raise ValueError("Content-Length differs from the record's length")
    payload, payload_bytes = rest[:size], size
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        payload_bytes = length(headers(http.split(b"\r\n")[1:]))
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        if len(payload) != payload_bytes:
            raise ValueError("the HTTP length differs from the content's length")
        if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError("the content does not have the stated digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "uri": fields.get("warc-target-uri"),
            "payload_digest": digest, "payload_bytes": payload_bytes, "payload": payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives whose paths are in column ``archive``, in one task for each archive.

    A record with a wrong header, length or digest gives a row with the reason in ``problem``.  A frame that cannot
    be decoded does too and ends its archive, as the next frame's start is then unknown.
    Without ``payloads`` that column is null.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def rows(path):
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_stream(place, compression=None) as stream:
            found = frames(stream)
            while True:
                try:
                    record = next(found, None)
                except zstandard.ZstdError as error:
                    yield {"problem": f"unreadable frame: {error}"}, 0
                    return
                if record is None:
                    return
                try:
                    row = parse_record(record)
                except ValueError as error:
                    row = {"problem": str(error)}
                if not payloads:
                    row["payload"] = None
                yield row, len(row.get("payload") or b"") + 500

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                ready, size = [], 0
                for row, bytes_held in rows(path):
                    ready.append({"archive": path} | row)
                    size += bytes_held
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(ready, schema)
                        ready, size = [], 0
                yield pa.RecordBatch.from_pylist(ready, schema)

    paths = archives.select("archive")
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame, smallest: int = 0, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives and read their records back.

    One row per row of ``pages``: id, length and digest of its content, and whether the content is stored
    there (``response``) or at the page ``refers_to`` (``revisit``).  Rows repeated with id and
    content are all of one type.  Rows without id store their content.  An empty table gives no rows.
    """
    archives = write_archives(stored_once(pages, smallest), folder or run_dir(pages.sparkSession, "warc"))
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    records = read_archives(archives, payloads=False)
    broken = F.raise_error(F.concat(F.lit("damaged record: "), "problem"))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.when(F.col("problem").isNotNull(), broken).otherwise(F.col("record_type")).alias("record_type"),
        page("refers_to").alias("refers_to"))
