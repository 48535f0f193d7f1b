"""Web archives with one gzip member per record, and an index of where each record starts.

Some tools compress a whole WARC file as a single gzip stream, and then no record can be read
without inflating all that come before it. The normaliser inflates such a file once, as a stream,
writes every record as a gzip member of its own, and puts a sidecar index beside the file. With the
index, tasks read any share of an archive on their own.

Files are opened through Arrow's file systems, so archives may lie on any store that Spark shares.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from octetflow.llm.storage import run_folder, stored

CHUNK = 1 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX_SCHEMA = "archive string, offset long, size long, record_type string, record_id string"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of binary data, as WARC headers write it: five bits of the digest to a letter."""
    digest = F.sha1(payload)
    groups = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(digest, i * 10 + 1, F.lit(10)), 16, 10).cast("long"))

    def letters(group: Column) -> Column:
        shifts = F.array(*(F.lit(1 << s) for s in range(35, -1, -5)))
        return F.array_join(F.transform(shifts, lambda s: F.substring(F.lit(BASE32), (F.floor(group / s) % 32 + 1).cast("int"), F.lit(1))), "")

    return F.array_join(F.transform(groups, letters), "")


def with_revisits(pages: DataFrame, id_column: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is the ``response`` and the
    others are ``revisit`` records that refer to it. Only digests are shuffled to find them.
    """
    sized = pages.withColumn("payload_bytes", F.octet_length(payload).cast("long")).withColumn("payload_digest", base32_sha1(F.col(payload)))
    firsts = sized.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min(id_column).alias("_first"), F.count(F.lit(1)).alias("_n"))
    shared = firsts.where("_n > 1").select("payload_digest", "_first")
    again = F.col("_first").isNotNull() & (F.col(id_column) != F.col("_first"))
    return (
        sized.join(shared, "payload_digest", "left")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(again, F.col("_first")))
        .drop("_first")
    )


def record_bytes(record_type: str, record_id: str, target_uri: str | None, digest: str, length: int, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record. A revisit has no payload of its own, but says how long the full one is."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": (target_uri or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(length),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
    body = b"" if record_type == "revisit" else payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def _head(data: bytes | bytearray) -> tuple[dict[str, str], int] | None:
    """The header fields at the start of ``data`` and where the body begins, or None if the header is cut off."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = bytes(data[:end]).decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record where one was expected: {lines[0][:60]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}, end + 4


def records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields and its bytes, from inflated blocks cut anywhere; holds one record at a time."""
    data, blocks = bytearray(), iter(blocks)
    while True:
        while (head := _head(data)) is None or len(data) < head[1] + int(head[0]["content-length"]) + 4:
            if (block := next(blocks, None)) is None:
                if data.strip():
                    raise ValueError("the archive ends within a record")
                return
            data += block
        end = head[1] + int(head[0]["content-length"]) + 4
        yield head[0], bytes(data[:end])
        del data[:end]


def inflated(file) -> Iterator[bytes]:
    """The content of a gzip file as a stream, whether it has one member or many."""
    inflate = zlib.decompressobj(31)
    while chunk := file.read(CHUNK):
        while chunk:
            yield inflate.decompress(chunk, 8 * CHUNK)
            chunk = inflate.unconsumed_tail
            if inflate.eof:
                chunk, inflate = inflate.unused_data, zlib.decompressobj(31)


def deflated(record: bytes) -> bytes:
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress(record) + deflate.flush()


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite gzip archives record by record; ``archives`` has their paths in ``archive``.

    Returns the index (``INDEX_SCHEMA``): one row per record with its place in the new archive,
    which lies in a new folder with the same rows in a sidecar ``.idx`` file. An archive is
    handled by one task, as a stream. A task that is run again writes new files; the index names
    only those of the run that counted. No archives give an empty index.
    """
    folder = run_folder(archives.sparkSession, "archives")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        for batch in batches:
            for source in batch.column(0).to_pylist():
                name = f"{folder}/{uuid4().hex}.warc.gz"
                store, path = fs.FileSystem.from_uri(source)
                target, new = fs.FileSystem.from_uri(name)
                target.create_dir(new.rpartition("/")[0])
                index, offset = [], 0
                with store.open_input_stream(path, compression=None) as file, target.open_output_stream(new, compression=None) as out:
                    for head, record in records(inflated(file)):
                        member = deflated(record)
                        out.write(member)
                        index.append((name, offset, len(member), head["warc-type"], head["warc-record-id"].strip("<>")))
                        offset += len(member)
                with target.open_output_stream(f"{new}.idx", compression=None) as out:
                    out.write("".join(json.dumps(row[1:]) + "\n" for row in index).encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in index], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    ["archive", "offset", "size", "record_type", "record_id"],
                )

    files = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return stored(files.mapInArrow(rewrite, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names (``RECORD_SCHEMA``), each read from its own place in its archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, size in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if archive != name:
                    store, path = fs.FileSystem.from_uri(archive)
                    name, file = archive, store.open_input_file(path)
                file.seek(offset)
                record = zlib.decompress(file.read(size), 31)
                head, start = _head(record)
                rows.append(
                    {
                        "record_id": head["warc-record-id"].strip("<>"),
                        "record_type": head["warc-type"],
                        "target_uri": head["warc-target-uri"],
                        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
                        "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                        "payload_bytes": int(head["warc-payload-length"]),
                        "payload": record[start : start + int(head["content-length"])],
                    }
                )
                held += len(record)
                if held > 16 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    text = [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    schema = pa.schema([*text, ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return index.select("archive", "offset", "size").mapInArrow(read, RECORD_SCHEMA)
