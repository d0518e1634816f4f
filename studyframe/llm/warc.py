"""WARC archives: write pages, make whole-file gzip archives seekable, and read records back.

Spark's text writer makes archives that are one gzip stream each, as many tools do. No record of such a
file can be read without inflating all before it. The normaliser inflates each file once, as a stream,
writes every record as a gzip member of its own, and lists the members' offsets in an index file
beside the archive. Readers then fetch single records, and split an archive between tasks.

Files appear under their final name only when complete, so a task that is run again is harmless.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe.sources.tables import local_path, new_output_dir, write_parquet

_CHUNK = 1 << 20
_END = "\r\n\r\n"
_INDEX = "file string, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
#: Records are handed on in batches of about so many bytes.
_BATCH_BYTES = 8 << 20


def _base32(hex_digest: Column) -> Column:
    """The base32 text of a SHA-1 digest in hexadecimal: five digits make four characters."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """One WARC record per page (``page_id``, ``url``, ``html``), as column ``value``, without its closing lines.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with the smallest id is a
    response and the others refer to it. Null payloads are empty. Rows that repeat the response's id and
    payload are responses too; rows without an id are revisits if any equal page has one.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]+", " ").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    repeated = (pages.where(F.col("size") >= least_revisit).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    repeated = write_parquet(repeated, new_output_dir(pages.sparkSession, "repeated-pages"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"), F.lit("\r\nWARC-Date: "), written, F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("digest")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), urn("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "))
    return (pages.join(repeated, "digest", "left").select(header.alias("header"), block.alias("block"))
            .select(F.concat("header", F.octet_length("block").cast("string"), F.lit(_END), "block").alias("value")))


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> None:
    """Write the pages' records to gzip files in ``folder``, each one stream from start to end."""
    (warc_records(pages, least_revisit).write.option("compression", "gzip").option("lineSep", _END)
     .option("zlib.compress.level", "BEST_SPEED").text(folder))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(local_path(path))


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip stream of one or more members, a piece at a time."""
    member = zlib.decompressobj(31)
    while data := stream.read(_CHUNK):
        while data:
            yield member.decompress(data, 4 * _CHUNK)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(31)
    yield member.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records in the content of an archive, each with its closing lines."""
    held, need, end = bytearray(), None, _END.encode()
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                at = held.find(end)
                if at < 0:
                    break
                fields = dict(line.split(b":", 1) for line in bytes(held[:at]).lower().split(b"\r\n") if b":" in line)
                need = at + len(end) + int(fields[b"content-length"]) + len(end)
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError(f"the archive ends inside a record, {len(held)} bytes after its start")


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite each gzip archive in ``source`` into ``folder`` with a member per record, and index it.

    Returns the archives written: ``archive``, ``records``. Beside each lies ``<archive>.index.json``
    with a line of ``file``, ``offset`` and ``length`` per record.
    """
    target = local_path(folder)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out = _open(target)
        files.create_dir(out, recursive=True)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            name = path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".txt") + ".warc.gz"
            attempt, offset, lines = f"{out}/_{uuid.uuid4().hex}", 0, 0
            own, location = _open(path)
            with (own.open_input_stream(location, compression=None) as stream,
                  files.open_output_stream(f"{attempt}.gz", compression=None) as archive,
                  files.open_output_stream(f"{attempt}.json", compression=None) as index):
                for record in split_records(_inflated(stream)):
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    archive.write(member)
                    index.write(json.dumps({"file": name, "offset": offset, "length": len(member)}).encode() + b"\n")
                    offset, lines = offset + len(member), lines + 1
            files.move(f"{attempt}.gz", f"{out}/{name}")
            files.move(f"{attempt}.json", f"{out}/{name}.index.json")
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([lines], pa.int64())})

    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return write_parquet(listed.mapInArrow(rewrite, "archive string, records long"), new_output_dir(spark, "archives"))


def _number(urn: str) -> int | None:
    digits = urn.strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def parse_record(record: bytes) -> dict:
    """The fields of a record as in :func:`read_archives`; a payload that doesn't match its digest is an error."""
    head, _, block = record.partition(_END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(_END.encode())
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its length and digest")
    return {"page_id": _number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": _number(fields.get("WARC-Refers-To", "")), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the indexed archives in ``folder``; revisits have the size and digest of their payload, not its bytes."""
    target = local_path(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        files, out = _open(target)
        name, archive, rows, size = None, None, [], 0
        for batch in batches:
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if file != name:
                    if archive:
                        archive.close()
                    name, archive = file, files.open_input_file(f"{out}/{file}")
                archive.seek(offset)
                rows.append(parse_record(zlib.decompress(archive.read(length), 31)))
                size += rows[-1]["payload_bytes"]
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
        if archive:
            archive.close()

    return (spark.read.schema(_INDEX).option("pathGlobFilter", "*.index.json").json(folder).select("file", "offset", "length")
            .mapInArrow(read, _RECORD))
