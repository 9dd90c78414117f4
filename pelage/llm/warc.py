"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Each task writes its own archives. Each archive is read sequentially by a single task, which streams
one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pelage.llm.batches import ROW_OVERHEAD_BYTES, Batches, rebatch_by_text_size
from pelage.llm.frames import broadcast_if_small, map_batches
from pelage.llm.links import group_exact_duplicates
from pelage.runtime import materialize
from pelage.settings import MB
from pelage.sources.folders import list_folder
from pelage.storage import Location

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SUFFIX = ".warc.gz"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 4 * MB


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 * MB,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to archives in ``folder``, and return the ``path`` of each archive.

    The payload is the UTF-8 encoded page, or empty if the page is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest id is stored as a response and the rest as revisits.
    Duplicate rows are written once per occurrence. A null URL becomes ``about:blank``, and whitespace
    in URLs is percent-encoded. A retried task overwrites its own archives.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(url_col).cast("string"), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("text"),
    ).withColumn("fingerprint", F.unhex(F.sha2("text", 256)))
    dedup_candidates = rows.where(F.octet_length("text") >= min_revisit_bytes).select(
        "id", "fingerprint"
    )
    revisits = (
        group_exact_duplicates(dedup_candidates)
        .where("id != original")
        .select("id", "fingerprint", "original")
    )
    joined = rows.join(
        broadcast_if_small(revisits.distinct()), ["id", "fingerprint"], "left"
    )
    # Sort so that every task attempt writes the same records to each of its archives.
    ordered = joined.sortWithinPartitions("id", "fingerprint", "url")
    target = Location.of(pages.sparkSession, folder)
    return materialize(
        map_batches(
            ordered,
            _write,
            "path string",
            folder=target,
            limit=archive_bytes,
            date=date,
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every archive under ``folder``, in the format that ``read_warc`` expects."""
    archives = list_folder(spark, folder).where(F.col("path").endswith(_SUFFIX))
    return archives.select(
        F.concat(F.lit(f"{Location.of(spark, folder)}/"), "path").alias("path")
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the records of the archives in the ``path`` column, which holds full URIs or absolute paths.

    Each row has the record's ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``payload``,
    ``payload_bytes`` and ``payload_digest`` (hexadecimal), plus ``page_id`` and ``refers_to`` if it was
    written by ``write_warc``. A revisit has a null payload, but the size and digest of the original.
    Lengths and digests are verified, and a failure raises ``CorruptArchiveError`` with the file and offset.
    """
    paths = archives.select("path").dropna()
    return map_batches(
        paths.repartition(max(paths.count(), 1)),
        _read_archive_batches,
        from_arrow_schema(_RECORD_ARROW_SCHEMA).toDDL(),
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the verified records of one archive, in order."""
    for offset, member in _iter_gzip_members(stream):
        try:
            yield {"offset": offset} | _parse_record(member)
        except (KeyError, ValueError) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error


def _write(batches: Batches, folder: Location, limit: int, date: str) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in rebatch_by_text_size(batches)
    )
    members = (_compress_record(_format_record(page, date)) for page in pages)
    for archive_index, first_member in enumerate(members):
        archive = (
            folder
            / f"part-{TaskContext.get().partitionId():06}-{archive_index:04}{_SUFFIX}"
        )
        archive.write(_take_until_size(chain([first_member], members), limit))
        yield pa.record_batch({"path": [str(archive)]})


def _take_until_size(members: Iterable[bytes], remaining_bytes: int) -> Iterator[bytes]:
    for member in members:
        yield member
        remaining_bytes -= len(member)
        if remaining_bytes <= 0:
            return


def _compress_record(record: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _format_record(page: dict, date: str) -> bytes:
    payload = page["text"]
    digest = page["fingerprint"].hex()
    is_revisit = page["original"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], digest)
        fields["Refers-To-Page-ID"] = page["original"]
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _read_archive_batches(batches: Batches) -> Batches:
    buffer, remaining_bytes = [], _BATCH_BYTES
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _read_archive(path):
            buffer.append(record)
            remaining_bytes -= len(record["payload"] or b"") + ROW_OVERHEAD_BYTES
            if remaining_bytes <= 0:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)
                buffer, remaining_bytes = [], _BATCH_BYTES
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)


def _read_archive(path: str) -> Iterator[dict]:
    scheme, authority, file_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups("")
    with Location(scheme or "file", authority, file_path).open() as file:
        try:
            for record in read_records(
                pa.input_stream(file, compression=None, buffer_size=_BATCH_BYTES)
            ):
                yield record | {"path": path}
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and content of each gzip member, decompressing the stream incrementally."""
    position, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        start = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise CorruptArchiveError(
                    f"record at byte {start}: the file ends inside it"
                )
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise CorruptArchiveError(f"record at byte {start}: {error}") from error
            position += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield start, b"".join(chunks)


def _parse_record(member: bytes) -> dict:
    if not member.startswith(b"WARC/"):
        raise ValueError("no WARC version line")
    fields, body = _parse_headers(member)
    length = int(fields["content-length"])
    block = body[:length]
    if length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError(f"the block does not end after its Content-Length of {length}")
    _verify_digest(block, fields.get("warc-block-digest"))

    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_headers(block) if is_http else ({}, block)
    declared = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared and _parse_digest(declared)[1]
    else:
        size = len(payload)
        digest = _verify_digest(payload, declared)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's header fields, keyed by lowercase name, and its body. The start line is skipped."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _parse_digest(labelled_digest: str) -> tuple[str, str]:
    """Parse a Base16 or Base32 digest into its algorithm and hexadecimal value."""
    label, _, value = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith("="):
        return algorithm, value.lower()
    return (
        algorithm,
        base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
    )


def _verify_digest(content: bytes, declared: str | None) -> str:
    algorithm, expected = _parse_digest(declared) if declared else ("sha256", None)
    actual = hashlib.new(algorithm, content).hexdigest()
    if expected not in (None, actual):
        raise ValueError(f"the content does not have the digest {declared}")
    return actual


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
