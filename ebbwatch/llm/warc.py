"""Read and write WARC 1.1 archives as chunk tables to avoid holding whole records in memory.

Each record has one row per payload chunk, keyed by `record_id` and `chunk_no`. The writer
compresses chunks incrementally, with one gzip member per record. The reader streams the files back
into chunks, each with a running digest of the payload.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    greatest,
    isnull,
    least,
    length,
    lit,
    lpad,
    md5,
    posexplode,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.llm.batches import BATCH_BYTES, sized
from ebbwatch.llm.expressions import index_range
from ebbwatch.llm.files import create_file, open_file, to_uri
from ebbwatch.llm.scratch import get_shuffle_partitions
from ebbwatch.operators.skew import SkewAwareLookup
from ebbwatch.sources import storage
from ebbwatch.sources.tables import check_output_paths, require_input

CHUNK_BYTES = 2**16
FILE_BYTES = 2**30

# The profile that the WARC spec requires for a revisit record with a duplicate payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URL = "about:blank"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_MAX_HEADER_BYTES = 2**24
_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"


class ArchiveError(ValueError):
    """Raised when an archive or chunk table is malformed, truncated or corrupt."""


class Chunk(NamedTuple):
    """A row of a chunk table. All but the last three fields are record-level metadata.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, which
    do not store it. Digests are base32-encoded SHA-1. `running_digest` covers the data up to and
    including this chunk; the writer does not require it.
    """

    record_id: str
    record_type: str
    url: str | None
    date: str
    page_id: int | None
    refers_to_record: str | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    chunk_no: int
    data: bytes
    running_digest: str | None = None


_CHUNK_SCHEMA = """
    record_id string, record_type string, url string, date string, page_id bigint,
    refers_to_record string, refers_to bigint, payload_bytes bigint, payload_digest string,
    chunk_no int, data binary, running_digest string
"""


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Archive rows of `page_id`, `url` and `html` in a new `folder` and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisits of it. Null ids sort last, and rows with the
    same id, URL and payload produce identical records. Null HTML becomes an empty payload. A null
    URL is stored as `about:blank`, and spaces and control characters in URLs are percent-encoded.
    Empty input produces no archives. Only digests are shuffled, unless there are too many duplicate
    digests to broadcast.
    """
    records = _build_records(pages, min_revisit_bytes)
    stored_bytes = when(col("record_type") == "response", length("payload")).otherwise(
        0
    )
    chunk_offsets = index_range(greatest(stored_bytes, lit(1)), chunk_bytes)
    data = substring("payload", col("start") + 1, least(stored_bytes, lit(chunk_bytes)))
    chunks = records.select("*", posexplode(chunk_offsets).alias("chunk_no", "start"))
    return _write_archives(chunks.withColumn("data", data), folder)


def write_chunks(chunks: DataFrame, folder: str) -> DataFrame:
    """Archive response and revisit records from `Chunk` rows of any size and in any order.

    Duplicate chunks are dropped. A missing chunk raises `ArchiveError`.
    """
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return _write_archives(
        deduplicated.sortWithinPartitions("record_id", "chunk_no"), folder
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives in `folder` as `Chunk` rows. Each file is read by a single task.

    Reads the files listed in the manifest, or all `*.warc` and `*.warc.gz` files if there is none.
    A record with no payload yields one empty chunk. Declared SHA-1 digests are verified, and
    corrupt data raises `ArchiveError`.
    """
    require_input(spark, folder)
    if storage.exists(spark, f"{folder}/_manifest"):
        manifest = spark.read.parquet(f"{folder}/_manifest/*.parquet")
        paths = manifest.select(concat(lit(f"{to_uri(spark, folder)}/"), "file"))
    else:
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.{warc,warc.gz}"
        )
        paths = reader.load(folder).select("_metadata.file_path")
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    partitioned_paths = paths.toDF("path").repartition(get_shuffle_partitions(spark))
    return partitioned_paths.mapInArrow(
        partial(_read_files, to_arrow_schema(schema), chunk_bytes), schema
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build WARC records, deduplicating payloads by SHA-256 as SHA-1 collisions can be crafted."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = (
        pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
        .withColumn("payload_bytes", length("payload").cast("bigint"))
        .withColumn("content", sha2("payload", 256))
        .withColumn(
            "record_id", _uuid_urn(to_json(struct("page_id", "url", "content")))
        )
    )
    precedence = struct(isnull("page_id"), "page_id", "record_id")
    originals = (
        rows.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(precedence).alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = col("original.record_id") != col("record_id")
    fields = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "refers_to_record": when(is_revisit, col("original.record_id")),
        "refers_to": when(is_revisit, col("original.page_id")),
        "date": lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "payload_digest": _hex_to_base32(col("sha1")),
    }
    joined = SkewAwareLookup(originals, "content").join(rows, "left")
    return joined.withColumn("sha1", sha1("payload")).withColumns(fields)


def _uuid_urn(name: Column) -> Column:
    """Build a name-based UUID URN so that record ids are deterministic across task retries."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(digest: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    parts = (conv(substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31))
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(
        digits, f"0123456789{ascii_uppercase[:22]}", f"{ascii_uppercase}234567"
    )


def _write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the archives and manifest. A record's chunks must be consecutive in one partition."""
    spark = chunks.sparkSession
    check_output_paths(spark, folder, overwrite=False)
    write_partition = partial(_write_files, to_uri(spark, folder), FILE_BYTES)
    manifest = chunks.select(*Chunk._fields[:-1]).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/_manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/*.parquet")


def _write_files(
    folder: str, target_file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (zip(*batch.to_pydict().values()) for batch in sized(batches, "data"))
    chunks = (Chunk(*row) for row in chain.from_iterable(rows))
    for file_no, first_in_file in enumerate(chunks):
        file_name = f"part-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz"
        with create_file(f"{folder}/{file_name}") as file:
            for n_records, first_in_record in enumerate(
                chain([first_in_file], chunks), 1
            ):
                _write_record(file, first_in_record, chunks)
                if (n_bytes := file.tell()) >= target_file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _write_record(
    file: BinaryIO, first: Chunk, remaining_chunks: Iterator[Chunk]
) -> None:
    stored_bytes = 0 if first.record_type == "revisit" else first.payload_bytes
    compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
    file.write(compressor.compress(_encode_record_headers(first, stored_bytes)))
    digest, bytes_written = hashlib.sha1(), 0
    for chunk_no, chunk in enumerate(chain([first], remaining_chunks)):
        if (chunk.record_id, chunk.chunk_no) != (first.record_id, chunk_no):
            raise ArchiveError(f"Record {first.record_id} lacks its chunk {chunk_no}.")
        file.write(compressor.compress(chunk.data))
        digest.update(chunk.data)
        bytes_written += len(chunk.data)
        if bytes_written >= stored_bytes:
            break
    if bytes_written != stored_bytes:
        raise ArchiveError(
            f"Record {first.record_id} has {bytes_written} of {stored_bytes} bytes."
        )
    _verify_payload_digest(first, _base32_digest(digest))
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _encode_record_headers(record: Chunk, stored_bytes: int) -> bytes:
    """Encode the WARC and HTTP headers that precede a payload."""
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record.payload_bytes,
        },
    )
    url = _UNSAFE_URL_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), record.url or _UNKNOWN_URL
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": record.payload_digest
        and f"sha1:{record.payload_digest}",
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == "revisit" else None
        ),
        "WARC-Refers-To": record.refers_to_record,
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    return _encode_header("WARC/1.1", fields) + http_header


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _read_files(
    schema: pa.Schema, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file
            )
            chunks = _read_records(io.BufferedReader(stream, 2**18), chunk_bytes)
            try:
                for rows in _batch_chunks(chunks):
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ArchiveError(f"Archive {path} is damaged: {error}") from error


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    rows, estimated_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        estimated_bytes += len(chunk.data) + 512
        if estimated_bytes >= BATCH_BYTES:
            yield rows
            rows, estimated_bytes = [], 0
    if rows:
        yield rows


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_payload(stream, *_read_record_headers(stream), chunk_bytes)
        elif line.strip():
            raise ArchiveError("A record does not start with a WARC version.")


def _read_record_headers(stream: BinaryIO) -> tuple[Chunk, int]:
    """Parse a record's headers and return its metadata and stored payload size in bytes."""
    fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdigit():
        raise ArchiveError("A record does not tell its length.")
    stored_bytes = int(fields["content-length"])
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, http_header_bytes = _read_header_fields(
            stream, min(stored_bytes, _MAX_HEADER_BYTES)
        )
        stored_bytes -= http_header_bytes
    is_revisit = fields.get("warc-type") == "revisit"
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    record = Chunk(
        record_id=fields.get("warc-record-id"),
        record_type=fields.get("warc-type"),
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        page_id=_parse_optional_int(fields.get("page-id")),
        refers_to_record=fields.get("warc-refers-to"),
        refers_to=_parse_optional_int(fields.get("refers-to-page-id")),
        payload_bytes=(
            _parse_optional_int(http_fields.get("content-length"))
            if is_revisit
            else stored_bytes
        ),
        payload_digest=(
            digest.upper() if (algorithm.lower(), len(digest)) == ("sha1", 32) else None
        ),
        chunk_no=0,
        data=b"",
    )
    return record, stored_bytes


def _read_header_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line and return the fields, keyed by lowercase name, and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        if not (text := line.strip().decode(errors="replace")):
            break
        if line[0] in b" \t" and name:
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields, bytes_read


def _read_payload(
    stream: BinaryIO, record: Chunk, remaining_bytes: int, chunk_bytes: int
) -> Iterator[Chunk]:
    digest = hashlib.sha1()
    for chunk_no in count():
        data = stream.read(read_size := min(remaining_bytes, chunk_bytes))
        if len(data) < read_size:
            raise ArchiveError(f"Record {record.record_id} is cut off.")
        remaining_bytes -= read_size
        digest.update(data)
        chunk = record._replace(
            chunk_no=chunk_no, data=data, running_digest=_base32_digest(digest)
        )
        yield chunk
        if not remaining_bytes:
            return _verify_payload_digest(record, chunk.running_digest)


def _verify_payload_digest(record: Chunk, digest: str) -> None:
    if record.record_type != "revisit" and record.payload_digest not in (None, digest):
        raise ArchiveError(
            f"The payload of record {record.record_id} does not match its digest."
        )


def _base32_digest(digest: "hashlib._Hash") -> str:
    return base64.b32encode(digest.digest()).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
