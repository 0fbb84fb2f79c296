"""Read and write WARC archives. Each archive is streamed record by record in a single task.

Tasks open archives through Arrow's file systems, which support local and mounted directories, HDFS,
S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.llm.texts import iter_chunks, id_sort_key, encode_utf8
from namesift.llm.warc_format import Record, WarcError, compress_record, read_records
from namesift.operators.joins import Lookup
from namesift.sources.tables import literal_path
from namesift.workspace import hadoop_path, reliable_checkpoint

ARCHIVE_BYTES = 2**27

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

PAGE_ID_HEADER = "Page-ID"

# Standard WARC profile for a revisit that refers to a payload with an identical digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**23
_RECORD = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file in directories matching `pattern`."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.option("recursiveFileLookup", "true").load(pattern).select("path")


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed in the `path` column into one row per record, verifying digests.

    The columns are `archive`, `offset` (of the record's gzip member), `record_type`, `record_id`,
    `url`, `headers` (keyed by lowercase name), `payload` and `error`. A corrupt record fails the
    job if `strict`; otherwise it is returned with an `error` and no payload, and reading continues.
    Empty archives and null paths produce no rows, and duplicate paths are read only once.
    """
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The path list is tiny but each path is expensive to read, so partitions must not be coalesced.
    paths = archives.select("path").dropna().distinct().repartition(num_partitions)
    return paths.mapInArrow(
        partial(_read_archives, strict=strict), from_arrow_schema(_RECORD)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to a new directory and return the `path` of each archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: pages with the smallest id (nulls last) are written as
    responses and the rest as revisits, so duplicate rows produce duplicate records. A null URL is
    written as `about:blank`. Each page is one record regardless of size, extra columns are ignored,
    and empty input produces no archives.

    The archive list is also saved as `manifest.parquet`. It includes only committed task attempts,
    so it remains correct even if a lost executor leaves an orphaned archive.
    """
    # Fully qualify the path. Without a scheme, tasks would treat it as local to their executor.
    folder = hadoop_path(pages.sparkSession, folder)[1].toString()
    df = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    capture_key = F.struct(id_sort_key("page_id").alias("page"), "url")
    by_digest = df.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    by_digest = by_digest.agg(
        F.min(capture_key).alias("first"), F.count("*").alias("pages")
    )
    df = Lookup(by_digest.where("pages > 1").drop("pages"), ["digest"]).attach_sparse(
        df
    )
    original = F.struct(F.col("first.page.id").alias("page_id"), "first.url")
    original = F.when(F.col("first.page") < id_sort_key("page_id"), original)

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archives, folder=folder, date=date, archive_bytes=archive_bytes
    )
    archives = (
        df.withColumn("original", original)
        .drop("first")
        .mapInArrow(write_partition, "path string")
    )
    manifest_path = f"{folder}/manifest.parquet"
    archives.write.parquet(manifest_path)
    return pages.sparkSession.read.schema(archives.schema).parquet(
        literal_path(manifest_path)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index the response and revisit records, resolving each revisit to its original payload.

    The columns are `page_id`, `payload_bytes` and `payload_digest` (hex SHA-256) of the full
    payload, `record_type`, `refers_to` (the original page id, for a revisit) and `url`. If a
    revisit's response is missing from `records`, the columns derived from that response are null.
    """
    is_revisit = F.col("record_type") == "revisit"
    response_id = F.when(is_revisit, F.col("headers")["warc-refers-to"])
    captures = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        response_id.otherwise(F.col("record_id")).alias("response_id"),
        "record_type",
        "url",
    )
    captures = reliable_checkpoint(captures)
    responses = captures.where(~is_revisit)
    revisits = captures.where(is_revisit)

    referenced_ids = Lookup(revisits.select("response_id").distinct(), ["response_id"])
    metadata = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    originals = (
        referenced_ids.attach(responses, "inner").groupBy("response_id").agg(metadata)
    )
    revisits = Lookup(originals, ["response_id"]).attach(revisits)

    def select_index_columns(
        df: DataFrame, prefix: str, refers_to: Column
    ) -> DataFrame:
        payload_cols = f"{prefix}payload_bytes", f"{prefix}payload_digest"
        return df.select(
            "page_id", *payload_cols, "record_type", refers_to.alias("refers_to"), "url"
        )

    return select_index_columns(responses, "", F.lit(None).cast("long")).union(
        select_index_columns(revisits, "response.", F.col("response.page_id"))
    )


def _read_archives(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = _resolve_filesystem(path)
        with file_system.open_input_file(fs_path) as archive:
            for record in read_records(archive):
                if strict and record.error:
                    raise WarcError(f"{path}, offset {record.offset}: {record.error}")
                rows.append(_record_to_row(path, record))
                buffered_bytes += (
                    len(record.payload or b"")
                    + sum(map(len, record.headers.values()))
                    + 1024
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_RECORD))
                    )
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD)))


def _record_to_row(path: str, record: Record) -> tuple:
    header_values = map(
        record.headers.get, ("warc-type", "warc-record-id", "warc-target-uri")
    )
    return (
        path,
        record.offset,
        *header_values,
        record.headers,
        record.payload,
        record.error,
    )


def _write_archives(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _build_page_record(page, date)
        for batch in batches
        for chunk in iter_chunks(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    file_system, directory = _resolve_filesystem(folder)
    for first_member in members:
        # Names are unique per task attempt, and an archive gets its final name only once complete.
        name = f"{uuid.uuid4().hex}.warc.gz"
        file_system.create_dir(directory)
        with file_system.open_output_stream(
            f"{directory}/{name}.open", None, 2**20
        ) as archive:
            bytes_written = archive.write(first_member)
            while bytes_written < archive_bytes and (member := next(members, None)):
                bytes_written += archive.write(member)
        file_system.move(f"{directory}/{name}.open", f"{directory}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = str(page["page_id"])
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest, date)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    body = b"" if original else page["payload"]
    return compress_record(headers, _HTTP_HEAD % len(page["payload"]) + body)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a response not yet written."""
    id_hash = hashlib.sha256(
        repr((page["page_id"], page["url"], digest, date)).encode()
    ).digest()
    return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
