"""Write web pages to WARC archives with payload deduplication, and read archives back with digest verification.

Tasks stream the files directly, so memory use depends on record size rather than archive size.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelake.functions.columns import column
from lodgelake.llm.shared_files import opened, published
from lodgelake.llm.tasks import ship_library, steps, text_or_empty
from lodgelake.llm.warc_format import gzip_record, read_records, sha1_digest
from lodgelake.sources.storage import Storage

# The standard WARC profile for a revisit record with a duplicate payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_RECORD_SCHEMA = "file string, offset long, length long, status string, headers map<string, string>, payload binary"
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per row to a new shared folder, one file per task, and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Among rows with an identical payload of at least
    `min_revisit_bytes`, the row with the smallest integer id becomes a response record and the rest become revisit
    records. All rows with that id are responses. A row with a null id is a response only if no row with an id has the
    same payload. A null URL becomes `about:blank`. Other columns are ignored. The id is stored in the `Page-ID`
    header, and `level` is the gzip compression level.
    """
    storage = Storage(pages.sparkSession, folder)
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(folder)
    folder, date = (
        storage.qualified(folder),
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        count = 0
        with published(
            f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as stream:
            for batch in chain([first_batch], batches):
                for row in batch.to_pylist():
                    stream.write(_build_record(**row, date=date, level=level))
                count += len(batch)
        yield pa.record_batch({"records": [count]})

    payload = text_or_empty(html).cast("binary")
    df = pages.select(
        column(id).cast("bigint").alias("id"),
        text_or_empty(url).alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    with steps(pages.sparkSession, "warc") as step:
        by_content = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
        originals = step(
            by_content.agg(
                F.min("id").alias("original"), F.count("*").alias("rows")
            ).where("rows > 1")
        )
        records = df.join(originals, "content", "left").select(
            "id", "url", "payload", "original"
        )
        return (
            records.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read a folder's `*.warc.gz` files, one row per gzip member. The result is empty if none match.

    Columns: `file`; `offset`, `length`, `status`, `headers` and `payload` as in `warc_format.Record`; and the header
    values `record_type`, `record_id`, `refers_to`, `url`, `payload_digest` and `page_id`. Corrupt data and records
    larger than `max_record_bytes` do not fail the job; they produce rows with a status other than `ok`.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(opened(file), _BATCH_BYTES) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append({"file": file, **record._asdict()})
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark lists the files and assigns them to tasks by size. The content column is never read.
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    header_cols = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "refers_to": "warc-refers-to",
        "url": "warc-target-uri",
        "payload_digest": "warc-payload-digest",
        "page_id": "page-id",
    }
    records = files.mapInArrow(read_partition, _RECORD_SCHEMA)
    records = records.withColumns(
        {name: try_element_at("headers", lit(key)) for name, key in header_cols.items()}
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, *fields: str) -> DataFrame:
    """Add an `original` struct with `fields` from the response each revisit refers to; null for other rows.

    This scans `records` twice, so materialize it first.
    """
    responses = records.where("record_type = 'response' AND status = 'ok'").groupBy(
        col("record_id").alias("target")
    )
    originals = responses.agg(F.min(struct(*fields)).alias("original"))
    # Give non-revisit rows their own non-matching join keys to avoid skew from nulls landing in one partition.
    join_key = coalesce("refers_to", concat(lit("not "), "record_id"))
    return (
        records.drop("original")
        .withColumn("target", join_key)
        .join(originals, "target", "left")
        .drop("target")
    )


def _build_record(
    id: int | None,
    url: str,
    payload: bytes,
    original: int | None,
    date: str,
    level: int,
) -> bytes:
    digest = sha1_digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if id is not None:
        headers["Page-ID"] = str(id)
    if original in (None, id):
        return gzip_record(headers, http_header + payload, level)
    headers["WARC-Type"], headers["WARC-Profile"] = (
        "revisit",
        _IDENTICAL_PAYLOAD_PROFILE,
    )
    headers["WARC-Refers-To"] = _record_id(original, digest, date)
    return gzip_record(headers, http_header, level)


def _record_id(id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{id} {digest} {date}').urn}>"
