import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from lodgelake.llm import queries
from lodgelake.llm.warc import read_archives, resolve_revisits, write_archives
from lodgelake.llm.warc_format import gzip_record, read_records, sha1_digest

SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(1).randbytes(100_000)


def make_gzip_record(payload, declared_digest=None):
    return gzip_record(
        {
            "WARC-Type": "resource",
            "WARC-Payload-Digest": declared_digest or sha1_digest(payload),
        },
        payload,
        6,
    )


def replace_in_record(record, old, new):
    return gzip.compress(gzip.decompress(record).replace(old, new))


def test_records_are_framed_by_length_and_located_by_offset():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        RANDOM_BYTES,
        make_gzip_record(b"inner"),
    ]
    members = [make_gzip_record(payload) for payload in payloads]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive), 1 << 20))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", payload) for payload in payloads
    ]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == members


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    ("status", "damaged"),
    [
        (
            "bad_block_digest",
            replace_in_record(make_gzip_record(b"hello"), b"hello", b"jello"),
        ),
        ("bad_payload_digest", make_gzip_record(b"hello", sha1_digest(b"other"))),
        (
            "ok",
            make_gzip_record(
                b"hello", "SHA-256:" + hashlib.sha256(b"hello").hexdigest()
            ),
        ),
        (
            "bad_framing",
            replace_in_record(make_gzip_record(b"hello"), b"Length: 5", b"Length: 4"),
        ),
        ("bad_framing", gzip.compress(b"no record")),
        (
            "corrupt_gzip",
            make_gzip_record(RANDOM_BYTES)[:500]
            + b"damage"
            + make_gzip_record(RANDOM_BYTES)[506:],
        ),
        ("corrupt_gzip", b"not gzip"),
        ("too_large", make_gzip_record(b"x" * 300_000)),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_other_records(status, damaged):
    records = read_records(
        io.BytesIO(
            make_gzip_record(b"before")
            + damaged
            + make_gzip_record(b"after")
            + make_gzip_record(RANDOM_BYTES)[:-9]
        ),
        200_000,
    )
    assert [record.status for record in records] == ["ok", status, "ok", "truncated"]


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_page = "<p>é😀</p>\r\n\r\n" * 400_000
    rows = [
        (3, "http://a/", "same"),
        (1, "http://b/\r\nX: é", "same"),
        (None, "c", "same"),
        (1, "http://b/", "same"),
    ]
    rows += [
        (4, None, None),
        (5, "", ""),
        (6, "d", long_page),
        (7, "e", "ab"),
        (8, "f", "ab"),
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("id", "payload", "original")}
    )
    output_dir = str(tmp_path / "with blank")
    assert write_archives(
        pages_df,
        output_dir,
        min_revisit_bytes=3,
        captured_at=datetime(2019, 5, 1, tzinfo=UTC),
    ) == len(rows)

    records = resolve_revisits(
        read_archives(spark, output_dir), "page_id", "payload"
    ).collect()
    assert {(row.status, row.headers["warc-date"]) for row in records} == {
        ("ok", "2019-05-01T00:00:00Z")
    }
    restored = Counter(
        (row.page_id, (row.original or row).payload.decode()) for row in records
    )
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        (row.page_id, row.original.page_id)
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == {(3, 1), (None, 1)}
    assert {"http://b/%0D%0AX:%20%C3%A9", "about:blank"} < {row.url for row in records}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_round_trip_reports_full_payloads_for_revisits(spark, tmp_path):
    rows = [(2, "a", "é"), (1, "b", "é"), (4, "c", None), (3, "d", ""), (5, "e", "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    digests = {
        text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("é", "", "x")
    }
    assert sorted(
        row[:5] for row in queries.archive_round_trip(spark, str(tmp_path)).collect()
    ) == [
        (1, 2, digests["é"], "response", None),
        (2, 2, digests["é"], "revisit", 1),
        (3, 0, digests[""], "response", None),
        (4, 0, digests[""], "revisit", 3),
        (5, 1, digests["x"], "response", None),
    ]
