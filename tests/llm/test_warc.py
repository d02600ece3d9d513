"""Test WARC round trips, third-party archives, predicate pushdown and the file commit protocol."""

import gzip
import io

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tests.comparing import assert_rows
from tests.llm import corpus
from tillworks.llm.warc import archive, records, source
from tillworks.runtime import materialize


def make_external_record(record_type: str, uri: str | None, block: bytes) -> bytes:
    """Build a synthetic WARC record as a third-party writer might format it."""
    uri_header = f"warc-target-uri: {uri}\r\n" if uri else ""
    content_type = (
        "application/http;\r\n msgtype=response"
        if record_type == "response"
        else "text/plain"
    )
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{uri_header}Content-Type: {content_type}\r\n"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n"
EXTERNAL_RECORDS = [
    make_external_record("warcinfo", None, b"WARC/1.0\r\n\r\n"),
    make_external_record("response", "http://a.example/", CHUNKED_RESPONSE),
    make_external_record("resource", "http://b.example/", b""),
]


@pytest.mark.background
def test_pages_round_trip_through_standard_gzip_files(spark, odd_corpus, tmp_path):
    pages = spark.read.parquet(f"{odd_corpus}/pages.parquet")
    output_dir = tmp_path / "a b"
    archive.write_pages(
        corpus.with_conflicting_columns(pages), str(output_dir), file_bytes=2000
    )
    expected = [
        (page_id, html or "")
        for page_id, _, html in corpus.make_edge_case_tables()["pages"]
    ]
    assert_rows(
        archive.read_pages(spark, str(output_dir)).select("page_id", "html"), expected
    )

    contents = [gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()]
    assert len(contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: re") for content in contents
    )
    assert b"".join(contents).count("é".encode() * 500) == 1


@pytest.mark.background
def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    warc_df = archive.read_records(
        spark, str(tmp_path), ("record_type", "target_uri", "content_length", "payload")
    )
    materialized_df = materialize(warc_df)
    assert_rows(
        materialized_df.select("payload"),
        [(b"WARC/1.0\r\n\r\n",), (b"abc",), (b"",)] * 3,
    )
    for condition in (
        "record_type IN ('response', 'warcinfo') AND content_length > 12",
        "NOT startswith(target_uri, 'http://a')",
        "target_uri IS NULL OR length(payload) = 3",
        "true",
    ):
        assert_rows(
            warc_df.filter(condition), materialized_df.filter(condition).collect()
        )


def test_filtered_and_pruned_blocks_are_not_decompressed(tmp_path):
    skipped_record = records.pack(
        {"WARC-Type": "resource"}, corpus.generate_text(1, 100_000).encode()
    )
    # Deliberately corrupt the end of the first record so that decompressing its block would fail.
    corrupted = skipped_record[:-999] + b"\xff" * 999
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + records.pack({"WARC-Type": "metadata"}, b"x")
    )

    def read_column(field: StructField, *predicates: api.Filter) -> list:
        reader = source.WarcReader(str(tmp_path), StructType([field]), 1)
        assert reader.pushFilters([*predicates, api.IsNull(("payload",))]) == [
            api.IsNull(("payload",))
        ]
        return [
            value
            for part in reader.partitions()
            for batch in reader.read(part)
            for value in batch[0].to_pylist()
        ]

    assert read_column(
        StructField("payload", BinaryType()), api.EqualTo(("record_type",), "metadata")
    ) == [b"x"]
    assert read_column(StructField("record_type", StringType())) == [
        "resource",
        "metadata",
    ]


def test_small_files_share_a_partition(tmp_path):
    for name, size in {
        "a.warc": 250,
        "b.warc.gz": 60,
        "c.warc": 40,
        "d.warc": 1,
        "notes.txt": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = source.WarcReader(str(tmp_path), StructType(), 100).partitions()
    assert [len(partition.value) for partition in partitions] == [1, 2, 1]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        EXTERNAL_RECORDS[1][:-10],
        records.pack({}, b"block")[:-1],
        b"WARC/1.1\r\n\r\n",
    ],
)
def test_corrupt_file_raises_warc_error(content):
    with pytest.raises(records.WarcError):
        list(records.scan_records(io.BytesIO(content)))


def test_publishes_only_committed_task_attempt(tmp_path):
    headers = pa.array([[("WARC-Type", "resource")]], pa.map_(pa.string(), pa.string()))
    writer = source.WarcWriter(str(tmp_path), 1000)
    batch = pa.record_batch({"headers": headers, "block": [b"x"]})
    _, aborted, committed = (writer.write(iter([batch])) for _ in range(3))
    assert not list(tmp_path.glob("*.warc.gz"))
    writer.abort([aborted, None])
    writer.commit([committed])
    assert [path.name for path in tmp_path.glob("*.warc.gz")] == committed.names
