"""Tests that WARC archives round-trip and that normalised files and their indexes work with standard readers."""

import gzip
import json
from pathlib import Path

import pytest

from marketflow.llm import queries, queries_sql, warc
from tests.llm.support import run_corpus_sql, table, write_corpus
from tests.support import assert_same_rows

LARGE, SMALL = "é" * 500, "x" * 999
NESTED_WARC_PAYLOAD = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 40


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n http://a.example/\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    htmls = [
        LARGE,
        LARGE,
        None,
        "",
        SMALL,
        SMALL,
        NESTED_WARC_PAYLOAD,
        NESTED_WARC_PAYLOAD,
        "y" * 3_000_000,
        LARGE,
    ]
    urls = [
        None,
        "http://a.example/\r\nContent-Length: 0\r\n\r\n",
        "http://ü.example/a b",
        "",
    ]
    folder = write_corpus(
        tmp_path, pages=[(n - 3, urls[n % 4], html) for n, html in enumerate(htmls)]
    )
    metadata_df = queries.archive_pages(spark, folder)
    assert metadata_df.filter("record_type = 'revisit'").count() == 3
    assert_same_rows(metadata_df, run_corpus_sql(folder, queries_sql.ARCHIVED_PAGES))


def test_duplicate_rows_and_null_ids_each_produce_a_record(spark, tmp_path):
    rows = [
        (2, "u", LARGE),
        (2, "u", LARGE),
        (1, "u", LARGE),
        (1, "u", LARGE),
        (None, None, LARGE),
    ]
    table(spark, "pages", rows).write.parquet(str(tmp_path / "pages.parquet"))
    metadata_df = queries.archive_pages(spark, str(tmp_path)).drop("payload_digest")
    expected = [(2, 1000, "response", None), (1, 1000, "revisit", 2)] * 2 + [
        (None, 1000, "revisit", 2)
    ]
    assert_same_rows(metadata_df, expected)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        record("warcinfo", b""),
        record("resource", NESTED_WARC_PAYLOAD.encode()),
        record("resource", bytes(3 * 2**20)),
    ]
    source = tmp_path / "crawl.warc.gz"
    output_dir = str(tmp_path / "out")
    source.write_bytes(gzip.compress(b"".join(records)))
    paths = spark.createDataFrame(
        [(str(source),), (str(source),), (None,)], "path string"
    )
    (result,) = warc.normalise_archives(paths, output_dir).collect()
    with pytest.raises(FileExistsError):
        warc.normalise_archives(paths, output_dir)
    assert len(list(Path(output_dir).iterdir())) == 2
    content = Path(result.path).read_bytes()
    index = map(json.loads, Path(f"{result.path}.index").read_text().splitlines())
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records
    assert (result.records, result.bytes, gzip.decompress(content)) == (
        3,
        len(content),
        b"".join(records),
    )

    resources_df = warc.read_records(
        warc.read_index(spark, output_dir).filter("record_type = 'resource'"),
        output_dir,
        split_bytes=1,
    )
    assert sorted(bytes(row.payload) for row in resources_df.collect()) == [
        bytes(3 * 2**20),
        NESTED_WARC_PAYLOAD.encode(),
    ]


# These archives are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record("resource", b"abcdefghij")[:-8]),
        gzip.compress(b"hello\n"),
        gzip.compress(b"")[:-3],
    ],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        warc.normalise_archives(
            spark.createDataFrame([(f"{tmp_path}/bad.warc.gz",)], ["path"]),
            f"{tmp_path}/out",
        )
    assert not list((tmp_path / "out").iterdir())
