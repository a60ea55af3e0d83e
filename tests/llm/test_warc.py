"""Lossless round-trip tests for writing, normalising and reading WARC archives."""

import gzip
from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest

from plantbook.llm import queries
from plantbook.llm.warc import (
    normalise_archives,
    extract_page_id,
    read_archives,
    read_index,
    write_archives,
)
from plantbook.llm.warc_records import format_record
from plantbook.specification import expected_sql
from tests.llm.support import pages, prose, table
from tests.support import assert_same_rows, records, run_sql, values

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    *[(page_id, f"http://example.com/{page_id}", LARGE) for page_id in range(-3, 30)],
    (40, None, None),
    (41, "", ""),
    (42, "http://example.com/é x\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (43, "u", SMALL),
    (44, "u", SMALL),
    (45, "u", prose(1, 400_000)),
]

THIRD_PARTY_RECORDS = [
    format_record(
        {"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:x:0>"}, b"software: none"
    ),
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\ncontent-length: 2\r\n\r\n\xff\0\r\n\r\n",
    format_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:" + "A" * 32},
        prose(2, 5_000).encode(),
    ),
]


@pytest.mark.parametrize("rows", [ROWS, []], ids=len)
def test_archived_pages_match_reference_sql(strained, tmp_path, rows):
    pyarrow.parquet.write_table(
        pages(strained, rows).toArrow(), tmp_path / "pages.parquet"
    )
    result = queries.archived_pages(strained, str(tmp_path))
    assert_same_rows(
        result.toArrow(), run_sql(expected_sql("archived_pages"), str(tmp_path))
    )


def test_archived_pages_match_reference_sql_on_sample_data(spark, sample_folder):
    folder = sample_folder("sf0.01")
    assert_same_rows(
        queries.archived_pages(spark, folder).toArrow(),
        run_sql(expected_sql("archived_pages"), folder),
    )


def test_normalisation_is_lossless_and_writes_one_gzip_member_per_record(
    spark, tmp_path
):
    rows = [*ROWS, ROWS[0], (0, "u", "same id, other page"), (None, "u", LARGE)]
    archives = write_archives(
        pages(spark, rows),
        f"{tmp_path}/whole files",
        datetime(2025, 1, 1),
        archive_bytes=3_000,
    )
    report = records(normalise_archives(archives, f"{tmp_path}/split 100%"))
    index = read_index(spark, f"{tmp_path}/split 100%")

    assert len(report) > 3 and sum(archive["records"] for archive in report) == len(
        rows
    )
    locations = values(index, "path", "offset", "length")
    for archive in report:
        source, output = (
            Path(archive[key].removeprefix("file:")).read_bytes()
            for key in ("source", "path")
        )
        members = [
            output[offset : offset + length]
            for path, offset, length in locations
            if path == archive["path"]
        ]
        assert b"".join(members) == output and len(members) == archive["records"]
        assert b"".join(map(gzip.decompress, members)) == gzip.decompress(source)

    responses = read_archives(index.filter("record_type = 'response'")).withColumn(
        "page_id", extract_page_id("record_id")
    )
    response_rows = [rows[-2], *ROWS[32:], rows[-1]]
    expected = [
        (page_id, (html or "").encode(), True) for page_id, _, html in response_rows
    ]
    assert values(responses, "page_id", "payload", "is_intact") == expected


def test_normalisation_handles_third_party_and_corrupt_archives(spark, tmp_path):
    uncompressed = b"".join(THIRD_PARTY_RECORDS)
    # The corrupt archives are synthetic test data.
    archives = {
        "whole.warc.gz": (gzip.compress(uncompressed), 3, False),
        "members.warc.gz": (
            b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
            3,
            False,
        ),
        "plain.warc": (uncompressed, 3, False),
        "empty.warc.gz": (b"", 0, False),
        "cut.warc.gz": (gzip.compress(uncompressed)[:-2_000], 2, True),
        "noise.warc": (THIRD_PARTY_RECORDS[0] + b"noise", 1, True),
        "boastful.warc": (
            b"WARC/1.1\r\nContent-Length: 999999999999999\r\n\r\nshort",
            0,
            True,
        ),
    }
    for name, (content, *_) in archives.items():
        (tmp_path / name).write_bytes(content)
    paths_df = table(
        spark,
        "path string",
        [(f"{tmp_path}/{name}",) for name in [*archives, "plain.warc"]] + [(None,)],
    )

    expected = sorted(
        (f"{tmp_path}/{name}", *outcome) for name, (_, *outcome) in archives.items()
    )
    for _ in range(2):
        report_df = normalise_archives(paths_df, f"{tmp_path}/out")
        assert values(report_df, "source", "records", "problem IS NOT NULL") == expected
    records_df = read_archives(read_index(spark, f"{tmp_path}/out"))
    assert (
        values(records_df.filter("record_id = '<urn:x:1>'"), "payload")
        == [b"\xff\0"] * 4
    )
    assert values(records_df, "is_intact") == [False] * 3 + [None] * 9
