import gzip
import hashlib
from http.client import parse_headers
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayer.llm.jobs import archive_pages
from assayer.llm.warc import WarcArchive, coalesce_ranges
from tests.support import assert_rows_equal, frame, read_rows, records, collect_tuples

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, refers_to string"
)
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
LONG = "é" * 50
SHORT = "x" * 99
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40_000
ROWS = [
    (5, "http://example.com/5", LONG),
    (2, "http://example.com/2", LONG),
    (2, "http://example.com/2", LONG),
    (None, "http://example.com/", LONG),
    (5, None, SHORT),
    (6, "http://example.com/é\r\nPage-ID: 9", SHORT),
    (7, "", None),
    (8, None, ""),
    (None, None, TRICKY),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = frame(
        spark, [(*row, "mine", "mine") for row in ROWS], PAGES_SCHEMA
    ).coalesce(2)
    return WarcArchive.write(pages, f"{tmp_path_factory.mktemp('warc')}/with space")


def test_deduplicates_only_payloads_of_at_least_100_bytes(archive):
    actual = archive.read().select(
        "page_id", "payload_bytes", "record_type", "refers_to"
    )
    responses = [
        (2, 100),
        (2, 100),
        (5, 99),
        (6, 99),
        (7, 0),
        (8, 0),
        (None, len(TRICKY)),
    ]
    revisits = [(5, 100, "revisit", 2), (None, 100, "revisit", 2)]
    assert_rows_equal(
        actual, revisits + [(*row, "response", None) for row in responses]
    )


def test_pages_round_trip(archive):
    assert_rows_equal(
        archive.pages(), [(page_id, url, html or "") for page_id, url, html in ROWS]
    )


def test_selected_revisit_resolves_to_original_payload(archive):
    selected = archive.index().filter("url = 'http://example.com/5'")
    assert_rows_equal(archive.pages(selected), [(5, "http://example.com/5", LONG)])


def test_index_points_to_single_record_gzip_members(archive):
    for entry in records(archive.index()):
        data = Path(archive.path, "records", entry["file"]).read_bytes()
        headers, _, body = gzip.decompress(
            data[entry["offset"] :][: entry["length"]]
        ).partition(b"\r\n\r\n")
        assert headers.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert f"Content-Length: {len(body) - 4}" in headers.decode().split("\r\n")


def test_detects_corrupted_payload_and_ignores_unindexed_file(archive):
    selected = archive.index().filter("page_id = 6")
    [entry] = records(selected)
    member = Path(archive.path, "records", entry["file"]).read_bytes()[
        entry["offset"] :
    ][: entry["length"]]
    # Write a deliberately corrupted record to a file that is not in the index.
    corrupted = gzip.compress(
        gzip.decompress(member).replace(SHORT.encode(), b"y" * 99)
    )
    Path(archive.path, "records", "stray.warc.gz").write_bytes(corrupted)
    assert archive.read().count() == len(ROWS)
    bad_index = selected.withColumns(
        {
            "file": F.lit("stray.warc.gz"),
            "offset": F.lit(0),
            "length": F.lit(len(corrupted)),
        }
    )
    with pytest.raises(PySparkException, match="does not match its digest"):
        archive.read(bad_index).collect()


def test_coalesce_ranges_respects_max_gap_and_max_read():
    reads = coalesce_ranges(
        [(0, 10), (15, 20), (26, 30), (30, 76), (76, 77), (77, 500)],
        max_gap=5,
        max_read=50,
    )
    assert list(reads) == [
        [(0, 10), (15, 20)],
        [(26, 30), (30, 76)],
        [(76, 77)],
        [(77, 500)],
    ]


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        WarcArchive.write(frame(spark, [], PAGES_SCHEMA), f"{tmp_path}/warc").read(), []
    )


def test_job_matches_reference_and_sequential_file_reader(spark, data_root, tmp_path):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_rows(data_root / "sf0.01", "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(
        archive_pages(spark, str(data_root / "sf0.01"), str(tmp_path)), expected
    )

    actual = []
    for path in tmp_path.rglob("*.gz"):
        with gzip.open(path) as file:
            while file.readline() == b"WARC/1.1\r\n":
                headers = parse_headers(file)
                payload = file.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert file.read(4) == b"\r\n\r\n"
                actual.append(
                    (
                        int(headers["Page-ID"]),
                        hashlib.sha256(payload).hexdigest(),
                        headers["WARC-Type"],
                    )
                )
    empty_digest = hashlib.sha256().hexdigest()
    assert sorted(actual) == [
        (row[0], row[2] if row[4] is None else empty_digest, row[3]) for row in expected
    ]


def test_records_are_unchanged_when_revisits_exceed_broadcast_limit(
    spark, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", -1)
    fallback_archive = WarcArchive.write(
        frame(spark, ROWS, PAGES_SCHEMA).coalesce(2), f"{tmp_path}/archive"
    )
    assert_rows_equal(fallback_archive.read(), collect_tuples(archive.read()))
