"""Indexed WARC archives.

Tasks write each record as a separate gzip member and emit its offset, length, URL and digest. Spark commits those
rows as a Parquet index, so only files from successful task attempts belong to the archive. Readers filter the
index first, then fetch only the selected records in sorted, coalesced byte ranges.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayer.llm.batches import MEGABYTE
from assayer.llm.columns import text_or_empty
from assayer.llm.layout import sparse_join, salted_join
from assayer.llm.storage import (
    make_attempt_file_name,
    create_file,
    qualify_path,
    open_file,
)
from assayer.plans.lineage import materialize
from assayer.plans.sizing import get_shuffle_task_count
from assayer.sources.files import scratch_scope

MIN_REVISIT_BYTES = 100
# The WARC 1.1 profile for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])


@dataclass(frozen=True)
class WarcArchive:
    """A directory with WARC files under ``records`` and their index under ``index``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, pages_df: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
    ) -> Self:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive. Other columns are ignored.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is stored
        as a response and the rest as revisits. Null html becomes an empty payload, and payloads are never truncated.
        Duplicate rows each get a record, so rows that tie for the smallest id are all responses. A page with a null
        id can be a revisit but is never the target of one. A missing URL is written as ``about:blank``, and
        characters not allowed in a header are percent-encoded. Empty input produces an archive with an empty index.
        """
        spark = pages_df.sparkSession
        payload = text_or_empty("html").cast("binary")
        payloads_df = pages_df.select(
            F.col("page_id").cast("bigint"),
            "url",
            payload.alias("payload"),
            F.octet_length(payload).cast("bigint").alias("payload_bytes"),
            F.sha2(payload, 256).alias("payload_digest"),
        )
        # Wrap the join key in a struct so that null ids also match.
        join_key = F.struct("page_id", "payload_digest").alias("page")
        write_partition = partial(
            _write_records,
            qualify_path(spark, f"{path}/records"),
            uuid.uuid4(),
            datetime.now(UTC),
        )
        with scratch_scope(spark):
            revisits_df = _find_revisits(payloads_df, min_revisit_bytes).select(
                join_key, "refers_to"
            )
            joined_df = sparse_join(
                payloads_df.select("*", join_key), revisits_df, "page", 120, "left"
            )
            records_df = joined_df.select(*payloads_df.columns, "refers_to")
            records_df.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet(f"{path}/index")
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return one row per record, with its metadata and its ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the records for the given ``index`` rows (all by default). Every column is parsed from the WARC files.

        A revisit has a null ``payload``, but carries the size and digest of the original payload. A response that
        does not match its digest raises an error.
        """
        locations_df = (self.index() if index_df is None else index_df).select(
            "file", "offset", "length"
        )
        # Index rows are tiny compared to their records, so fix the partition count to stop Spark coalescing by size.
        partitioned_df = locations_df.repartitionByRange(
            get_shuffle_task_count(self.spark), "file", "offset"
        )
        read_partition = partial(
            _read_records, qualify_path(self.spark, f"{self.path}/records")
        )
        return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, index_df: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for index rows, resolving revisits. Each payload is read once."""
        requested_df = (self.index() if index_df is None else index_df).select(
            "page_id", "url", "payload_digest"
        )
        responses_df = (
            self.index()
            .where(F.col("record_type") == "response")
            .dropDuplicates(["payload_digest"])
        )
        matched_responses_df = materialize(
            responses_df.join(
                requested_df.select("payload_digest").distinct(), "payload_digest"
            )
        )
        payloads_df = self.read(matched_responses_df).select(
            "payload_digest", F.col("payload").cast("string").alias("html")
        )
        return salted_join(
            requested_df, payloads_df, "payload_digest", "page_id"
        ).select("page_id", "url", "html")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = 64 * 1024,
    max_read: int = 2 * MEGABYTE,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into reads of up to ``max_read`` bytes with gaps of at most ``max_gap``."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload and the original each ``refers_to``. Shuffles digests, not payloads."""
    digests_df = materialize(
        payloads_df.select("page_id", "payload_digest", "payload_bytes")
    )
    digests_df = digests_df.where(F.col("payload_bytes") >= min_bytes)
    originals_df = digests_df.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicate_digests_df = originals_df.where(
        (F.col("copies") > 1) & F.col("refers_to").isNotNull()
    )
    joined_df = salted_join(
        digests_df, duplicate_digests_df, "payload_digest", "page_id"
    )
    revisits_df = joined_df.where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return materialize(
        revisits_df.select("page_id", "payload_digest", "refers_to").distinct()
    )


def _write_records(
    folder: str,
    archive_id: uuid.UUID,
    date: datetime,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one file and yield their index rows."""
    batch = next(batches, None)
    if batch is None:
        return
    name = make_attempt_file_name(".warc.gz")
    offset = 0
    timestamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")
    with create_file(folder, name) as file:
        while batch is not None:
            pages = batch.to_pylist()
            for page in pages:
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                length = file.write(
                    zlib.compress(
                        _format_record(page, archive_id, timestamp),
                        _GZIP_LEVEL,
                        _GZIP_WBITS,
                    )
                )
                page.update(file=name, offset=offset, length=length)
                offset += length
            yield pa.RecordBatch.from_pylist(pages, _INDEX_SCHEMA)
            batch = next(batches, None)


def _format_record(page: dict, archive_id: uuid.UUID, timestamp: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return "<{}>".format(
            uuid.uuid5(archive_id, f"{page_id} {page['payload_digest']}").urn
        )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
    }
    if page["record_type"] == "response":
        block += page["payload"]
    else:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read records at sorted locations, with one request and one output batch per coalesced byte range."""
    locations = (location for batch in batches for location in batch.to_pylist())
    for name, file_locations in groupby(locations, itemgetter("file")):
        with open_file(folder, name) as file:
            for ranges in coalesce_ranges(
                (location["offset"], location["offset"] + location["length"])
                for location in file_locations
            ):
                base_offset = ranges[0][0]
                data = memoryview(
                    file.read_at(ranges[-1][1] - base_offset, base_offset)
                )
                raw_records = (
                    zlib.decompress(
                        data[start - base_offset : end - base_offset], _GZIP_WBITS
                    )
                    for start, end in ranges
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, raw_records)), _RECORD_SCHEMA
                )


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        "url": warc_headers["WARC-Target-URI"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "record_type": warc_headers["WARC-Type"],
        "refers_to": None if is_response else int(warc_headers["Refers-To-Page-ID"]),
        "payload": payload if is_response else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )
