"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record ID to its
bundle, frame and offset within the frame. Each task attempt streams to uniquely named bundles, and Spark commits the
index. All reads go through the index, so orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import re
import string
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.batches import limit_arrow_batch_size
from holdfast.llm.seekable import FrameReader, FrameWriter
from holdfast.operators.joins import broadcast_if_small, skew_aware_join
from holdfast.runtime import materialize
from holdfast.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FRAMES_PER_TASK = 512
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive write options. Smaller frames make lookups cheaper but reduce the compression ratio."""

    collection: str = "pages"
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    min_revisit_bytes: int = 1000
    frame_bytes: int = 256 * 1024
    bundle_bytes: int = 1024**3
    level: int = 3


def to_record_id(page_id: Column, collection: str = ArchiveConfig.collection) -> Column:
    """Build the WARC record ID for a page."""
    return F.concat_ws(
        ":",
        F.lit(f"urn:holdfast:{quote(collection, safe='')}:page"),
        page_id.cast("string"),
    )


def to_page_id(record_id: Column) -> Column:
    """Extract the page ID from a WARC record ID."""
    return F.substring_index(record_id, ":", -1).try_cast("long")


def write_archive(
    pages_df: DataFrame, archive_dir: str, packing: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest ID is stored as a response, and the others as revisit records that refer to it and have no payload.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URI characters are
    percent-encoded. A page with a null ID is always a response. Duplicate rows produce duplicate records. Records are
    never split, so a large page produces a large frame. Empty input writes an empty archive. Other columns are ignored.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("bytes"),
        F.sha1(payload).alias("digest"),
        # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    revisits_df = _find_duplicate_payloads(
        hashed_df.drop("payload").where(F.col("bytes") >= packing.min_revisit_bytes)
    )
    join_keys = ["page_id", "content"]
    responses_df = hashed_df.join(
        broadcast_if_small(revisits_df.select(*join_keys)), join_keys, "left_anti"
    )
    records_df = responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        to_record_id(F.col("page_id"), packing.collection).alias("record_id"),
        F.when(
            F.isnotnull("original"), to_record_id(F.col("original"), packing.collection)
        ).alias("refers_to"),
        "url",
        "bytes",
        "digest",
        "payload",
    )
    write_partition = partial(
        _write_bundles,
        files.qualify_path(pages_df.sparkSession, f"{archive_dir}/bundles"),
        packing,
    )
    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index, which maps each ``record_id`` to its ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records in an archive. Frames are range-partitioned, so large bundles are read in parallel.

    A revisit record has a null ``payload`` and its response's ID in ``refers_to``. ``stated_bytes`` and
    ``stated_digest`` (hex SHA-1) are the size and digest of the full payload as declared in the record's headers.
    """
    frames_df = read_index(spark, archive_dir).where(F.col("offset") == 0)
    return _read_frame_ranges(
        frames_df.withColumn("length", F.lit(None).cast("long")), archive_dir
    )


def fetch_records(ids_df: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records listed in ``ids_df.record_id``, decompressing only their frames. Unknown IDs are ignored."""
    locations_df = read_index(ids_df.sparkSession, archive_dir).join(
        ids_df.select("record_id"), "record_id", "left_semi"
    )
    return _read_frame_ranges(materialize(locations_df), archive_dir)


def _find_duplicate_payloads(digests_df: DataFrame) -> DataFrame:
    """Return pages that share a payload with a higher-ID page, with the highest such ID as ``original``."""
    digests_df = materialize(digests_df)
    groups_df = digests_df.groupBy("content").agg(
        F.max("page_id").alias("original"), F.count("*").alias("rows")
    )
    duplicate_groups_df = materialize(groups_df.where(F.col("rows") > 1))
    duplicates_df = skew_aware_join(
        digests_df,
        duplicate_groups_df.drop("rows"),
        "content",
        row_counts=duplicate_groups_df,
    )
    return materialize(duplicates_df.where(F.col("page_id") < F.col("original")))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _encode_record(
    record_type: str,
    record_id: str,
    fields: dict[str, object],
    block: bytes,
    packing: ArchiveConfig,
) -> bytes:
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": f"{packing.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", required_fields | fields) + block + _BLANK_LINE


def _encode_warcinfo_record(bundle: str, packing: ArchiveConfig) -> bytes:
    fields = {"WARC-Filename": bundle, "Content-Type": "application/warc-fields"}
    block = b"software: holdfast\r\nformat: WARC File Format 1.1\r\n"
    return _encode_record("warcinfo", uuid.uuid4().urn, fields, block, packing)


def _encode_page_record(page: dict, packing: ArchiveConfig) -> bytes:
    fields = {
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["bytes"]},
    )
    if page["refers_to"] is None:
        return _encode_record(
            "response",
            page["record_id"],
            fields,
            http_header + page["payload"],
            packing,
        )
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{page['refers_to']}>",
    }
    return _encode_record("revisit", page["record_id"], fields, http_header, packing)


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(offset, chunk_size).to_pylist()


def _pack_frames(
    pages: Iterable[dict], packing: ArchiveConfig
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Pack records into frames, yielding each frame's content and the index entries for its records."""
    content, index_entries = bytearray(), []
    for page in pages:
        record = _encode_page_record(page, packing)
        index_entries.append(
            {
                "record_id": page["record_id"],
                "offset": len(content),
                "length": len(record),
            }
        )
        content += record
        if len(content) >= packing.frame_bytes:
            yield content, index_entries
            content, index_entries = bytearray(), []
    if index_entries:
        yield content, index_entries


def _write_bundles(
    uri: str, packing: ArchiveConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, bundle_dir = _resolve_filesystem(uri)
    frames = _pack_frames(_iter_rows(batches), packing)
    frame = next(frames, None)
    while frame:
        filesystem.create_dir(bundle_dir)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as stream:
            writer = FrameWriter(stream, packing.level)
            writer.add(_encode_warcinfo_record(bundle, packing))
            has_capacity = True
            while frame and has_capacity:
                content, index_entries = frame
                location = {"bundle": bundle, "frame": writer.add(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in index_entries], _INDEX_SCHEMA
                )
                frame, has_capacity = (
                    next(frames, None),
                    stream.tell() < packing.bundle_bytes,
                )
            writer.finish()


def _read_frame_ranges(ranges_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records in the given byte ranges within frames. A null ``length`` reads to the end of the frame."""
    spark = ranges_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ranges_df.count() // FRAMES_PER_TASK
    )
    partitioned_df = ranges_df.drop("record_id").repartitionByRange(
        num_partitions, "bundle", "frame"
    )
    read_partition = partial(
        _read_bundles, files.qualify_path(spark, f"{archive_dir}/bundles")
    )
    return partitioned_df.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_bundles(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, bundle_dir = _resolve_filesystem(uri)
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundle_dir}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.content(frame_index)
                records = [
                    record
                    for entry in frame_entries
                    for record in _parse_records(
                        content, entry["offset"], entry["length"]
                    )
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_records(content: bytes, offset: int, length: int | None) -> Iterator[dict]:
    end = len(content) if length is None else offset + length
    while offset < end:
        warc_fields, block_start = _parse_header(content, offset)
        http_fields, payload_start = _parse_header(content, block_start)
        block_end = block_start + int(warc_fields["Content-Length"])
        is_response = warc_fields["WARC-Type"] == "response"
        yield {
            "record_id": warc_fields["WARC-Record-ID"].strip("<>"),
            "record_type": warc_fields["WARC-Type"],
            "url": warc_fields["WARC-Target-URI"],
            "refers_to": (
                None if is_response else warc_fields["WARC-Refers-To"].strip("<>")
            ),
            "stated_bytes": int(http_fields["Content-Length"]),
            "stated_digest": b32decode(
                warc_fields["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            "payload": content[payload_start:block_end] if is_response else None,
        }
        offset = block_end + len(_BLANK_LINE)
