import hashlib
import io
import random
import struct

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from holdfast.llm import jobs, warc
from holdfast.llm.seekable import FrameReader
from holdfast.runtime import create_small_df
from tests.llm.support import generate_text

PAGE_COLUMNS = "page_id long, url string, html string"
RNG = random.Random(1)
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", generate_text(RNG, 200))
        for page_id in range(40)
    ),
    *((page_id, "http://example.org/copy", AT_LIMIT) for page_id in (100, 102, 101)),
    *((page_id, "http://example.org/short", BELOW_LIMIT) for page_id in (110, 111)),
    (120, None, None),
    (121, "", ""),
    (
        122,
        "http://example.org/é a\r\nWARC-Type: forged",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀",
    ),
    (-5, "http://example.org/long", generate_text(RNG, 100_000)),
]
SMALL_FRAMES = warc.ArchiveConfig(frame_bytes=4000, bundle_bytes=6000)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    warc.write_archive(
        create_small_df(spark, PAGES, PAGE_COLUMNS).coalesce(1),
        str(archive_dir),
        SMALL_FRAMES,
    )
    return archive_dir


def test_payloads_round_trip_and_duplicates_refer_to_max_id(spark, archive):
    records_df = warc.read_archive(spark, str(archive)).withColumn(
        "page_id", warc.to_page_id(F.col("record_id"))
    )
    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert records_df.count() == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record = records_by_id[page_id]
        assert (record.stated_bytes, record.stated_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        if page_id in (100, 101):
            assert (record.record_type, record.refers_to, record.payload) == (
                "revisit",
                records_by_id[102].record_id,
                None,
            )
        else:
            assert (record.record_type, record.refers_to, record.payload) == (
                "response",
                None,
                payload,
            )
    assert records_by_id[120].url == records_by_id[121].url == "about:blank"
    assert (
        records_by_id[122].url
        == "http://example.org/%C3%A9%20a%0D%0AWARC-Type:%20forged"
    )


def test_seek_table_and_index_locate_records_without_archive_reader(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert (
        len({entry.bundle for entry in index}) > 2
        and max(entry.offset for entry in index) > 0
    )
    for entry in index:
        data = (archive / "bundles" / entry.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9]))
        start = sum(
            compressed_size for compressed_size, _ in frame_sizes[: entry.frame]
        )
        content = zstandard.decompress(
            data[start : start + frame_sizes[entry.frame][0]]
        )
        record = content[entry.offset : entry.offset + entry.length]
        assert magic == 0x8F92EAB1 and len(content) == frame_sizes[entry.frame][1]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: <{entry.record_id}>".encode() in record
        )


def test_standard_zstd_reader_decompresses_bundles_to_warc(archive):
    for bundle in (archive / "bundles").iterdir():
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(bundle.read_bytes()), read_across_frames=True
        )
        content = reader.read()
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        ) and content.endswith(b"\r\n\r\n")


def test_fetch_reads_only_required_frames(spark, tmp_path):
    warc.write_archive(
        create_small_df(spark, PAGES[:9], PAGE_COLUMNS).coalesce(1),
        str(tmp_path),
        SMALL_FRAMES,
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    data = bytearray(bundle.read_bytes())
    data[600] ^= 0xFF  # Deliberately corrupt the frame containing the first pages.
    bundle.write_bytes(data)

    ids_df = create_small_df(spark, [(8,), (8,), (999,)], "id long")
    requested_df = ids_df.select(warc.to_record_id(ids_df.id).alias("record_id"))
    assert [
        row.payload.decode()
        for row in warc.fetch_records(requested_df, str(tmp_path)).collect()
    ] == [PAGES[8][2]]
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_ignores_partial_bundle_from_failed_task(spark, tmp_path):
    warc.write_archive(create_small_df(spark, PAGES[:3], PAGE_COLUMNS), str(tmp_path))
    truncated = next((tmp_path / "bundles").iterdir()).read_bytes()[:-20]
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(truncated)
    assert warc.read_archive(spark, str(tmp_path)).count() == 3
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(truncated))


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(
    spark, tmp_path, without_broadcasts
):
    rows = [(page_id, "u", AT_LIMIT) for page_id in (None, 1, 1, 2, 2)]
    extra_columns = dict.fromkeys(
        ("payload", "content", "digest", "original"), F.lit("other")
    )
    warc.write_archive(
        create_small_df(spark, rows, PAGE_COLUMNS).withColumns(extra_columns),
        str(tmp_path),
    )
    records_df = warc.read_archive(spark, str(tmp_path)).select(
        warc.to_page_id(F.col("record_id")), "record_type"
    )
    expected = [
        (1, "revisit"),
        (1, "revisit"),
        (2, "response"),
        (2, "response"),
        (None, "response"),
    ]
    assert sorted(map(tuple, records_df.collect()), key=str) == expected


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(create_small_df(spark, [], PAGE_COLUMNS), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == 0


def test_job_reports_full_payload_size_and_digest_for_revisits(spark, tmp_path):
    create_small_df(spark, PAGES, PAGE_COLUMNS).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    results = {
        row.page_id: tuple(row)[1:]
        for row in jobs.warc_round_trip(spark, str(tmp_path)).collect()
    }
    digest = hashlib.sha1(AT_LIMIT.encode()).hexdigest()
    assert results[100] == (1000, digest, "revisit", 102) and results[102] == (
        1000,
        digest,
        "response",
        None,
    )
    assert results[120] == (0, hashlib.sha1().hexdigest(), "response", None)

    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        assert results == {
            row[0]: row[1:] for row in conn.sql(jobs.ARCHIVED_RECORDS_SQL).fetchall()
        }
