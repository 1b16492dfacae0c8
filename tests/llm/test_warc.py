import io
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from tallyfit.llm.seekable import BundleReader, BundleWriter
from tallyfit.llm.task_files import CorruptFileError
from tallyfit.llm.warc import fetch_records, read_archive, write_archive
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT

# The second page embeds fake WARC headers in its payload and URL to catch naive parsing.
FAKE_WARC_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀"
PAGES = [
    (5, "http://example.org/5", "same"),
    (1, "http://example.org/é\r\nWARC-Type: revisit", FAKE_WARC_HEADER_PAYLOAD),
    (3, "http://example.org/3", "same"),
    (3, "http://example.org/3", "same"),
    (None, None, "same"),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.org/long", LONG_TEXT),
    (10, "http://example.org/long", LONG_TEXT),
]


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string, digest int, payload int"
    return create_local_dataframe(
        spark, [(*row, 0, 0) for row in rows], schema
    ).repartition(3)


def test_duplicates_refer_to_smallest_id_and_payloads_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(make_pages_df(spark, PAGES), path, frame_bytes=1000, bundle_records=3)
    records = {row.record_id: row for row in read_archive(spark, path).collect()}
    page_counts = Counter()
    for row in records.values():
        response = records[row.refers_to_record or row.record_id]
        assert row.payload_bytes == len(response.payload)
        assert row.payload_digest == response.payload_digest
        page_counts[row.page_id, response.payload.decode()] += 1
    assert page_counts == Counter((page_id, html or "") for page_id, _, html in PAGES)
    revisits = [row for row in records.values() if row.record_type == "revisit"]
    assert {row.page_id: row.refers_to for row in revisits} == {
        5: 3,
        3: 3,
        None: 3,
        8: 7,
        10: 9,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    path = str(tmp_path / "archive")
    assert write_archive(
        make_pages_df(spark, PAGES), path, min_revisit_bytes=5
    ).count() == len(PAGES)
    revisits_df = read_archive(spark, path).filter("record_type = 'revisit'")
    assert [row.page_id for row in revisits_df.collect()] == [10]


def test_fetches_records_without_reading_other_frames(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = [(n, f"http://example.org/{n}", f"<p>{n}</p>") for n in range(50)]
    index_df = write_archive(make_pages_df(spark, rows), path, frame_bytes=1500)
    for bundle in (tmp_path / "archive").glob("*.warc.zst"):
        # Deliberately corrupt the first frame.
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])

    requested_df = index_df.filter("frame > 0 AND offset > 0")
    fetched = {
        row.page_id: row.payload for row in fetch_records(path, requested_df).collect()
    }
    assert fetched
    assert fetched == {
        row.page_id: f"<p>{row.page_id}</p>".encode() for row in requested_df.collect()
    }
    with pytest.raises(Exception, match="frame 0 of a bundle is damaged"):
        read_archive(spark, path).collect()


def test_bundle_is_valid_zstandard_with_seekable_format_footer():
    stream = pa.BufferOutputStream()
    writer = BundleWriter(stream, frame_bytes=6)
    positions = [
        writer.add(record) for record in (b"abc", b"def", b"longer than a frame", b"g")
    ]
    writer.finish()
    data = stream.getvalue().to_pybytes()

    assert positions == [(0, 0), (0, 3), (1, 0), (2, 0)]
    assert data.endswith(struct.pack("<I", 3) + b"\x00\xb1\xea\x92\x8f")
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert zstd_reader.read() == b"abcdeflonger than a frameg"
    assert BundleReader(pa.BufferReader(data)).frame(2) == b"g"
    with pytest.raises(CorruptFileError):
        BundleReader(pa.BufferReader(data[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).count() == 0
