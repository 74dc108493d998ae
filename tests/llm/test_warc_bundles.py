"""Test that bundles are standard Zstandard-compressed WARC files with random access to records."""

from __future__ import annotations

import io
import re
import struct

import pyarrow as pa
import pytest
import zstandard

from methylgrid.llm import sql
from methylgrid.llm.inputs import read_corpus_table
from methylgrid.llm.queries import seekable_warc_bundles
from methylgrid.llm.warc.bundles import read_index, read_records, write_bundles
from methylgrid.llm.warc.seekable import FrameReader, FrameWriter
from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_matches_sql, edge_case_pages


@pytest.fixture(scope="module")
def archive(spark, odd_corpus, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "odd [1] 100%"
    pages_df = read_corpus_table(spark, odd_corpus, "pages")
    write_bundles(pages_df, str(archive_dir), frame_bytes=900, bundle_bytes=1_500)
    return archive_dir


def test_records_match_sql(spark, corpus):
    assert_matches_sql(
        seekable_warc_bundles(spark, corpus), corpus, sql.SEEKABLE_WARC_BUNDLES
    )


def test_payloads_round_trip_directly_or_via_referenced_response(spark, archive):
    records = read_records(spark, str(archive)).collect()
    payloads = {record.record_id: record.payload for record in records}
    actual = [
        (r.page_id, payloads[r.refers_to_record or r.record_id].decode())
        for r in records
    ]
    assert_same_rows(
        actual, [(page_id, html or "") for page_id, _, html in edge_case_pages()]
    )


def test_standard_zstd_decoder_reads_whole_bundles(archive):
    bundles = list((archive / "bundles").iterdir())
    n_records = 0
    for bundle in bundles:
        with zstandard.open(bundle, "rb") as stream:
            content = stream.read()
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            content = rest[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(edge_case_pages()) and len(bundles) > 3


def test_reads_single_record_by_id(spark, archive):
    index_df = read_index(spark, str(archive))
    target = index_df.where("offset > 0").first()
    records_df = read_records(
        spark, str(archive), index_df.where(index_df.record_id == target.record_id)
    )
    assert {(row.record_id, row.page_id) for row in records_df.collect()} == {
        target[:2]
    }


def test_ignores_unindexed_bundle_and_refuses_to_overwrite(spark, odd_corpus, tmp_path):
    pages_df = read_corpus_table(spark, odd_corpus, "pages")
    write_bundles(pages_df, str(tmp_path))
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"half a frame")
    assert read_records(spark, str(tmp_path)).count() == len(edge_case_pages())
    with pytest.raises(FileExistsError):
        write_bundles(pages_df, str(tmp_path))


def test_frames_are_independent_and_corruption_is_detected():
    stream = io.BytesIO()
    contents = [b"first " * 50, b"second " * 50]
    writer = FrameWriter(stream, level=3)
    assert [writer.write(content) for content in contents] == [0, 1]
    writer.finish()
    data = bytearray(stream.getvalue())
    assert struct.unpack("<IBI", data[-9:]) == (2, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", data[-41:-33]) == (0x184D2A5E, 33)

    # Deliberately corrupt the first frame.
    data[12] ^= 0xFF
    reader = FrameReader(pa.BufferReader(data))
    assert reader.read(1) == contents[1]
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))
