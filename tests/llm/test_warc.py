import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from quarterbook.llm import queries, warc
from quarterbook.llm.warc_records import format_record, parse_record
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = format_record(
    "<urn:page:1:a>",
    None,
    "http://example.org/",
    b"<p>hello</p>",
    "2020-01-01T00:00:00Z",
)


def brute_force_records(rows, min_bytes: int = 0) -> list[tuple]:
    first_page_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = payload in first_page_by_payload and len(payload) >= min_bytes
        type_and_ref = (
            ("revisit", first_page_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
        first_page_by_payload.setdefault(payload, page_id)
    return expected


def read_record_errors(archive: bytes, **limits) -> list[str | None]:
    return [
        row[1] for row in warc.Archive(pa.BufferReader(archive), **limits).records()
    ]


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    expected = brute_force_records(
        corpus.sample_rows(sample_dir, "pages", ["page_id", "url", "html"])
    )
    assert_same_rows(queries.warc_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, min_bytes):
    # A synthetic URL and page that attempt WARC header and record injection.
    rows = [
        (page_id, "http://example.org/a b\r\nWARC-Type: x", html)
        for page_id, html in corpus.odd_documents()
    ]
    rows += [
        (50, None, RECORD.decode()),
        (51, "", "\r\n\r\n"),
        (None, "http://é/", "twice"),
        (None, "b", "twice"),
    ]
    assert warc.write_pages(
        corpus.make_df(spark, rows, schema=PAGES_SCHEMA), str(tmp_path), min_bytes
    ) == len(rows)
    pages_df = warc.read_pages(spark, str(tmp_path))
    actual_df = pages_df.selectExpr(
        "page_id",
        "payload_bytes",
        "substring(payload_digest, 6)",
        "record_type",
        "refers_to",
    )
    assert_same_rows(actual_df, brute_force_records(rows, min_bytes))
    records = warc.read_records(spark, str(tmp_path)).toArrow().to_pydict()
    assert set(records["payload"]) == {(html or "").encode() for *_, html in rows}
    assert len(set(records["record_id"])) == len(rows) and set(
        records["refers_to"]
    ) <= {None, *records["record_id"]}


def test_files_start_with_dictionary_and_frames_decompress_independently(
    spark, sample_dir, tmp_path
):
    warc.write_pages(
        spark.read.parquet(f"{sample_dir}/pages.parquet").repartition(2), str(tmp_path)
    )
    records_df = warc.read_records(spark, str(tmp_path))
    for path, offset, record_id in collect_tuples(
        records_df.select("file_path", "offset", "record_id")
    ):
        content = (tmp_path / path).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        assert (
            zstandard.get_frame_parameters(content[offset:]).dict_id
            == dictionary.dict_id()
            > 0
        )
        record = (
            zstandard.ZstdDecompressor(dictionary)
            .decompressobj()
            .decompress(content[offset:])
        )
        assert parse_record(record).record_id == record_id


def test_split_read_returns_each_record_and_error_once(spark, sample_dir, tmp_path):
    warc.write_pages(spark.read.parquet(f"{sample_dir}/pages.parquet"), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.zst")
    # Deliberately corrupt a byte range that crosses a split boundary.
    content = bytearray(file.read_bytes())
    content[199_000:203_000] = bytes(4000)
    file.write_bytes(content)
    unsplit_df = warc.read_records(spark, str(tmp_path))
    assert 0 < unsplit_df.filter("problem IS NOT NULL").count() < 5
    assert_same_rows(
        warc.read_records(spark, str(tmp_path), split_bytes=1000), unsplit_df
    )


@pytest.mark.parametrize("split_bytes", [7_001, 150_000])
def test_records_nested_in_payload_are_not_mistaken_for_split_start(split_bytes):
    rng = random.Random(2)

    def build_frames(name: str, payloads: list[bytes]) -> bytes:
        records = (
            format_record(f"<urn:{name}>", None, None, payload, "2020-01-01T00:00:00Z")
            for payload in payloads
        )
        return b"".join(map(zstandard.compress, records))

    def make_payloads(count: int) -> list[bytes]:
        return [rng.randbytes(4000).hex().encode() for _ in range(count)]

    content = build_frames(
        "outer",
        [
            *make_payloads(50),
            build_frames("inner", make_payloads(100)),
            *make_payloads(80),
            build_frames("inner", make_payloads(9)),
        ],
    )
    assert content.count(zstandard.FRAME_HEADER) > 132
    starts = range(0, len(content), split_bytes)
    splits = [
        list(warc.Archive(pa.BufferReader(content)).records(start, start + split_bytes))
        for start in starts
    ]
    assert sum(splits, []) == list(warc.Archive(pa.BufferReader(content)).records())
    assert sum(map(len, splits)) == 132 and sum(map(bool, splits)) > 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)) == 0
    assert warc.read_pages(spark, str(tmp_path)).count() == 0


def test_supports_compressed_dictionary_and_other_skippable_frames():
    dictionary = zstandard.ZstdCompressionDict(RECORD * 3)
    compressed = zstandard.compress(dictionary.as_bytes())
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress(RECORD)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(compressed)) + compressed
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    assert read_record_errors(dict_frame + frame + skippable_frame + frame) == [
        None,
        None,
    ]
    assert None not in read_record_errors(frame) and read_record_errors(b"") == []


# Deliberately corrupted records.
@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORD.replace(b"WARC-Date", b"Day"), "warc-date is missing"),
        (RECORD.replace(b"2020-01-01T", b"noon "), "no UTC time"),
        (RECORD.replace(b"WARC-Target-URI", b"Link"), "warc-target-uri is missing"),
        (RECORD.replace(b"WARC-Type:", b"oops\r\nWARC-Type:"), "no field"),
        (RECORD.replace(b"hello", b"hello!"), "content-length"),
        (RECORD + RECORD, "content-length"),
        (RECORD[:-2], "blank line"),
        (RECORD.replace(b"hello", b"jello"), "block doesn't match"),
        (
            RECORD.replace(b"hello", b"jello").replace(b"WARC-Block", b"X-Block"),
            "payload doesn't match",
        ),
        (
            RECORD.replace(b"Length: 12", b"Length: 13").replace(
                b"WARC-Block", b"X-Block"
            ),
            "HTTP length",
        ),
    ],
)
def test_reports_invalid_record_and_continues_reading(record, fault):
    first_error, second_error = read_record_errors(
        zstandard.compress(record) + zstandard.compress(RECORD)
    )
    assert fault in first_error and second_error is None


def test_reading_resumes_after_corrupt_frame(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frame = frame[:40] + random.Random(1).randbytes(20) + frame[60:]
    errors = read_record_errors(frame + corrupt_frame + frame + frame[:-9])
    assert [error is None for error in errors] == [True, False, True, False]
    assert "more than 100 bytes" in read_record_errors(frame, max_record_bytes=100)[0]
    (tmp_path / "damaged.warc.zst").write_bytes(frame + corrupt_frame)
    with pytest.raises(
        PySparkException, match=f"damaged.warc.zst at byte {len(frame)}"
    ):
        warc.read_pages(spark, str(tmp_path)).count()
