"""Tests for reading archives and quarter files from binary tables and from folders."""

import io
import random
import re
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterbook.conventions import Conventions
from quarterbook.errors import RequestError, StorageError
from quarterbook.operators.variables import explode_cells
from quarterbook.plans import queries
from quarterbook.sources import csv_records, parquet_files, zip_entries
from quarterbook.sources.archives import Archives, MemberSource, get_data_rows
from quarterbook.sources.csv_members import header_has_any_variable
from quarterbook.sources.files import list_files
from quarterbook.sources.quarter_files import QuarterFiles
from tests.support.brute_force import BruteForce
from tests.support.builders import (
    archive_table,
    corrupt_parquet,
    timestamp_at_hour,
    parquet_bytes,
    write_file,
    zip_bytes,
)
from tests.support.compare import assert_same_rows, collect_tuples


def make_single_member_archive(spark, content: bytes | str, **conventions) -> Archives:
    path = f"{conventions.get('prefix', 'rpt')}9912/FTS9912.csv"
    return Archives(
        archive_table(spark, {"a.zip": zip_bytes({path: content})}),
        Conventions(**conventions),
    )


def collect_cells(archives: Archives) -> list[dict]:
    return [
        row.cells
        for row in get_data_rows(archives.records()).orderBy("row_no").collect()
    ]


@pytest.fixture(params=["whole", "in pieces"])
def either_way(request, monkeypatch):
    if request.param == "in pieces":
        monkeypatch.setattr(MemberSource, "piece_bytes", 12)


def test_csv_parsing_edge_cases(spark, either_way):
    text = 'a,B,A\r\n\r\n"x,\n""y""",NA,shadowed\n\nshort\nlone\rreturn, NA,1,surplus\n""\n12" pipe,"never closed\n'
    assert collect_cells(make_single_member_archive(spark, text)) == [
        {"A": 'x,\n"y"'},
        {"A": "short"},
        {"A": "lone\rreturn", "B": " NA"},
        {},
        {"A": '12" pipe', "B": "never closed\n"},
    ]


@pytest.mark.parametrize(
    ("content", "encoding", "non_ascii", "first_name"),
    [
        (b"\xef\xbb\xbfN\n\xc3\xa9\xf0\xa0\xae\xb7", "utf-8", 2, "N"),
        (b"\xef\xbb\xbfN\n\xe9", "latin-1", 4, "ï»¿N"),
        (b"N\n\xc3", "latin-1", 1, "N"),
    ],
)
def test_invalid_utf8_falls_back_to_latin1_for_whole_member(
    spark, content, encoding, non_ascii, first_name
):
    header = make_single_member_archive(spark, content).headers().first()
    assert (header.text_encoding, header.non_ascii_chars, header.raw_names[0]) == (
        encoding,
        non_ascii,
        first_name,
    )


@pytest.mark.parametrize(("ending", "accent"), [(b"", "é"), (b"\xff", "Ã©")])
def test_large_member_is_streamed_without_data_loss(spark, ending, accent):
    long_cell = "y" * 300_000
    lines = [
        "CERT,NAME",
        *(f"{cert},{'é' * 60}" for cert in range(1, 50_000)),
        f"50000,{long_cell}",
    ]
    df = get_data_rows(
        make_single_member_archive(spark, "\n".join(lines).encode() + ending).records()
    )
    name_matches = f"cells.NAME = repeat('{accent}', 60)"
    stats_df = df.selectExpr(
        "count_if(cert = row_no)",
        f"count_if({name_matches})",
        "max(length(cells.NAME))",
    )
    assert collect_tuples(stats_df) == [(50_000, 49_999, len(long_cell) + len(ending))]


def test_member_with_bad_checksum_yields_no_rows(spark, either_way):
    valid_zip = zip_bytes(
        {"rpt9912/A1.csv": "CERT,X\n1,first\n", "rpt9912/B1.csv": "CERT,X\n1,other\n"},
        zipfile.ZIP_STORED,
    )
    # Simulate corruption with a changed byte and a truncated archive.
    archives = Archives(
        archive_table(
            spark,
            {"a.zip": valid_zip.replace(b"first", b"fjrst"), "b.zip": valid_zip[:-30]},
        )
    )
    assert collect_cells(archives) == [{"X": "other"}]
    corrupt_header = archives.headers().filter("ordinal = 0").first()
    assert corrupt_header.names == [] and "CRC" in corrupt_header.problem
    assert [row.archive_path for row in archives.unreadable().collect()] == ["b.zip"]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_single_byte_corruption_never_fails_scan_or_changes_values(spark, method):
    valid_zip = zip_bytes({"rpt9912/A1.csv": "CERT,X\n1,first\n"}, method)
    # Simulate corruption by flipping each byte in turn.
    corrupt_zips = {
        str(i): valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    }
    actual = collect_cells(Archives(archive_table(spark, corrupt_zips)))
    assert 0 < len(actual) < len(corrupt_zips) and all(
        cells == {"X": "first"} for cells in actual
    )


@pytest.mark.parametrize(
    "query",
    [queries.infer_variable_types, queries.export_full_width, queries.load_range],
)
def test_queries_match_reference_when_members_are_split(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(MemberSource, "piece_bytes", 90)
    assert_same_rows(
        query(spark, awkward_dir), getattr(BruteForce(awkward_dir), query.__name__)()
    )


def test_large_member_is_split_across_partitions(spark):
    archives = make_single_member_archive(spark, "CERT\n" + "12345\n" * 5000)
    archives.piece_bytes = 500
    assert (
        get_data_rows(archives.records())
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_custom_publisher_conventions(spark):
    archives = make_single_member_archive(
        spark,
        "CALLYMD,A,B\n31.12.1999,NA,-\n",
        prefix="call",
        missing_tokens=("-",),
        date_formats=("dd.MM.yyyy",),
    )
    row = get_data_rows(archives.records()).first()
    assert (row.quarter_end, row.callymd, row.cells) == (
        date(1999, 12, 31),
        date(1999, 12, 31),
        {"A": "NA"},
    )


def test_archive_folder_matches_binary_table(spark, awkward_dir, tmp_path, either_way):
    for row in pq.read_table(f"{awkward_dir}/report_archives.parquet").to_pylist():
        write_file(tmp_path, row["archive_path"], row["zip_bytes"])
    archives = Archives.in_folder(spark, str(tmp_path))
    assert_same_rows(
        explode_cells(get_data_rows(archives.records())),
        BruteForce(awkward_dir).archive_cells(),
    )
    assert archives.unreadable().count() == 3


def test_feed_ids_and_delivery_times_are_derived_from_paths(spark, tmp_path):
    partitioned_path = f"feed_id=-4/delivered_at={int(timestamp_at_hour(2).timestamp()) * 10**6}/x/d.zip"
    for path in (
        "a.zip",
        "pq/b.zip",
        "feed0012/c.zip",
        partitioned_path,
        "east1/e.zip",
        "west1/f.zip",
        "west1/no.txt",
    ):
        write_file(tmp_path, path, b"")
    files = {
        row[0]: row for row in collect_tuples(list_files(spark, str(tmp_path), "*.zip"))
    }
    assert [
        files[path][1]
        for path in ("a.zip", "pq/b.zip", "feed0012/c.zip", partitioned_path)
    ] == [0, 0, 12, -4]
    assert len(files) == 6 and files["east1/e.zip"][1] != files["west1/f.zip"][1]
    assert files[partitioned_path][2] == timestamp_at_hour(2)
    with pytest.raises(RequestError, match="not a folder"):
        list_files(spark, str(tmp_path / "absent"), "*.zip")


def test_quarter_file_schemas_are_merged(spark, tmp_path):
    early = datetime(1969, 3, 31)
    late = datetime(1999, 12, 31)
    early_data = {
        "CALLYMD": pa.array([early] * 3, pa.timestamp("ns")),
        "CERT": [1, 2, 3],
        "A": [1, 2, 3],
        "B": [7, 8, 9],
    }
    late_data = {
        "b": ["n.a."],
        "a": [Decimal("2.50")],
        "cert": [4.0],
        "callymd": [late.date()],
        "new": [[1]],
    }
    write_file(
        tmp_path, "feed1/pq/rpt_196903.pq", parquet_bytes(early_data, row_group_size=2)
    )
    write_file(tmp_path, "feed1/pq/rpt_199912.pq", parquet_bytes(late_data))
    # Simulate corruption with a truncated file and an empty file.
    write_file(tmp_path, "feed1/pq/rpt_200003.pq", parquet_bytes(early_data)[:-5])
    write_file(tmp_path, "feed1/pq/rpt_200006.pq", b"")
    files = QuarterFiles.in_folder(spark, str(tmp_path))

    assert files.variable_types() == {"a": "double", "b": "string", "new": "string"}
    expected = [(early.date(), n, float(n), str(n + 6), None) for n in (1, 2, 3)]
    expected += [(late.date(), 4, 2.5, "n.a.", None)]
    assert_same_rows(
        files.scan()
        .filter("quarter_end = callymd")
        .drop("file_path", "feed_id", "quarter_end"),
        expected,
    )
    assert sorted(row.file_path[-9:] for row in files.unreadable().collect()) == [
        "200003.pq",
        "200006.pq",
    ]


def test_quarter_file_folder_matches_binary_table(spark, awkward_dir, tmp_path):
    timestamp = datetime(1969, 3, 31, 23)
    values = [1.0, 2.5, float("inf"), 2.0**63]
    edge_case_columns = {
        "CERT": pa.array([1, 2, 3, 4], pa.uint32()),
        "ASSET": pa.array(values, pa.float32()),
        "EQ": pa.array([1, 2, 3, 2**63], pa.uint64()),
        "EQTANR": pa.array([1, 2, None, 4], pa.int8()),
        "NAME": [1.0, 2.5, None, float("nan")],
        "RSSDID": pa.array(["1", "x", "1", None]).dictionary_encode(),
    }
    valid_parquet = parquet_bytes(
        {
            "CALLYMD": pa.array([timestamp] * 4, pa.timestamp("s", "Asia/Tokyo")),
            **edge_case_columns,
        }
    )
    contents = {
        row["file_path"]: row["file_bytes"]
        for row in BruteForce(awkward_dir).table("quarter_files")
    } | {
        "odd +%41 [name]/zoned.pq": valid_parquet,
        "int96.pq": parquet_bytes(
            {"CALLYMD": [timestamp], "CERT": [True]},
            use_deprecated_int96_timestamps=True,
        ),
        "foreign.pq": parquet_bytes({"OTHER": [1]}),
        "footer.pq": corrupt_parquet(valid_parquet, "footer"),
        "page.pq": corrupt_parquet(valid_parquet, "page"),
    }
    for path, content in contents.items():
        write_file(tmp_path, path, content)
    files_df = spark.createDataFrame(contents.items(), ["file_path", "file_bytes"])
    table_source = QuarterFiles(files_df.selectExpr("*", "1L AS feed_id"))
    folder_source = QuarterFiles.in_folder(spark, str(tmp_path))
    types = {
        "name": "string",
        "rssdid": "bigint",
        "asset": "bigint",
        "eq": "bigint",
        "eqtanr": "double",
    }

    assert_same_rows(
        folder_source.scan(types).drop("feed_id"),
        table_source.scan(types).drop("feed_id"),
    )
    unreadable = collect_tuples(folder_source.unreadable().select("file_path"))
    assert_same_rows(table_source.unreadable().select("file_path"), unreadable)
    assert {("footer.pq",), ("page.pq",)} < set(unreadable)
    plan = (
        folder_source.scan(types)
        .select("asset")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Arrow" not in plan and not re.search(
        "ReadSchema: [^\n]*eqtanr", plan, re.IGNORECASE
    )


def test_storage_error_is_not_treated_as_corruption(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection reset")

    monkeypatch.setattr(
        parquet_files,
        "open_file",
        lambda content, uri: FailingStream(parquet_bytes({"A": [1]})),
    )
    with pytest.raises(StorageError, match="connection reset"):
        list(parquet_files.inspect_file(None, "a.pq"))


@pytest.mark.parametrize(
    ("header", "offers"),
    [
        (b"CERT,CALLYMD,OTHER", False),
        (b"CERT,ASSET", False),
        (b"CERT,CALLYMD,\xc3\xa9", False),
        (b'\r\ncert,"CALLYMD",asset', True),
    ],
)
def test_header_check_reads_only_start_of_large_member(monkeypatch, header, offers):
    archive = zip_bytes(
        {
            "a.csv": header
            + b"\n"
            + random.Random(1).randbytes(2 << 20).hex("\n", 8).encode()
        }
    )
    ((*_, payload),), read_sizes = (
        zip_entries.list_entries(archive, None, parcels=True),
        [],
    )

    class CountingStream(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    monkeypatch.setattr(
        zip_entries, "open_file", lambda content, uri: CountingStream(content)
    )
    assert (
        header_has_any_variable(payload | {"uri": None}, {"ASSET"}, with_keys=True)
        == offers
    )
    assert 0 < sum(read_sizes) < 20_000


def test_both_tokenizers_return_identical_records(monkeypatch):
    rng = random.Random(2)
    cells = [
        "",
        "NA",
        "1",
        "é",
        " x ",
        '""',
        '"a,b"',
        '"l\r\n\nm"',
        '"q""q"',
        'a"b',
        '"a"b',
        '"a"b"',
        "\x00",
        '"open',
    ]
    weights = [9] * (len(cells) - 1) + [1]
    texts = [
        rng.choice(["", "\ufeff", "\n"])
        + "".join(
            ",".join(row) + rng.choice(["\n", "\r\n", "\n\n"])
            for row in [rng.sample(["CERT", "CALLYMD", "A", "a", "B"], width)]
            + [rng.choices(cells, weights, k=width) for _ in range(rng.randrange(5))]
        )[: rng.choice([None, -1])]
        for width in rng.choices(range(1, 5), k=1500)
    ]
    payloads = [
        {"packed": text.encode(rng.choice(["utf-8", "latin-1"]), "ignore")}
        for text in texts
    ]
    selected_columns = [rng.choice([None, [], ["B", "NOSUCH"]]) for _ in texts]
    members = pa.record_batch(
        {"member": range(len(texts)), "parcel": payloads, "wanted": selected_columns}
    )

    def parse_records(arrow_threshold: float) -> list[dict]:
        monkeypatch.setattr(csv_records, "_ARROW_BYTES_PER_COLUMN", arrow_threshold)
        return pa.Table.from_batches(
            csv_records.read_records([members], {"", "NA"})
        ).to_pylist()

    assert parse_records(0.1) == parse_records(1e9)


def test_quoted_line_breaks_are_preserved_across_block_boundaries():
    # Seven-byte rows ensure that some CRLF straddles a block boundary for any power-of-two block size.
    payload = {"packed": b"A\n" + b'"x\r\ny"\n' * 1_100_000}
    members = pa.record_batch({"member": [0], "parcel": [payload], "wanted": [["A"]]})
    cells = pa.Table.from_batches(csv_records.read_records([members], {""}))[
        "cells"
    ].combine_chunks()
    assert cells.items.drop_null().value_counts().to_pylist() == [
        {"values": "x\r\ny", "counts": 1_100_000}
    ]
