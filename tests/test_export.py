"""Tests for export output, failure recovery, idempotent reruns and corrected deliveries."""

import pyarrow.parquet as pq
import pytest

from quarterbook.errors import DataCheckError, RequestError
from quarterbook.plans import export, reports
from quarterbook.plans.panels import open_panel
from quarterbook.sources.archives import Archives, MemberSource
from quarterbook.sources.store import Store
from tests.support.builders import (
    archive_table,
    get_file_stats,
    corrupt_parquet,
    parquet_bytes,
    write_file,
    quarter,
    section,
    zip_bytes,
)
from tests.support.compare import assert_same_rows, collect_tuples

Q4 = quarter(1999, 4)
Q1 = quarter(2000, 1)
Q2 = quarter(2000, 2)


def make_asset_archive(quarter_end, rows) -> bytes:
    return zip_bytes(
        {f"rpt{quarter_end:%y%m}/FTS1.csv": section(quarter_end, "ASSET", rows)}
    )


def read_stored_assets(store):
    return export.read_panel(store).select("callymd", "cert", "asset")


@pytest.fixture
def folders(tmp_path):
    members = {
        "rpt9912/": "",
        "rpt9912/STRU9912.csv": section(
            Q4, "NAME", {1: '"One, N.A."', 2: "007", 3: "Crédit"}
        ).encode("latin-1"),
        "rpt9912/FTS9912.csv": section(
            Q4, "ASSET,eq", {1: '"1,234,567",5', 2: "NA,6", 4: "40,0"}
        ),
        "rpt9912/CDI9912.csv": section(
            Q4, "ASSET,SPARE", {1: "9,", 2: "9,", 3: "see note,"}
        ),
        "rpt9912/RAT9912.CSV": section(Q4, "RATIO", {1: "3"}),
        "rpt9912/MERG9912.csv": "CERT,EVENT\n2,x\n2,y\n",
    }
    write_file(tmp_path, "in/feed1/rpt1999.zip", zip_bytes(members))
    return str(tmp_path / "in"), str(tmp_path / "out")


@pytest.fixture
def unpacked(monkeypatch) -> list:
    """Spy on ``MemberSource.records`` to track which quarters are extracted during the test."""
    quarters = []
    original_records = MemberSource.records

    def spy_records(source, members, **options):
        quarters.extend({row.quarter_end for row in members.collect()} - set(quarters))
        return original_records(source, members, **options)

    monkeypatch.setattr(MemberSource, "records", spy_records)
    return quarters


def test_joins_sections_into_typed_zstd_parquet(spark, folders, tmp_path):
    panel = export.read_panel(export.export_folder(spark, *folders)).drop(
        "feed_id", "archive_path", "delivered_at"
    )
    assert panel.columns[2:] == ["asset", "eq", "name", "ratio", "spare"]
    assert [dtype for _, dtype in panel.dtypes[2:]] == [
        "bigint",
        "bigint",
        "string",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        panel,
        [
            (Q4, 1, 1234567, 5, "One, N.A.", 3, None),
            (Q4, 2, None, 6, "007", None, None),
            (Q4, 3, None, None, "Crédit", None, None),
            (Q4, 4, 40, 0, None, None, None),
        ],
    )
    (file,) = (tmp_path / "out").glob("panel/*/callymd=1999-12-31/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_rerun_is_incremental_and_widens_schema(spark, folders, tmp_path, unpacked):
    # The wrong date and the truncated archive are synthetic test cases.
    write_file(
        tmp_path,
        "in/feed1/rpt2000b.zip",
        zip_bytes({"rpt0006/FTS1.csv": section(Q1, "ASSET,asset", {1: "1,2"})}),
    )
    write_file(tmp_path, "in/feed1/rpt2000c.zip", make_asset_archive(Q2, {1: "5"}))
    write_file(tmp_path, "in/feed1/rpt2001.zip", b"PK\x03\x04")
    store = export.export_folder(spark, *folders)
    assert collect_tuples(export.read_rejected_deliveries(store)) == [
        (1, Q2, "feed1/rpt2000b.zip", "repeated_name,wrong_date")
    ]
    assert (
        export.read_unreadable_archive_log(store).first().archive_path
        == "feed1/rpt2001.zip"
    )

    stats_before = get_file_stats(tmp_path / "out")
    unpacked.clear()
    export.export_folder(spark, *folders)
    assert get_file_stats(tmp_path / "out") == stats_before and not unpacked

    write_file(tmp_path, "in/feed1/rpt1998.zip", make_asset_archive(Q4, {9: "9"}))
    write_file(
        tmp_path,
        "in/feed1/rpt2000.zip",
        zip_bytes({"rpt0003/RAT1.csv": section(Q1, "RATIO,NEW", {1: "2.5,1"})}),
    )
    panel = export.read_panel(export.export_folder(spark, *folders))
    assert_same_rows(
        panel.filter("cert IN (1, 9)").select("callymd", "ratio", "new"),
        [(Q4, 3.0, None), (Q1, 2.5, 1)],
    )
    assert stats_before.items() <= get_file_stats(
        tmp_path / "out"
    ).items() and unpacked == [Q1]


def test_feeds_with_same_file_names_and_certs_are_isolated(spark, tmp_path):
    for feed_id in (1, 2):
        write_file(
            tmp_path,
            f"in/feed_id={feed_id}/rpt1999.zip",
            make_asset_archive(Q4, {7: f"{feed_id}0"}),
        )
    store = export.export_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        export.read_panel(store).select("feed_id", "cert", "asset"),
        [(1, 7, 10), (2, 7, 20)],
    )


def test_export_interrupted_after_writing_rows_commits_nothing(
    spark, folders, monkeypatch
):
    original_append = Store.append

    def interrupt_deliveries_append(store, name, *args, **options):
        if name == export.DELIVERIES_TABLE:
            raise KeyboardInterrupt
        return original_append(store, name, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "append", interrupt_deliveries_append)
        export.export_folder(spark, *folders)
    assert not Store(spark, folders[1]).exists(export.PANEL_TABLE)
    with pytest.raises(RequestError, match="no panel has been committed"):
        open_panel(spark, folders[1])
    assert export.read_panel(export.export_folder(spark, *folders)).count() == 4


def test_resume_keeps_readable_files_and_reprocesses_corrupt_quarters(
    spark, tmp_path, unpacked
):
    valid_parquet = parquet_bytes(
        {"CALLYMD": [Q4, Q4], "CERT": [1, 1], "ASSET": [3.0, 4.0]}
    )
    write_file(tmp_path, "feed1/pq/rpt_199912.pq", valid_parquet)
    # Synthetic corruption: one truncated file and one empty file.
    write_file(tmp_path, "feed1/pq/rpt_200003.pq", valid_parquet[:50])
    write_file(tmp_path, "feed1/pq/rpt_200006.pq", b"")
    stats_before = get_file_stats(tmp_path)
    archives = {
        "a.zip": make_asset_archive(Q4, {1: "99"}),
        "b.zip": make_asset_archive(Q1, {1: "5", 2: "6"}),
        "c.zip": make_asset_archive(Q2, {"x": "1"}),
    }
    expected = [
        (1, Q4, "kept", None, 2, 7),
        (1, Q1, "exported", "b.zip", 2, 11),
        (1, Q2, "rejected", "c.zip", 0, 0),
    ]
    for _ in range(2):
        result_df = export.resume_export(
            Archives(archive_table(spark, archives)), Store(spark, str(tmp_path))
        )
        assert_same_rows(result_df, expected)
    assert (
        sorted(unpacked) == [Q1, Q2]
        and stats_before.items() <= get_file_stats(tmp_path).items()
    )
    with pytest.raises(DataCheckError, match="rows that differ"):
        open_panel(spark, str(tmp_path))
    assert_same_rows(
        open_panel(spark, str(tmp_path), skip_conflicts=True).select("asset"),
        [(5,), (6,)],
    )


@pytest.mark.parametrize("part", ["footer", "page"])
def test_corrupt_quarter_file_is_reexported(spark, tmp_path, part):
    write_file(
        tmp_path,
        "feed1/pq/rpt_199912.pq",
        corrupt_parquet(
            parquet_bytes({"CALLYMD": [Q4], "CERT": [1], "ASSET": [3]}), part
        ),
    )
    archives = Archives(
        archive_table(spark, {"a.zip": make_asset_archive(Q4, {1: "99"})})
    )
    assert_same_rows(
        export.resume_export(archives, Store(spark, str(tmp_path))),
        [(1, Q4, "exported", "a.zip", 1, 99)],
    )


def test_oversized_header_rejects_only_its_delivery(spark, store):
    oversized_header_zip = zip_bytes(
        {"rpt0003/FTS1.csv": section(Q1, ",".join(map(str, range(100_001))), {})}
    )
    export.export_panel(
        Archives(
            archive_table(
                spark,
                {
                    "a.zip": make_asset_archive(Q4, {1: "5"}),
                    "b.zip": oversized_header_zip,
                },
            )
        ),
        store,
    )
    assert_same_rows(read_stored_assets(store), [(Q4, 1, 5)])
    assert collect_tuples(export.read_rejected_deliveries(store)) == [
        (1, Q1, "b.zip", "runaway_header")
    ]


def test_reissues_overwrite_entire_quarters_in_later_runs(
    spark, store, tmp_path, unpacked
):
    def ingest_archives(archives, first_hour):
        export.apply_reissues(
            Archives(archive_table(spark, archives, first_hour)),
            Store(spark, store.folder),
        )
        store.refresh()

    first_batch = {
        "a.zip": make_asset_archive(Q4, {1: "1", 2: "2"}),
        "b.zip": make_asset_archive(Q1, {1: "3"}),
    }
    ingest_archives(first_batch, 10)
    unpacked.clear()
    second_batch = first_batch | {
        "c.zip": make_asset_archive(Q4, {2: "20"}),
        "d.zip": make_asset_archive(Q1, {"": "0"}),
    }
    ingest_archives(second_batch, 10)
    assert sorted(unpacked) == [Q4, Q1]
    ingest_archives({"delayed.zip": make_asset_archive(Q4, {7: "7"})}, 0)
    assert_same_rows(read_stored_assets(store), [(Q4, 2, 20), (Q1, 1, 3)])
    assert_same_rows(
        spark.read.parquet(*store.paths(export.PANEL_TABLE)).select("cert", "asset"),
        [(2, 20), (1, 3)],
    )
    assert (
        store.read(export.DELIVERIES_TABLE)
        .filter("archive_path = 'a.zip'")
        .first()
        .status
        == "replaced"
    )

    stats_before = get_file_stats(tmp_path)
    ingest_archives(second_batch, 10)
    assert get_file_stats(tmp_path) == stats_before

    ingest_archives(
        {
            "c.zip": make_asset_archive(Q4, {}),
            "b.zip": make_asset_archive(Q1, {1: "30"}),
        },
        20,
    )
    assert_same_rows(read_stored_assets(store), [(Q1, 1, 30)])


@pytest.mark.parametrize(
    "runs", ["ab", "a b", "b a"], ids=["together", "long id first", "fraction first"]
)
def test_bigint_ids_keep_precision_when_mixed_with_fractional_values(
    spark, store, runs
):
    archives = {
        "a": make_asset_archive(Q4, {1: str(2**60 + 1)}),
        "b": make_asset_archive(Q1, {1: "2.5"}),
    }
    for run in runs.split():
        export.export_panel(
            Archives(archive_table(spark, {name: archives[name] for name in run})),
            store,
        )
    values_df = export.read_panel(store).selectExpr(
        *export.get_panel_variables(store).whole_numbers("asset", "absent")
    )
    assert_same_rows(values_df, [(2**60 + 1, None), (None, None)])


def test_rerun_overwrites_reports(spark, folders, tmp_path):
    assert collect_tuples(reports.folder_to_reports(spark, *folders)) == [
        (Q4, 4, 1234607, 1, None, 0)
    ]
    write_file(tmp_path, "in/feed2/rpt2000.zip", make_asset_archive(Q1, {1: "5"}))
    metrics_df = reports.folder_to_reports(spark, *folders, cutoff=Q4)
    assert collect_tuples(metrics_df) == [
        (Q4, 4, 1234607, 1, None, 4),
        (Q1, 1, 5, 1, 0.0, 0),
    ]
    table_names = (
        reports.SUMMARY_TABLE,
        reports.CONCENTRATION_TABLE,
        reports.CHANGES_TABLE,
    )
    saved_tables = [pq.read_table(f"{folders[1]}/{name}") for name in table_names]
    assert [table.num_rows for table in saved_tables] == [2, 1, 4]
    assert not any(saved_tables[-1]["exists_next"].to_pylist())
