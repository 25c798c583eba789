"""Tests that published directories expose exactly the current rows to any Parquet reader."""

import duckdb
import pyarrow.parquet as pq
import pytest

from quarterbook.errors import RequestError
from quarterbook.plans import export, reports
from quarterbook.plans.panels import open_panel
from quarterbook.plans.publication import compute_control_totals, publish_panel
from quarterbook.sources.archives import Archives
from quarterbook.sources.publications import publish
from quarterbook.sources.tables import read_table
from tests.support.builders import (
    archive_table,
    get_file_stats,
    write_file,
    quarter,
    section,
    zip_bytes,
)
from tests.support.compare import assert_same_rows

Q4, Q1 = quarter(1999, 4), quarter(2000, 1)


def test_republished_panel_has_current_rows_and_unified_schema(spark, store, tmp_path):
    def ingest_archive(hour, quarter_end, variables, rows):
        archive = zip_bytes(
            {f"rpt{quarter_end:%y%m}/FTS1.csv": section(quarter_end, variables, rows)}
        )
        export.apply_reissues(
            Archives(archive_table(spark, {f"{hour}.zip": archive}, hour)), store
        )

    def publish_current_panel():
        return publish_panel(
            open_panel(spark, store.folder, variables=None), str(tmp_path / "public")
        )

    ingest_archive(1, Q4, "A,B.2", {1: "1,unknown", 2: "2,5"})
    assert publish_current_panel().count() == 2
    ingest_archive(2, Q1, "A,C", {1: "-2.5,é"})
    ingest_archive(3, Q4, "A,B.2", {2: '3,"1,000"'})
    totals_df = compute_control_totals(publish_current_panel())

    current_dir = tmp_path / "public" / "current"
    files = sorted(current_dir.glob("*/*.parquet"))
    assert [file.parent.name for file in files] == [
        "report-quarter=1999Q4",
        "report-quarter=2000Q1",
    ]
    assert pq.read_schema(files[0]) == pq.read_schema(files[1])
    expected = [(1, Q4, 2, 3.0, 1000, None), (1, Q1, 1, -2.5, None, "é")]
    assert_same_rows(pq.read_table(current_dir).drop("report-quarter"), expected)
    assert_same_rows(
        duckdb.read_parquet(
            f"{current_dir}/*/*.parquet", hive_partitioning=False
        ).fetchall(),
        expected,
    )
    expected_totals = [
        (Q4, "A", "double", 3.0),
        (Q4, "B.2", "bigint", 1e3),
        (Q1, "A", "double", 2.5),
        (Q1, "C", "string", 1.0),
    ]
    assert_same_rows(totals_df.drop("row_count", "value_count"), expected_totals)


def test_rewriting_ownership_changes_does_not_duplicate_rows(
    spark, awkward_dir, tmp_path
):
    panel = read_table(spark, awkward_dir, "call_reports")
    expected = reports.write_ownership_changes(panel, str(tmp_path)).toArrow()
    reports.write_ownership_changes(panel, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / reports.CHANGES_TABLE)), expected
    )
    (previous_version_dir,) = (tmp_path / "_history" / reports.CHANGES_TABLE).iterdir()
    assert_same_rows(pq.read_table(previous_version_dir), expected)


def test_failed_publish_preserves_all_existing_tables(spark, tmp_path):
    publish(spark, str(tmp_path), {"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        publish(spark, str(tmp_path), {"a": spark.range(5), "b": failing_df})
    assert [pq.read_table(tmp_path / name).num_rows for name in "ab"] == [1, 2]


def test_publish_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    write_file(tmp_path, "a/notes.txt", b"mine")
    stats_before = get_file_stats(tmp_path)
    with pytest.raises(RequestError, match="no earlier publication"):
        publish(spark, str(tmp_path), {"a": spark.range(1)})
    assert get_file_stats(tmp_path) == stats_before
