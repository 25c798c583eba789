"""Tests for validated appends, joins and data checks on stored section tables."""

import pytest

from quarterbook.errors import DataCheckError, RequestError
from quarterbook.operators import checks, queries, sections
from quarterbook.plans.section_tables import (
    MEMBER_LOG_TABLE,
    REJECTED_ROWS_TABLE,
    SectionTables,
    load_section_folder,
)
from quarterbook.sources.archives import Archives
from quarterbook.sources.tables import read_table
from tests.support.builders import (
    archive_table,
    get_file_stats,
    write_file,
    quarter,
    section,
    table,
    zip_bytes,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.counters import stages_of

Q4, Q1 = quarter(1999, 4), quarter(2000, 1)


def make_batch(spark, quarter_end, *certs):
    return spark.createDataFrame(
        [(cert, quarter_end, 10) for cert in certs],
        "CERT bigint, CALLYMD date, ASSET bigint",
    )


@pytest.fixture
def tables(spark, store):
    tables = SectionTables(store)
    tables.append("FTS", make_batch(spark, Q4, 1, 2))
    return tables


@pytest.mark.parametrize(
    ("end", "certs", "skip_overlap", "rows"),
    [
        (Q1, (1, 2), False, 4),
        (Q4, (1, 2), False, 2),
        (Q4, (2, 3, 4), True, 4),
        (Q4, (2, 3), True, 3),
    ],
)
def test_append_inserts_only_new_keys(spark, tables, end, certs, skip_overlap, rows):
    tables.append("fts", make_batch(spark, end, *certs), skip_overlap)
    assert tables.table("Fts").count() == rows


def test_append_rejects_partial_overlap_and_unknown_sections(spark, tables):
    with pytest.raises(DataCheckError, match="1 of 3 keys"):
        tables.append("fts", make_batch(spark, Q4, 2, 3, 4))
    with pytest.raises(RequestError, match="no section"):
        tables.append("xyz", make_batch(spark, Q1, 1))
    assert tables.table("fts").count() == 2 and not tables.exists("rat")


def test_append_allows_new_and_missing_columns(spark, tables):
    tables.append(
        "fts",
        make_batch(spark, Q1, 1, None).selectExpr("cert", "callymd", "1L AS flag"),
    )
    assert spark.catalog.tableExists("SECTION_FTS")
    catalog_df = spark.sql("SELECT cert, asset, flag FROM section_fts")
    assert_same_rows(catalog_df, [(1, 10, None), (2, 10, None), (1, None, 1)])
    assert tables.set_aside("fts").count() == 1


def test_rejected_rows_are_kept_with_or_without_batch_id(spark, store):
    tables = SectionTables(store)
    tables.append_whole_batches(
        "fts", make_batch(spark, Q4, 1, None).selectExpr("*", "2L AS batch_id")
    )
    for cert in (2, 3, 3):
        tables.append("fts", make_batch(spark, Q4, cert, None))
    tables.append_new_keys(
        "fts", make_batch(spark, Q4, 4, None).selectExpr("*", "3L AS batch_id")
    )
    assert_same_rows(
        tables.set_aside("fts").select("batch_id"), [(2,), (None,), (None,), (3,)]
    )
    assert_same_rows(
        tables.table("fts").select("cert", "batch_id"),
        [(1, 2), (2, None), (3, None), (4, 3)],
    )


@pytest.mark.parametrize(
    "offer", [SectionTables.append_whole_batches, SectionTables.append_new_keys]
)
def test_appending_batches_is_idempotent(spark, store, awkward_dir, offer):
    tables = SectionTables(store)
    batches = read_table(spark, awkward_dir, "fts_batches")
    tables.start("fts", read_table(spark, awkward_dir, "fts_rows"))
    offer(tables, "fts", batches)
    version = store.version
    offer(tables, "fts", batches)
    assert store.version == version
    assert_same_rows(
        tables.set_aside("fts"), batches.filter("callymd IS NULL OR cert IS NULL")
    )


def test_folder_load_logs_members_and_is_incremental(spark, tmp_path):
    first_members = {
        "rpt9912/FTS1.csv": section(Q4, "A", {1: "1", 2: "2", "": "3"}),
        "rpt9912/fts2.csv": section(Q4, "A", {1: "9"}),
        "rpt9912/XYZ1.csv": section(Q4, "A", {1: "9"}),
        "rpt9912/RAT1.csv": section(Q4, "R,r", {1: "9,9"}),
        "rpt9912/CDI1.csv": "CERT,C\n1,9\n",
    }
    second_members = {
        "rpt9912/FTS3.csv": section(Q4, "A", {2: "9", 3: "9"}),
        "rpt9912/FTS4.csv": section(Q4, "B", {3: "x"}),
    }
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    for name, members in (("rpt1.zip", first_members), ("rpt2.zip", second_members)):
        write_file(tmp_path, f"in/{name}", zip_bytes(members))
        tables = load_section_folder(spark, *folders)

    assert_same_rows(
        tables.table("fts").select("cert", "a", "b"),
        [(1, 1, None), (2, 2, None), (3, None, "x")],
    )
    assert collect_tuples(
        tables.store.read(MEMBER_LOG_TABLE)
        .orderBy("archive_path", "ordinal")
        .select("status", "reason")
    ) == [
        ("appended", None),
        ("already_stored", None),
        ("refused", "unknown_section"),
        ("refused", "repeated_name"),
        ("refused", "no_key_name"),
        ("refused", "overlap"),
        ("appended", None),
    ]
    assert collect_tuples(
        tables.store.read(REJECTED_ROWS_TABLE).select("ordinal", "row_no", "reason")
    ) == [(0, 3, "bad_key")]
    stats_before = get_file_stats(tmp_path)
    load_section_folder(spark, *folders)
    assert get_file_stats(tmp_path) == stats_before


def test_each_section_is_loaded_without_reading_the_others(spark, store):
    tables = SectionTables(store)
    member = section(Q4, "A", dict.fromkeys(range(500), "1"))
    content = zip_bytes({f"rpt9912/{name}1.csv": member for name in tables.sections})
    with stages_of(spark) as stages:
        tables.load_members(Archives(archive_table(spark, {"rpt1.zip": content})))
    # Six passes: four over the keys to accept or reject members, one over the cells to infer types, and one to write.
    assert sum(stage.inputRecords() for stage in stages) < 6.5 * 500 * len(
        tables.sections
    )
    assert [
        stage.numCompleteTasks() for stage in stages if stage.outputRecords() == 500
    ] == [1, 1, 1, 1]
    assert_same_rows(
        tables.summary(), [(name, 1, Q4, 500, 500, 500) for name in tables.sections]
    )


def test_load_handles_empty_members_null_feed_and_null_or_duplicate_keys(spark, store):
    members = {
        "rpt9912/FTS1.csv": f"CERT,CALLYMD,A\n1,{Q4},5\n1,{Q4},5\n,{Q4},6\n2,,7\n",
        "rpt9912/RAT1.csv": section(Q4, "R", {}),
        "rpt9912/CDI1.csv": section(Q4, "C", {"": "x"}),
        "rpt9912/STRU1.csv": "",
    }
    archives = archive_table(spark, {"rpt1.zip": zip_bytes(members)})
    tables = SectionTables(store)
    tables.load_members(
        Archives(archives.selectExpr("* EXCEPT (feed_id)", "bigint(NULL) AS feed_id"))
    )
    assert_same_rows(tables.summary(), [("fts", None, Q4, 2, 1, 2)])
    assert list(filter(tables.exists, tables.sections)) == ["fts"]
    rejected_df = store.read(REJECTED_ROWS_TABLE)
    assert_same_rows(
        rejected_df.select("section_name", "row_no"),
        [("fts", 3), ("fts", 4), ("cdi", 1)],
    )
    assert rejected_df.columns[2:] == [
        "feed_id",
        "section_name",
        "row_no",
        "date_text",
        "cert_text",
        "cells",
        "reason",
    ]


def test_load_succeeds_with_no_members_to_extract(spark, store):
    tables = SectionTables(store)
    tables.load_members(
        Archives(
            archive_table(spark, {"rpt1.zip": zip_bytes({"rpt9912/XYZ1.csv": ""})})
        )
    )
    assert tables.summary().isEmpty() and store.read(REJECTED_ROWS_TABLE).isEmpty()
    assert collect_tuples(store.read(MEMBER_LOG_TABLE).select("status", "reason")) == [
        ("refused", "unknown_section")
    ]


def test_inner_join_reads_only_required_sections(spark):
    def make_section_df(section_name, *certs, **values):
        return table(
            spark,
            f"{section_name}_rows",
            [{"callymd": Q4, "cert": cert, **values} for cert in certs],
        )

    section_dfs = {
        "stru": make_section_df("stru", 1, 2, 2, None, name="n"),
        "fts": make_section_df("fts", 1, 2, asset=5),
        "cdi": make_section_df("cdi"),
    }
    joined = sections.join_sections_inner(section_dfs, ["Asset", "NAME", "cert"])
    assert_same_rows(joined.reports, [(Q4, 1, 5, "n")])
    assert_same_rows(
        joined.set_aside.select("cert", "reason"),
        [(2, "repeated_key")] * 2 + [(None, "bad_key")],
    )
    with pytest.raises(RequestError, match="no section has nosuch"):
        sections.join_sections_inner(section_dfs, ["NOSUCH"])
    assert checks.check_section_keys({"fts": section_dfs["fts"]}, strict=True).isEmpty()


@pytest.mark.parametrize(
    "check",
    [
        queries.check_report_dates,
        queries.check_member_headers,
        queries.check_section_keys,
        queries.check_deliveries,
    ],
)
def test_strict_checks_raise_on_violations(spark, awkward_dir, check):
    with pytest.raises(DataCheckError, match="for example"):
        check(spark, awkward_dir, strict=True)


def test_many_to_one_join_fails_on_duplicate_lookup_key(spark):
    lookup = checks.require_unique_key(
        spark.createDataFrame([(1, 5), (1, 6), (2, 7)], "id bigint, value int"), ["id"]
    )
    with pytest.raises(Exception, match='more than one row for the key {"id":1}'):
        spark.range(3).join(lookup, "id").collect()
