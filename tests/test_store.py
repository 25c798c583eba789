"""Tests for the store: atomic commits, schema evolution without rewrites, and immutable data files."""

from datetime import date

import pytest

from quarterbook.errors import ConcurrentWriteError, RequestError
from quarterbook.sources.store import Store
from tests.support.builders import get_file_stats
from tests.support.compare import assert_same_rows

Q1, Q2 = date(2020, 3, 31), date(2020, 6, 30)


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "callymd date, value bigint")


def test_reopened_store_finds_tables_case_insensitively(spark, tmp_path):
    folder = str(tmp_path / "odd [name] {x} 5%")
    Store(spark, folder).append(
        "FTS", make_dated_df(spark, (Q1, 1), (None, 2)), partition_by="callymd"
    )
    reopened = Store(spark, folder)
    assert (
        reopened.names() == ["fts"]
        and reopened.exists("Fts")
        and not reopened.exists("rat")
    )
    assert_same_rows(reopened.read("fts"), [(Q1, 1), (None, 2)])
    assert_same_rows(reopened.read("fts", [None, Q2]), [(None, 2)])
    with pytest.raises(RequestError, match="no table"):
        reopened.read("rat")


def test_failed_transaction_is_rolled_back(spark, store):
    store.append("a", make_dated_df(spark, (Q1, 1)))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.replace("a", make_dated_df(spark, (Q1, 2)))
        store.append("b", make_dated_df(spark, (Q1, 3)))
        store.marks["seen"] = 1
        assert Store(spark, store.folder).names() == ["a"]
        raise KeyboardInterrupt
    for reader in (store, Store(spark, store.folder)):
        assert reader.names() == ["a"] and not reader.marks
        assert_same_rows(reader.read("a"), [(Q1, 1)])


def test_concurrent_write_is_rejected(spark, store):
    stale_writer = Store(spark, store.folder)
    store.append("a", make_dated_df(spark, (Q1, 1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append("a", make_dated_df(spark, (Q1, 2)))
    assert_same_rows(stale_writer.read("a"), [(Q1, 1)])


@pytest.mark.parametrize("partition_by", [None, "callymd"])
def test_schema_evolution_does_not_rewrite_files(spark, store, tmp_path, partition_by):
    store.append("t", make_dated_df(spark, (Q1, 1)), partition_by)
    stats_before = get_file_stats(tmp_path)
    store.append(
        "t",
        spark.createDataFrame(
            [(True, 2.5, Q1)], "flag boolean, VALUE double, callymd date"
        ),
    )
    assert_same_rows(store.read("t"), [(Q1, 1.0, None), (Q1, 2.5, True)])
    store.append(
        "t", spark.createDataFrame([(Q2, "n.a.")], "callymd date, value string")
    )
    store.append("t", make_dated_df(spark, (Q2, 4)))
    assert store.read("t").dtypes == [
        ("callymd", "date"),
        ("value", "string"),
        ("flag", "boolean"),
    ]
    assert_same_rows(
        store.read("t"),
        [(Q1, "1", None), (Q1, "2.5", True), (Q2, "n.a.", None), (Q2, "4", None)],
    )
    assert stats_before.items() <= get_file_stats(tmp_path).items()
    with pytest.raises(RequestError, match="can't hold both"):
        store.append("t", spark.createDataFrame([(Q2, 1)], "callymd date, flag bigint"))


def test_replace_dates_overwrites_only_target_partitions(spark, store):
    store.append("t", make_dated_df(spark, (Q1, 1), (Q2, 2)), partition_by="callymd")
    q1_path = store.paths("t")[0]
    store.replace_dates("t", make_dated_df(spark, (Q2, 3)), [Q2])
    assert_same_rows(store.read("t"), [(Q1, 1), (Q2, 3)])
    with pytest.raises(RequestError, match="outside"):
        store.replace_dates("t", make_dated_df(spark, (Q1, 9)), [Q2])
    store.replace_dates("t", make_dated_df(spark), [Q2])
    assert store.paths("t") == [q1_path]


def test_empty_table_preserves_schema(spark, store):
    assert store.replace("t", make_dated_df(spark), partition_by="callymd").dtypes == [
        ("callymd", "date"),
        ("value", "bigint"),
    ]


@pytest.mark.parametrize(("partition_by", "paths"), [(None, 1), ("callymd", 2)])
def test_compaction_preserves_rows(spark, store, partition_by, paths):
    rows = [(Q1, 1), (Q1, 1), (Q2, 2), (Q1, 3)]
    for row in rows:
        store.append("t", make_dated_df(spark, row), partition_by)
    store.compact("t", most_writes=2)
    assert len(store.paths("t")) == paths
    assert_same_rows(store.read("t"), rows)
