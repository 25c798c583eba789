"""Tests that Python worker batches stay within a few megabytes regardless of task size. All deliveries are synthetic."""

from datetime import date
from zipfile import ZIP_STORED

import pytest
from pyspark.sql.functions import lit, size

from quarterbook.operators.comparisons import find_duplicate_variable_conflicts
from quarterbook.operators.wide import pivot_cells
from quarterbook.sources.archives import Archives
from tests.support.builders import section, zip_bytes
from tests.support.compare import collect_tuples

QUARTER_END = date(1999, 12, 31)


@pytest.fixture
def session_limited_to(spark, monkeypatch):
    """Return a session factory that makes ``mapInArrow`` fail if an input or output batch exceeds a limit in MiB."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def create_session(max_batch_mib: int):
        def check_batch_sizes(batches):
            for batch in batches:
                if batch.nbytes > max_batch_mib << 20:
                    raise MemoryError(f"a batch of {batch.nbytes} bytes")
                yield batch

        def checked_map_in_arrow(df, func, schema):
            return original_map_in_arrow(
                df,
                lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
                schema,
            )

        monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
        return spark.newSession()

    return create_session


def make_feed_archives(session, archive: bytes, num_feeds: int) -> Archives:
    feeds_df = session.range(num_feeds).selectExpr(
        "concat(id, '/rpt.zip') AS archive_path",
        "id AS feed_id",
        "timestamp_micros(0) AS delivered_at",
    )
    return Archives(feeds_df.withColumn("zip_bytes", lit(archive)))


def test_archive_and_member_input_batches_stay_within_size_limit(session_limited_to):
    session = session_limited_to(8)
    note = "x" * (1 << 18)
    num_feeds = 24 * session.sparkContext.defaultParallelism
    members = {
        "rpt9912/FTS1.csv": section(QUARTER_END, "A,NOTE", {7: f"1,{note}"}),
        "rpt9912/CDI1.csv": section(QUARTER_END, "A,REMARK", {7: f"2,{note}"}),
    }
    conflicts_df = find_duplicate_variable_conflicts(
        make_feed_archives(session, zip_bytes(members, ZIP_STORED), num_feeds)
    )
    assert sorted(collect_tuples(conflicts_df)) == [
        (feed, QUARTER_END, 7, "A", 1, "1", "2") for feed in range(num_feeds)
    ]


def test_wide_header_output_batches_stay_within_size_limit(session_limited_to):
    session = session_limited_to(8)
    num_feeds = session.sparkContext.defaultParallelism
    header = section(QUARTER_END, ",".join(f"VARIABLE{i}" for i in range(2000)), {})
    archive = zip_bytes({f"rpt9912/FTS{i}.csv": header for i in range(200)})
    headers_df = make_feed_archives(session, archive, num_feeds).headers()
    assert collect_tuples(headers_df.groupBy(size("names")).count()) == [
        (2002, 200 * num_feeds)
    ]


def test_pivot_limits_output_batch_size_for_wide_sparse_rows(session_limited_to):
    ids_df = session_limited_to(20).range(0, 6000, numPartitions=1)
    cells_df = ids_df.selectExpr(
        "id", "map(concat('V', id % 1000), string(id)) AS cells"
    )
    pivoted_df = pivot_cells(cells_df, {f"V{i}": "bigint" for i in range(1000)})
    expected = [
        (row, row if row % 1000 == 0 else None, row if row % 1000 == 999 else None)
        for row in range(6000)
    ]
    assert collect_tuples(pivoted_df.select("id", "v0", "v999")) == expected


def test_pivot_limits_input_batch_size_for_large_rows(session_limited_to):
    ids_df = session_limited_to(8).range(0, 300, numPartitions=1)
    cells_df = ids_df.selectExpr(
        "id", "map('NOTE', repeat('x', 50000 + int(id))) AS cells"
    )
    pivoted_df = pivot_cells(cells_df, {"NOTE": "string"})
    assert collect_tuples(pivoted_df.selectExpr("id", "length(note)")) == [
        (row, 50000 + row) for row in range(300)
    ]
