"""Query plan checks for cluster scalability: column pruning, few shuffles, and no skewed tasks."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quarterbook.analytics import queries as analytics
from quarterbook.analytics.lineage import holder_chains, holder_successors
from quarterbook.analytics.ownership import holder_growth_sources
from quarterbook.cli import QUERIES
from quarterbook.errors import QuarterbookError
from quarterbook.operators.deliveries import outer_join_members
from quarterbook.operators.graphs import find_roots
from quarterbook.operators.offers import decide_offers, resolve_conflict_chains
from quarterbook.operators.skew import (
    join_group_aggregates,
    join_lookup,
    repartition_by_date,
)
from quarterbook.plans.load import LoadRequests
from quarterbook.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_partitioned,
    scratch_scope,
    get_checkpoint_folder,
)
from quarterbook.session import match_scan_parallelism, small_tasks
from quarterbook.sources.archives import Archives
from tests.support.brute_force import BruteForce
from tests.support.builders import archive_table, section, table, zip_bytes
from tests.support.compare import (
    SQL_FILES,
    assert_same_rows,
    run_sql,
    read_reference_sql,
    collect_tuples,
)
from tests.support.counters import stages_of

ANALYTICS_QUERIES = sorted(
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df, task: str = "spark_partition_id()") -> float:
    task_ids = df.selectExpr(f"{task} AS task", "*").toArrow()["task"].to_pandas()
    return task_ids.value_counts(normalize=True).max()


@pytest.fixture
def like_a_cluster(spark):
    """Return a session that plans small tables like large ones, with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def a_third_in_one_group(like_a_cluster):
    return like_a_cluster.range(0, 90_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS g"
    )


@pytest.mark.parametrize("name", ANALYTICS_QUERIES)
def test_analytics_queries_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert ("Python" in plan) == (name == "name_changes")


def test_deposit_hhi_uses_single_pruned_scan_with_filter_pushdown(spark, sample_dir):
    plan = get_physical_plan(analytics.deposit_hhi(spark, sample_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "callymd:date,rssdid:bigint,rssdhcr:bigint,depdom:bigint"
    ]
    assert "GreaterThan(callymd,2011-07-21)" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "query", [analytics.bank_growth, analytics.holder_totals, analytics.name_changes]
)
def test_query_uses_single_shuffle(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("Exchange") == 1


def test_organic_growth_is_not_shuffled(spark, sample_dir):
    assert "-depdom" not in get_physical_plan(
        analytics.holder_growth_sources(spark, sample_dir)
    )


def test_growth_sources_shuffle_one_row_per_holder_and_year_under_skew(like_a_cluster):
    ids = like_a_cluster.range(0, 5000, numPartitions=32)
    banks = ids.selectExpr(
        "id AS cert", "id + 2 AS rssdid", "IF(id % 5 = 0, 1, 0) AS rssdhcr"
    )
    quarters_expr = "explode(sequence(DATE'2019-03-31', DATE'2021-03-31', INTERVAL 3 MONTH)) AS callymd"
    panel = banks.selectExpr("*", "0L AS rssdhcd", "10L AS depdom", quarters_expr)
    with stages_of(like_a_cluster) as stages:
        growth_rows = collect_tuples(holder_growth_sources(panel))
    assert (
        len(growth_rows) == 8 * 4001
        and sum(row[2] for row in growth_rows) == 8 * 5000 * 10
    )
    # Each of the two years shuffles a row per standalone bank (4,000), plus a row per task (32) for the skewed holder.
    assert stages[-1].shuffleReadRecords() == 2 * (4000 + 32)


def test_join_lookup_splits_skewed_key(a_third_in_one_group):
    group_counts = a_third_in_one_group.groupBy("g").count()
    assert (
        largest_task_share(a_third_in_one_group.join(group_counts, "g", "left")) > 0.33
    )
    assert (
        largest_task_share(join_lookup(a_third_in_one_group, group_counts, ["g"])) < 0.1
    )


def test_join_group_aggregates_distributes_skewed_group(a_third_in_one_group):
    group_counts = a_third_in_one_group.groupBy("g").count()
    joined = join_group_aggregates(
        a_third_in_one_group, group_counts, ["g"], "count", "id", hot_rows=1000
    )
    assert largest_task_share(joined) < 0.1


def test_large_quarter_is_joined_across_tasks_in_one_shuffle(spark):
    large_quarter = date(2020, 3, 31)
    small_quarter = date(2020, 6, 30)
    date_expr = f"IF(id % 10 = 0, DATE'{small_quarter}', DATE'{large_quarter}')"
    df = spark.range(20_000).selectExpr(
        "id", f"{date_expr} AS callymd", "map('A', 'x') AS cells"
    )
    reports = outer_join_members(
        repartition_by_date(df, {large_quarter: 9 << 30, small_quarter: 1 << 30}, "id"),
        ["callymd", "id", "slice"],
    )
    assert get_physical_plan(reports).count("Exchange") == 1
    assert largest_task_share(reports) < 0.1
    assert reports.select("callymd", "slice").distinct().count() == 20


def test_requests_for_one_quarter_are_distributed_across_tasks(like_a_cluster):
    member = section(date(1999, 12, 31), "A", dict.fromkeys(range(2000), "1"))
    archives = Archives(
        archive_table(
            like_a_cluster, {"a.zip": zip_bytes({"rpt9912/FTS1.csv": member})}
        )
    )
    requests = [
        {
            "request_id": request_id,
            "feed_id": 1,
            "start_text": "1999Q4",
            "var_names": ["A"],
        }
        for request_id in range(500)
    ]
    served = LoadRequests(
        archives, table(like_a_cluster, "load_requests", requests)
    ).serve()
    result_df = served.cells.select("request_id", "cert")
    assert largest_task_share(result_df) < 0.2
    expected_totals = [(10**6, sum(range(500)) * sum(range(2000)))]
    assert (
        collect_tuples(result_df.selectExpr("count(*)", "sum(request_id * cert)"))
        == expected_totals
    )
    assert "_band" not in get_physical_plan(served.unserved)


def make_chained_claims(spark, chains: int, links: int):
    """Build (offer, key) rows forming chains in which each offer shares a key with the next."""
    offers = spark.range(chains * links).selectExpr(
        "id AS offer", f"id + id div {links} AS first"
    )
    return offers.selectExpr("offer", "explode(array(first, first + 1)) AS key")


def test_independent_conflict_chains_are_resolved_in_parallel(like_a_cluster):
    accepted = resolve_conflict_chains(
        make_chained_claims(like_a_cluster, chains=100, links=4), ["key"]
    )
    assert sorted(collect_tuples(accepted)) == [(offer,) for offer in range(0, 400, 2)]
    assert largest_task_share(accepted) < 0.2


def test_job_count_grows_sublinearly_with_chain_length(spark):
    def count_jobs(links: int) -> int:
        spark.sparkContext.setJobGroup(f"chain of {links}", "")
        decisions = decide_offers(make_chained_claims(spark, 1, links), None, ["key"])
        assert decisions.where("overlap_keys = 0").count() == links / 2
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {links}")
        )

    assert count_jobs(800) < 1.5 * count_jobs(200)


def test_high_degree_holder_does_not_cause_task_skew(a_third_in_one_group):
    roots = find_roots(
        a_third_in_one_group.selectExpr("id + 10000 AS node", "g AS target")
    )
    # The result is materialized with one file per join task, so the file name identifies the task.
    assert largest_task_share(roots, task="input_file_name()") < 0.2
    banks = a_third_in_one_group.selectExpr(
        "id AS cert", "id + 1 AS rssdid", "g + 1 AS holder", "0L AS rssdhcr"
    )
    panel = banks.selectExpr(
        "*",
        "stack(2, DATE'2020-03-31', 0L, DATE'2020-06-30', holder) AS (callymd, rssdhcd)",
    )
    assert largest_task_share(holder_chains(panel)) < 0.2
    assert largest_task_share(holder_successors(panel)) < 0.2


def test_config_override_persists_until_last_context_exits(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    first = small_tasks(session)
    second = small_tasks(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(config_key, None)
    assert not session.conf.get(config_key, None)


def test_iteration_checkpoint_deletes_previous_files(spark):
    checkpoint = IterationCheckpoint(spark.range(3))
    previous_files = checkpoint.rows.inputFiles()
    checkpoint.replace(checkpoint.rows.where("id > 0"))
    assert checkpoint.rows.count() == 2 and not any(
        Path(urlparse(file).path).exists() for file in previous_files
    )


def test_partitioned_write_avoids_sort_and_pruned_scan_keeps_parallelism(
    like_a_cluster,
):
    like_a_cluster.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    like_a_cluster.conf.set("spark.sql.files.openCostInBytes", "1")
    df = like_a_cluster.range(0, 200_000, numPartitions=4).selectExpr(
        "id % 4 AS part", "id"
    )
    with stages_of(like_a_cluster) as stages:
        materialized_df = materialize_partitioned(df, ["part"], 4)
    assert materialized_df.columns == df.columns and [
        stage.peakExecutionMemory() for stage in stages
    ] == [0]
    with match_scan_parallelism(materialized_df):
        assert (
            materialized_df.where("part = 0").rdd.getNumPartitions()
            > 0.9 * materialized_df.rdd.getNumPartitions()
        )


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(master, folder):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": folder}, sparkContext=context
        )

    assert (
        get_checkpoint_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert get_checkpoint_folder(make_fake_session("local[2]", None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(QuarterbookError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(make_fake_session(master, None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(spark.range(3))
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "name",
    [
        "holder_chains",
        "ownership_networks",
        "peer_percentiles",
        "append_batches_strict",
    ],
)
def test_results_survive_executor_loss(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    context = spark.sparkContext._jsc
    expected = collect_tuples(result)
    assert not context.getPersistentRDDs()
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "export_panel",
        "export_section_tables",
        "serve_load_requests",
        "peer_percentiles",
        "size_class_summary",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    # The patch target must match the name under which these modules import session.BROADCAST_ENTRIES.
    for module in ("operators.skew", "sources.archives"):
        monkeypatch.setattr(f"quarterbook.{module}.BROADCAST_ENTRIES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = (
        run_sql(awkward_dir, read_reference_sql(name))
        if name in SQL_FILES
        else getattr(BruteForce(awkward_dir), name)()
    )
    assert_same_rows(QUERIES[name](session, awkward_dir), expected)
