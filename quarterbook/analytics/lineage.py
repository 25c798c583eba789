"""Ownership graph traversal: holder hierarchies, takeover succession and common-ownership networks."""

from pyspark.sql import DataFrame

from quarterbook.analytics.ownership import with_top_holder
from quarterbook.functions.holders import known_id
from quarterbook.functions.sql import exprs
from quarterbook.operators.graphs import connected_components, find_roots
from quarterbook.operators.skew import join_group_aggregates
from quarterbook.operators.timeline import (
    follows_banks_by_cert,
    latest_date_subquery,
    with_next_quarter,
)
from quarterbook.scratch import materialize


@follows_banks_by_cert
def holder_chains(panel: DataFrame) -> DataFrame:
    """Find the root holder and ownership chain length, per date, for each bank with a direct holder.

    If several banks share an ``rssdid``, the lowest cert defines its edge. Root and length are null when ``in_cycle``.
    """
    ids = panel.selectExpr(
        "callymd",
        "cert",
        f"{known_id('rssdid')} AS node",
        f"{known_id('rssdhcd')} AS target",
    )
    subsidiaries = ids.filter("target IS NOT NULL AND NOT target <=> node")
    edges = (
        subsidiaries.filter("node IS NOT NULL")
        .groupBy("callymd", "node")
        .agg(*exprs("min_by(target, cert) AS target"))
    )
    # Only the few banks that hold other banks can be intermediate nodes, so limit the traversal to them.
    holders = subsidiaries.selectExpr("callymd", "target AS node").distinct()
    roots = find_roots(
        edges.join(holders, ["callymd", "node"], "left_semi"), ["callymd"]
    )
    return subsidiaries.join(
        roots.withColumnRenamed("node", "target"), ["callymd", "target"], "left"
    ).selectExpr(
        "callymd",
        "cert",
        "IF(in_cycle IS NULL, target, root) AS root_rssd",
        "CAST(IF(in_cycle IS NULL, 0, hops) + 1 AS int) AS chain_length",
        "in_cycle IS TRUE AS in_cycle",
    )


@follows_banks_by_cert
def holder_successors(panel: DataFrame) -> DataFrame:
    """Find each top holder's ``successor`` and the ``final_holder`` at the end of its takeover chain.

    The successor is the top holder that owns the largest number of its banks one quarter after its ``last_date``.
    """
    paired = with_next_quarter(with_top_holder(panel), ["top_rssd"])
    changes = paired.filter("top_rssd IS NOT NULL AND NOT top_rssd <=> top_rssd_next")
    candidates = changes.groupBy("top_rssd", "callymd", "top_rssd_next").agg(
        *exprs("count(top_rssd_next) AS banks")
    )
    latest = candidates.groupBy("top_rssd").agg(
        *exprs("max(struct(callymd, banks, ~top_rssd_next, top_rssd_next)) AS last")
    )
    holders = materialize(
        latest.selectExpr(
            "top_rssd", "last.callymd AS last_date", "last.top_rssd_next AS successor"
        )
    )
    roots = find_roots(
        holders.filter("successor IS NOT NULL").selectExpr(
            "top_rssd AS node", "successor AS target"
        )
    )
    resolved = holders.join(
        roots.withColumnRenamed("node", "top_rssd"), "top_rssd", "left"
    ).selectExpr(
        *holders.columns,
        "coalesce(root, top_rssd) AS final_holder",
        "CAST(coalesce(hops, 0) AS int) AS hops",
    )
    final_holders = holders.filter("successor IS NULL").selectExpr(
        "top_rssd AS final_holder", "last_date AS final_date"
    )
    with_dates = resolved.join(final_holders, "final_holder").withColumn(
        "latest", latest_date_subquery(panel)
    )
    return with_dates.selectExpr(
        *resolved.columns, "final_date = latest AS still_active"
    )


@follows_banks_by_cert
def ownership_networks(panel: DataFrame) -> DataFrame:
    """Assign each bank to the connected component of banks ever linked by top holders, identified by its lowest cert.

    Nodes are holders, connected if a bank has belonged to both. Banks sharing one holder do not form pairwise edges.
    """
    by_bank = (
        with_top_holder(panel).selectExpr("cert", "top_rssd").distinct().groupBy("cert")
    )
    banks = materialize(
        by_bank.agg(
            *exprs("min(top_rssd) AS node", "collect_list(top_rssd) AS holders")
        )
    )
    components = connected_components(
        banks.selectExpr("node AS a", "explode(holders) AS b")
    )
    labeled_banks = banks.join(components, "node", "left").selectExpr(
        "cert", "coalesce(component, node) AS component"
    )
    members = labeled_banks.union(components.selectExpr("NULL", "component")).filter(
        "component IS NOT NULL"
    )
    networks = members.groupBy("component").agg(
        *exprs(
            "min(cert) AS lowest_cert",
            "count(cert) AS banks",
            "greatest(count_if(cert IS NULL), 1) AS holders",
        )
    )
    return join_group_aggregates(
        labeled_banks, networks, ["component"], "banks", "cert"
    ).selectExpr(
        "cert",
        "coalesce(lowest_cert, cert) AS network_id",
        "coalesce(banks, 1) AS network_banks",
        "coalesce(holders, 0) AS network_holders",
    )
