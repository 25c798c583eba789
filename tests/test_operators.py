"""Tests for the generic operators, with size thresholds lowered so small inputs exercise the large-input code paths."""

import random
import statistics
from collections import defaultdict

import pytest

from quarterbook.operators.graphs import connected_components, find_roots
from quarterbook.operators.offers import decide_offers
from quarterbook.operators.skew import join_group_aggregates
from tests.support.compare import assert_same_rows, collect_tuples


def test_find_roots_resolves_long_chains_and_detects_cycles(spark):
    chain = [("a", node, node - 1) for node in range(1, 700)]
    cycles = [("b", node, (node + 1) % 64) for node in range(64)] + [
        ("b", 99, 3),
        ("b", 100, 100),
    ]
    edges_df = spark.createDataFrame(
        chain + cycles, "scope string, node bigint, target bigint"
    )
    expected = [("a", node, 0, node, False) for _, node, _ in chain] + [
        ("b", n, None, None, True) for _, n, _ in cycles
    ]
    assert_same_rows(find_roots(edges_df, ["scope"]), expected)


def test_connected_components_of_paths_stars_and_trees(spark):
    rng = random.Random(1)
    components = [range(300), range(1000, 1200), range(2000, 2100), range(-2, 0)]
    edges = (
        [(n - 1, n) for n in components[0][1:]]
        + [(n, 1000) for n in components[1]]
        + [(-1, -2), (-2, -1)]
    )
    edges += [(n, rng.randrange(2000, n)) for n in components[2][1:] for _ in range(2)]
    actual = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(list, components))
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("links", [0, 400])
def test_decide_offers_matches_sequential_processing(spark, links):
    rng = random.Random(2)
    offers = {
        offer: list(range(3 * offer - rng.randrange(5), 3 * offer + 4))
        for offer in range(-links - 9, -9)
    }
    offers |= {offer: [offer, offer + 1] for offer in range(min(links, 40))}
    offers |= {100 + offer: rng.choices(range(100, 130), k=3) for offer in range(30)}
    offers |= {
        200: [300],
        201: [300, 301],
        202: list(range(301, 360)),
        203: list(range(301, 360)),
    }
    stored_keys, expected = {7, 101}, []
    stored_keys_df = spark.createDataFrame(
        [(key,) for key in stored_keys], "key bigint"
    )
    for offer, keys in offers.items():
        overlap = len(stored_keys & set(keys))
        expected.append((offer, len(keys), len(set(keys)), overlap))
        stored_keys |= set() if overlap else set(keys)
    offer_keys = [(offer, key) for offer, keys in offers.items() for key in keys]
    offer_keys_df = spark.createDataFrame(offer_keys, "offer bigint, key bigint")
    assert_same_rows(decide_offers(offer_keys_df, stored_keys_df, ["key"]), expected)


def test_join_group_aggregates_matches_left_join_on_skewed_keys(spark):
    df = spark.range(400).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 380 THEN id % 30 END AS g"
    )
    aggregates_df = df.filter("g < 25").groupBy("g").count()
    joined_df = join_group_aggregates(
        df, aggregates_df, ["g"], "count", "id", hot_rows=100
    )
    assert_same_rows(joined_df, df.join(aggregates_df, "g", "left"))
