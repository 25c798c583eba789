"""Sequential batch inserts, where a batch is accepted only if none of its keys is already stored at that point.

Whether a batch is accepted depends on the earlier ones, but all batches are resolved together, in a few passes over
their keys rather than one job each. The ``offer`` column identifies a batch and defines the insert order.
A *claim* is a distinct pair of offer and key.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.functions.sql import exprs
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.keys import anti_join
from quarterbook.operators.skew import join_lookup
from quarterbook.scratch import IterationCheckpoint, materialize
from quarterbook.session import get_parallelism

_OFFERS_PER_BATCH = 10_000


def decide_offers(
    df: DataFrame, stored_keys: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return one row per offer with its ``row_count``, distinct ``batch_keys`` and conflicting ``overlap_keys``.

    ``overlap_keys`` counts the keys already stored when the offer is processed; the offer is accepted if it is 0.
    The keys of ``df`` must not be null.
    """
    claims = materialize(df.groupBy("offer", *key).agg(*exprs("count(*) AS row_count")))
    conflicting_keys = _find_conflicting_keys(claims, stored_keys, key)
    conflicts = materialize(
        join_lookup(claims.drop("row_count"), conflicting_keys, key, "inner")
    )
    unresolved_claims = anti_join(
        conflicts, conflicts.filter("stored"), ["offer"]
    ).drop("stored")
    accepted = _resolve_accepted_offers(unresolved_claims, key)
    key_owners = conflicts.join(accepted, "offer", "left_semi").selectExpr(
        *key, "offer AS owner"
    )
    rejected = conflicts.join(key_owners, list(key), "left").filter(
        "stored OR owner < offer"
    )
    combined = claims.selectExpr("offer", "row_count", "false AS lost").union(
        rejected.selectExpr("offer", "0", "true")
    )
    return combined.groupBy("offer").agg(
        *exprs(
            "sum(row_count) AS row_count",
            "count_if(NOT lost) AS batch_keys",
            "count_if(lost) AS overlap_keys",
        )
    )


def _find_conflicting_keys(
    claims: DataFrame, stored_keys: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return offered keys that are ``stored`` or in multiple offers. Only these, usually few, can cause a rejection."""
    occurrences = claims.selectExpr(*key, "false AS stored")
    if stored_keys is not None:
        occurrences = occurrences.union(stored_keys.selectExpr(*key, "true"))
    key_stats = occurrences.groupBy(*key).agg(
        *exprs("count_if(NOT stored) AS offers", "bool_or(stored) AS stored")
    )
    return key_stats.filter("offers > IF(stored, 0, 1)").drop("offers")


def _resolve_accepted_offers(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """Accept each offer that is the earliest for all its keys, and repeat while that halves the unresolved claims.

    This resolves resent batches and hot keys of any size using only joins. A chain in which each batch overlaps the
    next would need one pass per link, so the remaining claims fall back to a sequential scan.
    """
    accepted = [materialize(_find_leading_offers(claims, key))]
    unresolved = IterationCheckpoint(_get_unresolved_claims(claims, accepted[-1], key))
    previous_count = None
    while unresolved_count := unresolved.rows.count():
        if previous_count and 2 * unresolved_count > previous_count:
            accepted.append(materialize(resolve_conflict_chains(unresolved.rows, key)))
            break
        accepted.append(materialize(_find_leading_offers(unresolved.rows, key)))
        unresolved.replace(_get_unresolved_claims(unresolved.rows, accepted[-1], key))
        previous_count = unresolved_count
    return reduce(DataFrame.union, accepted)


def _find_leading_offers(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    earliest = (
        claims.groupBy(*key)
        .agg(*exprs("min(offer) AS offer"))
        .selectExpr("offer", "-1 AS unled")
    )
    counts = (
        claims.selectExpr("offer", "1 AS unled")
        .union(earliest)
        .groupBy("offer")
        .agg(*exprs("sum(unled) AS unled"))
    )
    return counts.filter("unled = 0").selectExpr("offer")


def _get_unresolved_claims(
    claims: DataFrame, accepted: DataFrame, key: Sequence[str]
) -> DataFrame:
    accepted_keys = claims.join(accepted, "offer", "left_semi").selectExpr(*key)
    return anti_join(
        claims, claims.join(accepted_keys, list(key), "left_semi"), ["offer"]
    )


def resolve_conflict_chains(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the accepted offers among distinct claims, using one scan of each chain of offers that share keys.

    Each chain must be processed in order, but chains are independent and are distributed across tasks. Keys claimed
    by the same offers have the same outcome, so they are deduplicated into one ``contest`` and the scan scales with
    offers rather than rows. The scan is streamed and keeps state for a contest only until its last offer is processed.
    """
    key = list(key)
    signature_cols = ["last_offer", "rivals", "digest_1", "digest_2"]
    digests = (f"bit_xor(xxhash64({seed}, offer)) AS digest_{seed}" for seed in (1, 2))
    key_signatures = claims.groupBy(*key).agg(
        *exprs("max(offer) AS last_offer", "count(*) AS rivals", *digests)
    )
    deduped = key_signatures.groupBy(*signature_cols).agg(
        *exprs(f"min(struct({', '.join(key)})) AS key")
    )
    contests = materialize(
        deduped.selectExpr(
            "key.*", "last_offer", "monotonically_increasing_id() AS contest"
        )
    )
    entries = materialize(
        claims.join(contests, key).selectExpr(
            "offer", "contest", "offer = last_offer AS is_last"
        )
    )
    min_contests = entries.groupBy("offer").agg(*exprs("min(contest) AS a"))
    components = connected_components(
        join_lookup(entries, min_contests, ["offer"]).selectExpr("a", "contest AS b")
    )
    with_component = entries.join(
        components.withColumnRenamed("node", "contest"), "contest", "left"
    )
    chains = with_component.selectExpr(
        "coalesce(component, contest) AS chain", *entries.columns
    )
    ordered = chains.repartition(
        get_parallelism(claims.sparkSession), "chain"
    ).sortWithinPartitions("chain", "offer")
    return ordered.mapInArrow(_resolve_chain_batches, claims.selectExpr("offer").schema)


def _resolve_chain_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if first_batch := next(batches, None):
        accepted = _winners(
            row for batch in chain([first_batch], batches) for row in batch.to_pylist()
        )
        while chunk := list(islice(accepted, _OFFERS_PER_BATCH)):
            yield pa.record_batch({"offer": pa.array(chunk, first_batch["offer"].type)})


def _winners(rows: Iterator[dict]) -> Iterator:
    claimed_contests = set()
    for offer, entries in groupby(rows, itemgetter("offer")):
        is_last_by_contest = {entry["contest"]: entry["is_last"] for entry in entries}
        if claimed_contests.isdisjoint(is_last_by_contest):
            claimed_contests.update(is_last_by_contest)
            yield offer
        claimed_contests.difference_update(
            filter(is_last_by_contest.get, is_last_by_contest)
        )
