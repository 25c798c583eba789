"""Near-duplicate detection: HyperMinHash LSH finds candidates, sketches filter them and exact Jaccard verifies them.

Documents with the same word sequence are first collapsed into one *node*. No bucket is self-joined, whatever its size:

1. Compare each node with the first node of each of its LSH buckets. This resolves most buckets.
2. A bucket whose nodes still span several groups may contain more matches. Its nodes go into an exact prefix-filter
   join (Xiao, Wang, Lin and Yu, 2008), which uses rare shingles to prune texts that only share a passage or differ too
   much from a template. Compare each remaining node with the most likely match for each of its prefix shingles.
3. Compare that join's remaining pairs, but only where the nodes belong to different groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quarterbook.errors import RequestError
from quarterbook.functions.sql import exprs
from quarterbook.llm import hyperminhash
from quarterbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    nest_input,
    unnest_input,
    join_verdicts,
)
from quarterbook.llm.hyperminhash import BUCKETS
from quarterbook.llm.ragged import Ragged
from quarterbook.llm.shingles import shingle_hashes, shingle_set, word_sequence_digests
from quarterbook.llm.tasks import Batches, map_batches, iter_batch_slices
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.skew import broadcast_if_small, is_broadcastable, join_lookup
from quarterbook.scratch import materialize, create_scratch_folder, scratch_scope

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Documents within a node are never compared, so the key uses a digest that resists deliberate collisions.
_CONTENT_KEY = ["n_shingles", "digest_head", "digest_tail"]
_CANONICAL_SORT_KEY = "struct(doc_id IS NULL AS nameless, doc_id, id_key, text_key)"


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and a ``kept`` flag for each row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``percent``, and groups are the
    connected components of the matches. A match exactly at the threshold is missed with probability at most
    ``hyperminhash.MISS_PROBABILITY``; there are no false positives. ``n_shingles`` counts distinct 64-bit hashes. Null,
    empty and blank texts have no shingles and form singleton groups. Long texts are not truncated. ``component_id`` is
    null only if all ids in the group are null. Rows that share an id are each grouped by their own text. ``kept`` only
    means that ``doc_id`` equals ``component_id``, so duplicate rows get the same value. Other columns are ignored.
    """
    return _assign_groups(documents, shingle_words, percent).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``group_near_duplicates`` group. No columns are added."""
    kept_expr = "id_key = keeper.id_key AND text_key = keeper.text_key AS kept"
    by_document = _assign_groups(documents, shingle_words, percent).groupBy(
        *DOCUMENT_KEY, *exprs(kept_expr)
    )
    verdicts = materialize(
        by_document.agg(*exprs("count(*) AS repeats")).filter("NOT kept OR repeats > 1")
    )
    return unnest_input(
        join_verdicts(nest_input(documents, *DOCUMENT_KEY_COLUMNS), verdicts).filter(
            "kept"
        )
    )


def _assign_groups(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Label each row with ``keeper``, the canonical document of its group."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise RequestError(
            "shingles need at least one word, and the similarity must be 1 to 100 percent"
        )
    binary_text_expr = "binary(coalesce(text, '')) AS text"
    texts = documents.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "bigint(doc_id) AS doc_id", binary_text_expr
    )
    output_folder = create_scratch_folder(documents.sparkSession)
    with scratch_scope():
        sketches = materialize(_compute_sketches(texts, shingle_words))
        by_content = sketches.filter("n_shingles > 0").groupBy(*_CONTENT_KEY)
        distinct = by_content.agg(
            *exprs(
                f"min({_CANONICAL_SORT_KEY}) AS first",
                "any_value(registers) AS registers",
            )
        )
        nodes = materialize(
            distinct.selectExpr("monotonically_increasing_id() AS node", "*")
        )
        groups = _find_connected_groups(texts, nodes, shingle_words, percent)
        assigned = sketches.join(nodes, _CONTENT_KEY, "left").join(
            groups.keepers(), "node", "left"
        )
        canonical_expr = f"coalesce(keeper, first, {_CANONICAL_SORT_KEY}) AS keeper"
        return materialize(
            assigned.selectExpr(*DOCUMENT_KEY, "doc_id", "n_shingles", canonical_expr),
            output_folder,
        )


def _find_connected_groups(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, percent: int
) -> "_Groups":
    """Find the near-duplicate groups among nodes that share an LSH bucket."""
    bands = _assign_band_buckets(nodes, hyperminhash.band_width(percent / 100))
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(*exprs("min(node) AS pivot", "count(*) AS size"))
        .filter("size > 1")
    )
    members = materialize(join_lookup(bands, shared_buckets, ["bucket"], "inner"))
    candidate_nodes = nodes.join(
        broadcast_if_small(members.select("node").distinct()), "node"
    )
    groups = _Groups(texts, candidate_nodes, shingle_words, percent)
    groups.link(members.filter("node != pivot").selectExpr("node AS a", "pivot AS b"))

    large_bucket_members = members.filter("size > 2")
    by_bucket = large_bucket_members.join(
        groups.lookup(groups.components), "node"
    ).groupBy("bucket")
    unresolved_buckets = by_bucket.agg(
        *exprs("min(component) != max(component) AS divided")
    ).filter("divided")
    unresolved_nodes = (
        join_lookup(large_bucket_members, unresolved_buckets, ["bucket"], "inner")
        .select("node")
        .distinct()
    )
    prefixes = materialize(
        _build_prefix_index(
            groups.texts.join(groups.lookup(unresolved_nodes), "node"),
            shingle_words,
            percent,
        )
    )
    if not prefixes.isEmpty():
        groups.link(_find_likeliest_pairs(prefixes))
        groups.link(
            _find_cross_group_pairs(
                prefixes.join(groups.lookup(groups.components), "node")
            )
        )
    return groups


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch, batch_texts in iter_batch_slices(batches):
            hashes = shingle_hashes(batch_texts, shingle_words)
            registers = Ragged(
                hyperminhash.build_sketches(hashes).ravel(),
                np.arange(len(hashes) + 1) * BUCKETS,
            )
            passthrough = batch.drop_columns("text")
            columns = [
                *passthrough.columns,
                hashes.lengths,
                *word_sequence_digests(batch_texts),
                registers.to_binary(),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough.column_names, *_CONTENT_KEY, "registers"]
            )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in [*DOCUMENT_KEY, "doc_id", *_CONTENT_KEY]
    )
    return map_batches(texts, sketch_batches, f"{bigint_fields}, registers binary")


def _decode_registers(column: pa.Array) -> np.ndarray:
    return Ragged.from_arrow(column).values.view("<u2").reshape(-1, BUCKETS)


def _assign_band_buckets(nodes: DataFrame, width: int) -> DataFrame:
    def hash_bands(batches: Batches) -> Batches:
        for batch, _ in iter_batch_slices(batches, "registers"):
            keys = hyperminhash.band_keys(_decode_registers(batch["registers"]), width)
            yield pa.record_batch(
                {
                    "bucket": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    return map_batches(
        nodes.select("node", "registers"), hash_bands, "bucket bigint, node bigint"
    )


def _build_prefix_index(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Index each node's prefix shingles: those that could be the rarest one it shares with a matching node.

    In that case the overlap is limited to this shingle and the node's more frequent ones. That gives an upper bound
    on the size of the matching node's set, stored as the entry's ``reach``.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch, batch_texts in iter_batch_slices(batches):
            hashes = shingle_hashes(batch_texts, shingle_words)
            node_ids, sizes = (
                np.repeat(column, hashes.lengths)
                for column in (batch["node"].to_numpy(), hashes.lengths)
            )
            yield pa.record_batch(
                {
                    "shingle": hashes.values.view(np.int64),
                    "node": node_ids,
                    "size": sizes,
                }
            )

    shingles = map_batches(
        texts, explode_shingles, "shingle bigint, node bigint, size bigint"
    )
    shared = join_lookup(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    ranked = shared.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS overlap",
    )
    size_bound_expr = f"overlap * {100 + percent}L div {percent} - size AS reach"
    return ranked.filter(f"100L * overlap >= {percent} * size").selectExpr(
        "shingle", "node", "size", size_bound_expr
    )


def _find_likeliest_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each entry with the node that has the least unique content for that shingle, typically the original text."""
    best_match_expr = "max(struct(reach / size AS slack, node, size, reach)) AS other"
    pairs = join_lookup(
        prefixes,
        prefixes.groupBy("shingle").agg(*exprs(best_match_expr)),
        ["shingle"],
        "inner",
    )
    return pairs.filter("size <= other.reach AND other.size <= reach").selectExpr(
        "node AS a", "other.node AS b"
    )


def _find_cross_group_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all pairs that pass the prefix filter, joining to groups first to avoid generating within-group pairs."""
    # The smaller set in a pair must satisfy size <= reach, which prunes most entries.
    smaller = prefixes.filter("size <= reach").selectExpr(
        "shingle", "component AS target", "struct(*) AS other"
    )
    group_bounds = exprs(
        "min(other.size) AS least_size", "max(other.reach) AS most_reach"
    )
    probes = prefixes.join(
        smaller.groupBy("shingle", "target").agg(*group_bounds), "shingle"
    )
    probes = probes.filter(
        "target != component AND least_size <= least(size, reach) AND size <= most_reach"
    )
    size_filter = "other.size <= least(size, reach) AND size <= other.reach"
    return (
        probes.join(smaller, ["shingle", "target"])
        .filter(size_filter)
        .selectExpr("node AS a", "other.node AS b")
    )


class _Groups:
    """Candidate nodes, their texts, and the connected ``components`` formed by the matches verified so far."""

    def __init__(
        self, texts: DataFrame, nodes: DataFrame, shingle_words: int, percent: int
    ):
        self._shingle_words = shingle_words
        self._percent = percent
        self._nodes = materialize(
            nodes.select("node", "n_shingles", "registers", "first")
        )
        self._few_nodes = is_broadcastable(self._nodes, entries="5")
        canonical_keys = self.lookup(
            self._nodes.select("node", "first.id_key", "first.text_key")
        )
        # Only duplicate input rows produce multiple matches in this join.
        self.texts = materialize(
            texts.join(canonical_keys, DOCUMENT_KEY).select("node", "text").distinct()
        )
        self.components = self._nodes.selectExpr("node", "node AS component")

    def lookup(self, node_df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the node count is small. ``node_df`` must hold at most a few numbers per node."""
        return broadcast(node_df) if self._few_nodes else node_df

    def link(self, candidates: DataFrame) -> None:
        """Verify candidate node pairs (``a``, ``b``) and merge the groups of those that match."""
        pairs = candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        cross_group = (
            _join_node_attributes(pairs, self.lookup(self.components))
            .filter("a_component != b_component")
            .distinct()
        )
        with_sketches = _join_node_attributes(
            cross_group, self._nodes.select("node", "n_shingles", "registers")
        )
        likely_pairs = materialize(
            _filter_candidate_pairs(with_sketches, self._percent)
        )
        if likely_pairs.isEmpty():
            return
        texts = self.texts.join(
            self.lookup(
                likely_pairs.selectExpr("explode(array(a, b)) AS node").distinct()
            ),
            "node",
        )
        merged = connected_components(
            _verify_candidate_pairs(
                _join_node_attributes(likely_pairs, texts),
                self._shingle_words,
                self._percent,
            )
        )
        remapped = self.components.join(
            self.lookup(merged.toDF("component", "united")), "component", "left"
        )
        self.components = materialize(
            remapped.selectExpr("node", "coalesce(united, component) AS component")
        )

    def keepers(self) -> DataFrame:
        """Map each ``node`` to its group's canonical document (``keeper``), with a broadcast hint if small."""
        assigned = self._nodes.join(self.lookup(self.components), "node")
        canonical_docs = self.lookup(
            assigned.groupBy("component").agg(*exprs("min(first) AS keeper"))
        )
        return self.lookup(
            join_lookup(self.components, canonical_docs, ["component"], "inner").select(
                "node", "keeper"
            )
        )


def _join_node_attributes(pairs: DataFrame, node_df: DataFrame) -> DataFrame:
    """Join the per-``node`` columns of ``node_df`` to both sides of each pair, as ``a_COLUMN`` and ``b_COLUMN``."""
    for side in "ba":
        pairs = pairs.join(
            node_df.toDF(
                *(
                    side if name == "node" else f"{side}_{name}"
                    for name in node_df.columns
                )
            ),
            side,
        )
    return pairs


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose estimated similarity is at least the threshold minus the margin of error."""
    output_schema = pairs.select("a", "b", "a_component", "b_component").schema

    def filter_batches(batches: Batches) -> Batches:
        for batch, _ in iter_batch_slices(batches, "a_registers"):
            sketches = [_decode_registers(batch[f"{side}_registers"]) for side in "ab"]
            sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in "ab"]
            estimates = hyperminhash.estimate_jaccard(*sketches, *sizes)
            lower_bounds = percent / 100 - hyperminhash.estimate_margin(
                *sketches, percent / 100
            )
            yield batch.select(output_schema.names).filter(estimates >= lower_bounds)

    return map_batches(pairs, filter_batches, output_schema)


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the component ids, as ``a`` and ``b``, of pairs whose exact Jaccard similarity meets the threshold."""

    def is_similar(*texts: pa.Scalar) -> bool:
        left, right = (shingle_set(text.as_py(), shingle_words) for text in texts)
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            is_match = pa.array(
                map(is_similar, batch["a_text"], batch["b_text"]), pa.bool_()
            )
            yield batch.select(["a_component", "b_component"]).filter(
                is_match
            ).rename_columns(["a", "b"])

    return map_batches(pairs, verify_batches, "a bigint, b bigint")
