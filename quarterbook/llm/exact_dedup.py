"""Exact deduplication using polynomial fingerprints combined from chunk hashes, then verified chunk by chunk.

Texts are duplicates if they are identical after removing ASCII whitespace. The fingerprint of bytes ``b`` is
``sum(b[i] * base ** i)`` modulo a prime, so a concatenation hashes to ``hash(left) + base ** len(left) * hash(right)``.
This lets separate tasks hash the chunks of a large text. Fingerprints only identify candidate groups, which are
confirmed by byte comparison.
"""

from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.errors import RequestError
from quarterbook.functions.sql import exprs
from quarterbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    SPACES,
    nest_input,
    unnest_input,
    join_verdicts,
)
from quarterbook.llm.tasks import Batches, map_batches
from quarterbook.operators.skew import broadcast_if_small, join_lookup
from quarterbook.scratch import materialize, create_scratch_folder, scratch_scope
from quarterbook.sources.expand import expand_rows

CHUNK_BYTES = 1 << 16
PRIME = 2**61 - 1
BASE = 0x0B5AD4ECEDA1CE2A

# The product of a byte and a 31-bit half of a power fits in 39 bits, so chunks up to this size can't overflow int64.
_MAX_CHUNK_BYTES = 1 << 24
_HALF_BITS = 31
_MEMBER_COLUMNS = [*DOCUMENT_KEY, "doc_id", "code_points", "repeats"]


def mark_exact_duplicates(
    documents_df: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = BASE
) -> DataFrame:
    """Add ``keep_id`` (the ID of the duplicate group's retained row), ``group_size`` and ``kept`` to every row.

    The row with the most code points is kept, with ties broken by smallest ID (nulls last). Exactly one row per group
    is kept, even among identical rows. Null, empty and blank texts are equal, and texts of any length are compared in
    full. Other columns pass through unless they share a name with a result column. Neither ``chunk_bytes`` nor
    ``base`` affects the result.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise RequestError(f"chunks must have between 1 and {_MAX_CHUNK_BYTES} bytes")
    nested_df = nest_input(
        documents_df, *DOCUMENT_KEY_COLUMNS, "bigint(doc_id) AS own_id"
    )
    marked_df = join_verdicts(
        nested_df, _find_duplicates(documents_df, chunk_bytes, base)
    ).selectExpr(
        "input",
        "IF(group_size IS NULL, own_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "kept",
    )
    return unnest_input(marked_df, ["keep_id", "group_size", "kept"])


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with only their original columns."""
    nested_df = nest_input(documents_df, *DOCUMENT_KEY_COLUMNS)
    return unnest_input(
        join_verdicts(
            nested_df, _find_duplicates(documents_df, CHUNK_BYTES, BASE)
        ).filter("kept")
    )


def compute_fingerprints(
    documents_df: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = BASE
) -> DataFrame:
    """Compute the ``length`` and ``fingerprint`` of each distinct document's text, excluding whitespace."""
    texts_df = documents_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "bigint(doc_id) AS doc_id",
        "coalesce(length(text), 0) AS code_points",
        "binary(coalesce(text, '')) AS content",
    )
    is_large = f"length(content) > {chunk_bytes}"
    chunked_df = _split_into_chunks(texts_df.filter(is_large), chunk_bytes).repartition(
        *DOCUMENT_KEY, "chunk"
    )
    single_chunk_df = texts_df.filter(f"NOT {is_large}").selectExpr("*", "0 AS chunk")
    hashed_df = _hash_chunks(single_chunk_df.unionByName(chunked_df), chunk_bytes, base)
    parts_descending = (
        "sort_array(collect_set(struct(chunk, length, hash, shift)), false) AS parts"
    )
    grouped = hashed_df.groupBy(*DOCUMENT_KEY, "doc_id", "code_points")
    combined_hash = f"CAST((part.hash + part.shift * CAST(later AS decimal(19, 0))) % {PRIME} AS bigint)"
    return grouped.agg(
        *exprs(parts_descending, "count_if(chunk = 0) AS repeats")
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "aggregate(parts, 0L, (total, part) -> total + part.length) AS length",
        f"aggregate(parts, 0L, (later, part) -> {combined_hash}) AS fingerprint",
    )


def _split_into_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Remove whitespace from ``content`` and split it into numbered chunks. Empty text yields one empty chunk."""

    def split_content(content: bytes):
        stripped = content.translate(None, SPACES.encode())
        return enumerate(
            stripped[start : start + chunk_bytes]
            for start in range(0, len(stripped) or 1, chunk_bytes)
        )

    return expand_rows(
        texts_df,
        ["content"],
        split_content,
        "chunk int, content binary",
        size_of=lambda row: len(row[1]),
    )


def _hash_chunks(chunks_df: DataFrame, chunk_bytes: int, base: int) -> DataFrame:
    """Replace ``content`` with its ``length``, ``hash`` and ``shift`` (the multiplier for the hash of later chunks)."""

    def hash_batches(batches: Batches) -> Batches:
        powers = np.array(
            list(
                accumulate(
                    range(chunk_bytes), lambda power, _: power * base % PRIME, initial=1
                )
            )
        )
        power_halves = np.stack(np.divmod(powers, 1 << _HALF_BITS))
        for batch in batches:
            lengths, hashes = np.zeros((2, batch.num_rows), np.int64)
            for row_idx, content in enumerate(batch["content"]):
                stripped = np.frombuffer(
                    content.as_py().translate(None, SPACES.encode()), np.uint8
                )
                high, low = (power_halves[:, : len(stripped)] @ stripped).tolist()
                lengths[row_idx], hashes[row_idx] = (
                    len(stripped),
                    ((high << _HALF_BITS) + low) % PRIME,
                )
            passthrough = batch.drop_columns("content")
            columns = [*passthrough.columns, lengths, hashes, powers[lengths]]
            yield pa.record_batch(
                columns, names=[*passthrough.column_names, "length", "hash", "shift"]
            )

    schema = f"{chunks_df.drop('content').schema.toDDL()}, length bigint, hash bigint, shift bigint"
    return map_batches(chunks_df, hash_batches, schema)


def _find_duplicates(documents_df: DataFrame, chunk_bytes: int, base: int) -> DataFrame:
    """Return a keep/drop decision for each document whose text appears in more than one row.

    Groups are verified by comparing the min and max content of each chunk. Both are partially aggregated before the
    shuffle, so a large group costs no more per row than a pair. A mismatch indicates a hash collision: the group is
    split by the content of that chunk, and the subgroups are compared again.
    """
    texts_df = documents_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "binary(coalesce(text, '')) AS content"
    )
    result_dir = create_scratch_folder(documents_df.sparkSession)
    verified_dfs = []
    with scratch_scope():
        candidates_df = _group_duplicates(
            compute_fingerprints(documents_df, chunk_bytes, base),
            ["length", "fingerprint"],
        )
        while True:
            chunks_df = _split_into_chunks(
                texts_df.join(
                    broadcast_if_small(candidates_df, entries="8"), DOCUMENT_KEY
                ),
                chunk_bytes,
            )
            compared_df = chunks_df.groupBy("keeper", "chunk").agg(
                *exprs("min(content) = max(content) AS alike")
            )
            collisions_df = materialize(
                compared_df.filter("NOT alike")
                .groupBy("keeper")
                .agg(*exprs("min(chunk) AS chunk"))
            )
            verified_dfs.append(
                candidates_df.join(collisions_df, "keeper", "left_anti")
            )
            if collisions_df.isEmpty():
                break
            colliding_chunks_df = chunks_df.join(
                collisions_df, ["keeper", "chunk"]
            ).selectExpr(*_MEMBER_COLUMNS, "keeper AS former", "content")
            candidates_df = _group_duplicates(
                colliding_chunks_df, ["former", "content"]
            )
        kept_expr = "id_key = keeper.id_key AND text_key = keeper.text_key AS kept"
        result_columns = [
            *DOCUMENT_KEY,
            "keeper.doc_id AS keep_id",
            "group_size",
            "repeats",
            kept_expr,
        ]
        return materialize(
            reduce(DataFrame.unionByName, verified_dfs).selectExpr(*result_columns),
            result_dir,
        )


def _group_duplicates(candidates_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the documents duplicated on ``group_keys``, each with its group's ``keeper`` and ``group_size``."""
    candidates_df = materialize(candidates_df)
    keeper_expr = "min(struct(-code_points AS brevity, doc_id IS NULL AS nameless, doc_id, id_key, text_key)) AS keeper"
    groups_df = (
        candidates_df.groupBy(*group_keys)
        .agg(*exprs(keeper_expr, "sum(repeats) AS group_size"))
        .filter("group_size > 1")
    )
    return materialize(
        join_lookup(candidates_df, groups_df, group_keys, "inner").drop(*group_keys)
    )
