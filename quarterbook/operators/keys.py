"""Handle null, duplicate and overlapping keys. Joins silently drop null keys and fan out on duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.sql import exprs, quoted
from quarterbook.operators.skew import join_lookup


def key_not_null_expr(key: Sequence[str] = KEY) -> str:
    """Build a SQL predicate that is true when all key columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in key) + ")"


def find_duplicate_keys(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Return keys that occur more than once, with their ``row_count``."""
    return (
        rows.groupBy(*key).agg(*exprs("count(*) AS row_count")).filter("row_count > 1")
    )


def rows_with_unique_key(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Return rows whose key is non-null and occurs exactly once.

    Using an aggregation collapses hot keys before the shuffle and leaves the result partitioned by the join key.
    """
    value_exprs = [
        f"first({quoted(name)}) AS {quoted(name)}"
        for name in rows.columns
        if name.lower() not in key
    ]
    counts_df = (
        rows.filter(key_not_null_expr(key))
        .groupBy(*key)
        .agg(*exprs("count(*) AS _copies", *value_exprs))
    )
    return counts_df.filter("_copies = 1").drop("_copies")


def get_rejected_rows(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Return rows excluded by ``rows_with_unique_key``, with a ``reason`` of ``bad_key`` or ``repeated_key``."""
    non_null_df = rows.filter(key_not_null_expr(key))
    null_key_df = rows.filter(f"NOT {key_not_null_expr(key)}").selectExpr(
        "*", "'bad_key' AS reason"
    )
    duplicates_df = semi_join(
        non_null_df, find_duplicate_keys(non_null_df, key), key
    ).selectExpr("*", "'repeated_key' AS reason")
    return null_key_df.unionByName(duplicates_df)


def semi_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str] = KEY
) -> DataFrame:
    """Return rows with a matching key in ``other_df``."""
    return _filter_join(rows, other_df, key, "left_semi")


def anti_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str] = KEY
) -> DataFrame:
    """Return rows with no matching key in ``other_df``."""
    return _filter_join(rows, other_df, key, "left_anti")


def _filter_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    return join_lookup(
        rows,
        other_df.selectExpr(*key).filter(key_not_null_expr(key)).distinct(),
        key,
        how,
    )
