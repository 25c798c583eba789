"""Joins and repartitioning that keep partitions balanced when keys are skewed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from quarterbook.functions.sql import exprs, literal
from quarterbook.session import BROADCAST_ENTRIES, get_parallelism

# A key is hot if it has at least HOT_KEY_ROW_THRESHOLD rows and is among the MAX_HOT_KEYS largest. Any other key
# has few rows, either in absolute terms or as a share of all rows.
HOT_KEY_ROW_THRESHOLD = 50_000
MAX_HOT_KEYS = 10_000

TILE_SIZE = 128

MIN_PARTITION_BYTES = 4 << 20
MAX_PARTITION_BYTES = 512 << 20


def is_broadcastable(df: DataFrame, entries: str = "1") -> bool:
    """Return whether a materialized table's sum of ``entries`` is small enough to broadcast. Triggers a Spark job."""
    return df.selectExpr(f"coalesce(sum({entries}), 0)").first()[0] <= BROADCAST_ENTRIES


def broadcast_if_small(df: DataFrame, entries: str = "1") -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``is_broadcastable``."""
    return broadcast(df) if is_broadcastable(df, entries) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate so that adaptive query execution (AQE) can split a hot key.

    Spark only splits a skewed partition when both sides come straight from a shuffle, and an aggregate on the
    join key doesn't. Also joining on a hash of the key forces a separate shuffle.
    """
    digest = f"hash({', '.join(key)}) AS _digest"
    return (
        df.selectExpr("*", digest)
        .join(lookup.selectExpr("*", digest), [*key, "_digest"], how)
        .drop("_digest")
    )


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    key: Sequence[str],
    size_col: str,
    salt_by: str,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left-join each row to its group's aggregates without shuffling a large group into one partition.

    ``aggregates`` has one row per key, with the group size in ``size_col``. Aggregates for hot keys are
    broadcast. Rows with a hot or null key are salted by ``salt_by``, while the remaining rows get their
    aggregates through a shuffle join.
    """
    key, key_sql = list(key), ", ".join(key)
    values_sql = ", ".join(column for column in aggregates.columns if column not in key)
    largest_groups = (
        aggregates.filter(f"{size_col} >= {hot_rows}")
        .orderBy(desc(size_col), *key)
        .limit(MAX_HOT_KEYS)
    )
    hot = largest_groups.selectExpr(*key, f"struct({values_sql}) AS _hot")
    cold = aggregates.selectExpr(
        *key, f"xxhash64({key_sql}) AS _lane", f"struct({values_sql}) AS _cold"
    )
    is_cold_key = " AND ".join(
        ["_hot IS NULL", *(f"{column} IS NOT NULL" for column in key)]
    )
    salt_expr = f"IF({is_cold_key}, xxhash64({key_sql}), xxhash64({salt_by}, {key_sql})) AS _lane"
    joined = (
        df.join(broadcast(hot), key, "left")
        .selectExpr("*", salt_expr)
        .join(cold, [*key, "_lane"], "left")
    )
    merged = joined.selectExpr(
        "* EXCEPT (_hot, _cold, _lane)", "coalesce(_hot, _cold) AS _figures"
    )
    return merged.selectExpr("* EXCEPT (_figures)", "_figures.*")


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_by: str, right_by: str
) -> DataFrame:
    """Run a salted many-to-many join of two materialized tables, sizing tasks by the join output.

    AQE sizes tasks by input bytes and can't detect fan-out. So each key's rows are hashed by ``left_by`` and
    ``right_by`` into bands of about ``TILE_SIZE`` rows, and every pair of bands (a tile) is joined independently.
    """
    key, tile_cols = list(key), ["_left_band", "_right_band"]
    tagged_keys = left.selectExpr(*key, "0 AS side").union(right.selectExpr(*key, "1"))
    count_exprs = (
        f"ceil(count_if(side = {side}) / {TILE_SIZE}) AS {band}s"
        for side, band in enumerate(tile_cols)
    )
    band_counts = (
        tagged_keys.groupBy(*key)
        .agg(*exprs(*count_exprs))
        .filter("_left_bands > 0 AND _right_bands > 0")
    )

    def add_salt(df: DataFrame, salt_by: str, band: str, other_band: str) -> DataFrame:
        tile_exprs = (
            f"pmod(xxhash64({salt_by}), {band}s) AS {band}",
            f"explode(sequence(0L, {other_band}s - 1)) AS {other_band}",
        )
        replicated = join_lookup(df, band_counts, key, "inner").selectExpr(
            *df.columns, *tile_exprs
        )
        return replicated.repartition(
            get_parallelism(df.sparkSession), *key, *tile_cols
        )

    return (
        add_salt(left, left_by, *tile_cols)
        .join(add_salt(right, right_by, *reversed(tile_cols)), [*key, *tile_cols])
        .drop(*tile_cols)
    )


def repartition_by_date(
    df: DataFrame, bytes_by_date: Mapping[date, int], salt_by: str
) -> DataFrame:
    """Repartition rows into equal-sized partitions, numbered by ``slice``, that each contain few dates.

    Boundaries split the cumulative size of the sorted dates evenly, like range partitioning but without the
    sampling pass. A large date spans many partitions, and its rows are distributed by a hash of ``salt_by``.
    """
    total_bytes = max(sum(bytes_by_date.values()), 1)
    max_useful_partitions = max(
        len(bytes_by_date), total_bytes // MIN_PARTITION_BYTES, 1
    )
    num_partitions = max(
        min(df.sparkSession.sparkContext.defaultParallelism, max_useful_partitions),
        total_bytes // MAX_PARTITION_BYTES,
    )
    start_offset, when_clauses = 0, []
    for day, size in sorted(bytes_by_date.items()):
        offset_in_date = (
            f"pmod(xxhash64({salt_by}), {size})"
            if size > MIN_PARTITION_BYTES
            else size // 2
        )
        when_clauses.append(
            f"WHEN {literal(day)} THEN {start_offset}L + {offset_in_date}"
        )
        start_offset += size
    offset_expr = f"CASE callymd {' '.join(when_clauses)} END" if when_clauses else "0"
    with_partition_id = df.selectExpr(
        "*", f"CAST({offset_expr} / {total_bytes} * {num_partitions} AS int) AS slice"
    )
    return with_partition_id.repartitionById(num_partitions, "slice")
