"""Helpers for the corpus operators' input: a table with ``doc_id``, ``text`` and any additional columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.functions.sql import quoted
from quarterbook.operators.skew import broadcast_if_small

SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"

# IDs may be null or duplicated, so documents use a composite key of ID and text hash. Both key columns are non-null.
DOCUMENT_KEY = ["id_key", "text_key"]
DOCUMENT_KEY_COLUMNS = [
    "coalesce(bigint(doc_id), 0) AS id_key",
    "xxhash64(doc_id IS NULL, text) AS text_key",
]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


def nest_input(df: DataFrame, *columns: str) -> DataFrame:
    """Nest each row in an ``input`` struct to avoid name collisions with the additional ``columns``."""
    return df.selectExpr("struct(*) AS input", *columns)


def unnest_input(df: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
    """Restore the columns nested by ``nest_input`` and append ``result_columns``, replacing inputs of the same name."""
    input_columns = (
        name
        for name in df.schema["input"].dataType.names
        if name.lower() not in result_columns
    )
    return df.selectExpr(
        *(f"input.{quoted(name)}" for name in input_columns), *result_columns
    )


def join_verdicts(
    df: DataFrame, verdicts_df: DataFrame, join_keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Left-join a materialized table containing each key's ``kept`` flag and row count (``repeats``).

    Unmatched rows are marked as kept. If a kept key has duplicate rows, exactly one is marked as kept.
    """
    joined_df = df.join(
        broadcast_if_small(verdicts_df, entries=str(len(verdicts_df.columns))),
        list(join_keys),
        "left",
    )
    marked_df = joined_df.selectExpr("* EXCEPT (kept)", "coalesce(kept, true) AS kept")
    needs_dedup = "kept AND coalesce(repeats, 1) > 1"
    if verdicts_df.filter(needs_dedup).isEmpty():
        return marked_df
    return marked_df.filter(f"NOT ({needs_dedup})").unionByName(
        _keep_one_per_key(marked_df.filter(needs_dedup), ", ".join(join_keys))
    )


def _keep_one_per_key(df: DataFrame, key_sql: str) -> DataFrame:
    """Mark one row per key as kept, choosing within each partition first so a hot key is not shuffled to one task."""
    tagged_df = df.drop("kept").selectExpr("*", "spark_partition_id() AS origin")
    ranked_df = tagged_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {key_sql}, origin ORDER BY origin) = 1 AS picked",
    )
    is_first = f"row_number() OVER (PARTITION BY {key_sql}, IF(picked, NULL, origin) ORDER BY origin) = 1"
    return ranked_df.selectExpr(
        "* EXCEPT (origin, picked)", f"picked AND {is_first} AS kept"
    )
