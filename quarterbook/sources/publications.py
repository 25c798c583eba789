"""Publish results as plain Parquet directories that can be read without this library.

``FOLDER/NAME`` always contains exactly one complete version of a table. A new version is staged under ``_drafts`` and
then renamed into place. The previous version is archived intact under ``_history/NAME``. Readers ignore both locations.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.errors import ConcurrentWriteError, RequestError
from quarterbook.functions.sql import quoted
from quarterbook.session import batched_listing, run_concurrently, small_tasks
from quarterbook.sources.hadoop import HadoopFolder
from quarterbook.sources.tables import escape_glob

DRAFTS, HISTORY = "_drafts", "_history"

# Commit marker containing the version ID. It is the last file written to a version.
_MARKER_FILE = "_PUBLISHED"


def publish(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    partition_by: str | None = None,
) -> list[DataFrame]:
    """Stage all tables, then promote each to the current version. Return a plain Parquet scan of each.

    Directories not created by this function are never modified. A name conflict with one raises ``RequestError``.
    """
    root = HadoopFolder(spark, folder)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    existing_names = tables.keys() & root.names()
    for name in existing_names:
        if not root.has_any(f"{name}/{_MARKER_FILE}"):
            raise RequestError(
                f"{folder}/{name} exists and is no earlier publication; choose another folder"
            )

    def stage_table(name: str, df: DataFrame) -> None:
        df = df.hint("rebalance", col(quoted(partition_by))) if partition_by else df
        with small_tasks(spark):
            df.write.parquet(
                f"{root.path}/{DRAFTS}/{version}-{name}",
                partitionBy=partition_by,
                compression="zstd",
            )
        root.create_text(f"{DRAFTS}/{version}-{name}/{_MARKER_FILE}", version)

    run_concurrently(spark, *(partial(stage_table, *table) for table in tables.items()))
    for name in tables:
        can_promote = name not in existing_names or root.rename(
            name, f"{HISTORY}/{name}/{root.read_text(f'{name}/{_MARKER_FILE}')}"
        )
        if not (can_promote and root.rename(f"{DRAFTS}/{version}-{name}", name)):
            raise ConcurrentWriteError(
                f"{folder}/{name} was published by another job; run this one again"
            )
    with batched_listing(spark):
        return [
            spark.read.schema(df.schema).parquet(escape_glob(f"{root.path}/{n}"))
            for n, df in tables.items()
        ]
