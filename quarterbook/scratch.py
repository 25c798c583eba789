"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import QuarterbookError
from quarterbook.functions.sql import quoted
from quarterbook.session import eager_shuffle_cleanup, unsorted_writes
from quarterbook.sources.hadoop import TemporaryFolder

# Parquet's default row group size. A task buffers each row group in memory until it is full.
_ROW_GROUP_BYTES = 128 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise QuarterbookError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the checkpoint folder, deleted when the ``scratch_scope`` or the application exits."""
    return _create_scoped_folder(spark).path


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. All results must be written to a store by then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch table and reading it back.

    Besides truncating the lineage, this enables column pruning downstream, re-splits large
    partitions and gives the optimizer accurate size statistics, so that it broadcasts only small tables.
    To keep the table beyond a ``scratch_scope``, pass a folder from ``create_scratch_folder`` that predates the scope.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, partition_by: Sequence[str], max_partitions: int
) -> DataFrame:
    """Like ``materialize``, but partitioned so that filters on ``partition_by`` can prune files.

    These columns yield at most ``max_partitions`` partitions, whose writers share the memory budget of one row group.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with eager_shuffle_cleanup(spark), unsorted_writes(spark):
        df.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // max(max_partitions, 1)
        ).parquet(path, partitionBy=list(partition_by))
    return (
        spark.read.schema(df.schema).parquet(path).selectExpr(*map(quoted, df.columns))
    )


class IterationCheckpoint:
    """A checkpoint table that a job rewrites on each iteration. Only the latest version is kept on disk."""

    def __init__(self, df: DataFrame):
        self._folder = _create_scoped_folder(df.sparkSession)
        self.rows = materialize(df, self._folder.path)

    def replace(self, df: DataFrame) -> None:
        """Write the new version before deleting the previous one, since ``df`` may be derived from it."""
        previous_folder, self._folder = self._folder, _create_scoped_folder(
            df.sparkSession
        )
        self.rows = materialize(df, self._folder.path)
        previous_folder.remove()
