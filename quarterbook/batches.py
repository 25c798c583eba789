"""Arrow batch transformations that keep Python worker memory bounded regardless of partition size."""

import ctypes
from collections.abc import Callable, Iterable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with 4 MB batches, unless the session already configures a batch size.

    Each task holds several copies of a batch, which is costly at Spark's default of 64 MB. Spark reads the setting
    at execution time, so it must remain set on the session. It does not affect results.
    """
    if not df.sparkSession.conf.get(_BATCH_SETTING, None):
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def run_with_memory_cleanup(batches: Batches) -> Batches:
        _release_free_memory()
        yield from func(batches)
        _release_free_memory()

    return df.mapInArrow(run_with_memory_cleanup, schema)


def _release_free_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and Arrow and glibc both retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
