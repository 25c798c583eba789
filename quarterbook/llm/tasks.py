"""Spark task helpers for the corpus operators: batch slicing, broadcasts, tree reduction and atomic file writes."""

import math
import pickle
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quarterbook.batches import Batches, map_batches
from quarterbook.errors import RequestError
from quarterbook.llm.ragged import Ragged, iter_row_ranges
from quarterbook.sources.files import resolve_filesystem
from quarterbook.sources.hadoop import HadoopFolder

Summary = TypeVar("Summary")

SLICE_VALUES = 1 << 20
_MERGE_FAN_IN = 8


def iter_batch_slices(
    batches: Batches, column: str = "text", max_values: int = SLICE_VALUES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield row-aligned slices of about ``max_values`` bytes or items of ``column``, each with that column as a ``Ragged``."""
    for batch in batches:
        if batch.num_rows:
            rows = Ragged.from_arrow(batch[column])
            for start, end in iter_row_ranges(rows.bounds, max_values):
                yield batch.slice(start, end - start), rows.slice(start, end)


class _PortablePickle:
    """A wrapper that unpickles as the wrapped value, even on workers without this package installed."""

    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_value(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker reuses its copy across the tasks of a stage."""
    return spark.sparkContext.broadcast(_PortablePickle(value))


def tree_reduce_partitions(
    df: DataFrame,
    summarize_partition: Callable[[Batches], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Reduce each partition to a summary of bounded size, then merge the summaries by tree reduction on the executors."""

    def summarize_and_pickle(batches: Batches) -> Batches:
        yield pa.record_batch(
            {"summary": [cloudpickle.dumps(summarize_partition(batches))]}
        )

    summaries_rdd = map_batches(df, summarize_and_pickle, "summary binary").rdd
    keyed_rdd = summaries_rdd.mapPartitionsWithIndex(
        lambda partition_id, rows: (
            (partition_id, pickle.loads(row.summary)) for row in rows
        )
    )
    num_partitions = summaries_rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        keyed_rdd = keyed_rdd.map(
            lambda pair: (pair[0] // _MERGE_FAN_IN, pair[1])
        ).reduceByKey(merge, num_partitions)
    return (
        keyed_rdd.values().collect()[0] if num_partitions else summarize_partition([])
    )


def create_output_folder(spark: SparkSession, path: str) -> HadoopFolder:
    """Create an output folder. Raise ``RequestError`` if it is not empty; existing contents are never deleted."""
    folder = HadoopFolder(spark, path)
    if folder.has_any("*"):
        raise RequestError(f"{path} is not empty")
    folder.create()
    return folder


@contextmanager
def whole_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``uri`` on success, so task retries leave one complete copy."""
    filesystem, path = resolve_filesystem(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
