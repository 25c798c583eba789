"""Apply a stream to a store in micro-batches with exactly-once semantics.

A filing may amend a quarter from years ago, so no watermark could safely evict a key. State is therefore kept in
the store's tables, partitioned by quarter, rather than in executor memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.operators.keys import semi_join
from quarterbook.scratch import scratch_scope
from quarterbook.session import batched_listing
from quarterbook.sources.store import Dates, Store

# Compact a quarter partition or log table once it spans more than this many writes.
MAX_WRITES = 16


def apply_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, committing its writes atomically with the batch ID.

    Spark may replay a batch after a restart; the committed ID shows whether it was already applied. Without
    ``trigger_interval``, the call blocks until all available data is processed. With an interval such as
    ``"5 minutes"``, it returns immediately and the query keeps running.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {name} {batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        store.refresh()
        if batch_id > store.marks.get(progress_key, -1):
            with scratch_scope(), store.transaction():
                process_batch(batch_df)
                store.marks[progress_key] = batch_id

    writer = stream_df.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", f"{store.folder}/_streams/{name}"
    )
    with batched_listing(store.spark):
        query = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
        if not trigger_interval:
            query.awaitTermination()
    return query


class MergeOnReadTable:
    """A table with one logical row per key, where each micro-batch appends rows instead of rewriting partitions.

    ``deduplicate`` reduces rows to one per key. Like a minimum or maximum, it must give the same result regardless
    of how the rows were previously reduced. Rows from different micro-batches are deduplicated on read.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        partition_by: str = "callymd",
        most_writes: int = MAX_WRITES,
    ):
        self._store = store
        self._name = name
        self._combine = deduplicate
        self._partition_by = partition_by
        self._most_writes = most_writes

    def merge(self, df: DataFrame) -> Dates:
        """Append a micro-batch, compact fragmented partitions and return the affected quarters."""
        with self._store.transaction():
            affected_quarters = self._store.append(
                self._name, self._combine(df), self._partition_by
            )
            write_counts = self._store.writes_per_date(self._name)
            if fragmented_quarters := [
                quarter
                for quarter in affected_quarters
                if write_counts[quarter] > self._most_writes
            ]:
                self._store.replace_dates(
                    self._name, self.read(fragmented_quarters), fragmented_quarters
                )
        return affected_quarters

    def read(
        self, quarters: Dates | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``quarters`` and semi-joined to the keys in ``among``."""
        df = self._store.read(self._name, quarters)
        write_counts = self._store.writes_per_date(self._name)
        if among is not None:
            df = semi_join(df, among, among.columns).selectExpr(*df.columns)
        is_deduplicated = all(
            write_counts.get(quarter, 0) <= 1
            for quarter in (write_counts if quarters is None else quarters)
        )
        return df if is_deduplicated else self._combine(df)


def update_series(
    store: Store, name: str, updates_df: DataFrame, replace_where: str
) -> None:
    """Replace the rows matching ``replace_where`` with ``updates_df`` in a small table with one row per day or quarter."""
    store.replace(
        name,
        (
            store.read(name).filter(f"NOT ({replace_where})").union(updates_df)
            if store.exists(name)
            else updates_df
        ),
    )
