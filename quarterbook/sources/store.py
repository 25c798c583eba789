"""A folder of named Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions: a failed overwrite loses rows, and a failed append exposes partial data. Every
write therefore goes to a new directory, ``TABLE/write-id=ID/``, and a small commit file lists the active
directories. Readers never see uncommitted output, and stored files are never modified or deleted.

Commit files are JSON. For each table they record the ``columns``, the ``partition_by`` column and the ``writes``.
Each write has an ``id``, its active partition ``dates`` and the columns it stored with a ``narrower`` type.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.errors import ConcurrentWriteError, RequestError
from quarterbook.functions.sql import quoted
from quarterbook.scratch import create_scratch_folder
from quarterbook.session import batched_listing, small_tasks
from quarterbook.sources.hadoop import HadoopFolder
from quarterbook.sources.schemas import (
    Columns,
    schema_to_columns,
    conform_to_schema,
    columns_to_schema,
    widen,
)
from quarterbook.sources.tables import escape_glob

Dates = Collection[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Store:
    """A snapshot of the tables under one folder, as of the latest commit when the store was opened.

    Table names are case-insensitive. A table may be partitioned by one date column. Only one job may write at a
    time, though within a transaction it may write different tables from different threads.

    Attributes:
        marks: Small JSON metadata values committed with the tables, such as a stream's last applied batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._commits = HadoopFolder(spark, f"{folder}/_commits")
        self.folder = self._commits.path.removesuffix("/_commits")
        self._in_transaction = False
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        self.version = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self.refresh()

    def refresh(self) -> None:
        """Reload the state from the latest commit."""
        while self._commits.has_any(_commit_file_name(self.version + 1)):
            self.version += 1
        state = (
            json.loads(self._commits.read_text(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = state.get("tables", {})
        self.marks: dict = state.get("marks", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically on exit, or roll back on error. The block reads its own writes."""
        if self._in_transaction:
            yield
            return
        initial_state, self._in_transaction = self._state(), True
        try:
            yield
            if self._state() != initial_state:
                if not self._commits.create_text(
                    _commit_file_name(self.version + 1), self._state()
                ):
                    raise ConcurrentWriteError(
                        f"{self.folder} was changed by another job; run this one again"
                    )
                self.version += 1
        except BaseException:
            self.refresh()
            raise
        finally:
            self._in_transaction = False

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return name.lower() in self._tables

    def columns(self, name: str) -> Columns:
        """Return the table's merged schema across all writes, or an empty mapping if the table doesn't exist."""
        return dict(self._table(name)["columns"]) if self.exists(name) else {}

    def writes_per_date(self, name: str) -> dict[date | None, int]:
        """Return the number of active writes for each date partition of a table."""
        counts: dict[date | None, int] = defaultdict(int)
        for write in self._table(name)["writes"]:
            for partition in write["dates"]:
                counts[_parse_partition_value(partition)] += 1
        return dict(counts)

    def paths(self, name: str) -> list[str]:
        """Return the table's active directories. Any others under its folder are safe to delete."""
        return [
            path
            for write in self._table(name)["writes"]
            for path in self._paths(name, write, None)
        ]

    def read(self, name: str, dates: Dates | None = None) -> DataFrame:
        """Read a table. If ``dates`` is given, other partitions are pruned without being listed."""
        table = self._table(name)
        paths_by_types = defaultdict(list)
        for write in table["writes"]:
            paths_by_types[tuple(sorted(write["narrower"].items()))] += self._paths(
                name, write, dates
            )
        columns = table["columns"]
        scans = [
            conform_to_schema(
                self._scan(name, columns | dict(narrower_types), paths), columns
            )
            for narrower_types, paths in paths_by_types.items()
            if paths
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.no_rows(columns_to_schema(columns))
        )

    def no_rows(self, schema: StructType | str) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.range(0).filter("false").select().to(schema)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> Dates:
        """Append rows, creating the table if needed, and return the partition dates written.

        Columns are matched by name. New columns are null in existing rows, missing columns are null in the new
        rows, and types widen from bigint to double to string, all without rewriting files. Set ``arranged`` to
        skip a shuffle when the rows are already clustered by date.
        """
        with self.transaction():
            table = self._tables.setdefault(
                name.lower(),
                {"partition_by": partition_by, "columns": {}, "writes": []},
            )
            columns = widen(table["columns"], schema_to_columns(df.schema))
            narrower_types = {
                column: data_type
                for column, data_type in table["columns"].items()
                if columns[column] != data_type
            }
            for write in table["writes"]:
                write["narrower"] = narrower_types | write["narrower"]
            table["columns"] = columns
            return self._write(name, conform_to_schema(df, columns), arranged)

    def append_unseen(self, name: str, df: DataFrame, key_columns: list[str]) -> None:
        """Append only the rows whose key is not yet in the table, so that log writes are idempotent across reruns."""
        if self.columns(name).keys() >= set(key_columns):
            df = df.join(self.read(name), key_columns, "left_anti")
            if df.isEmpty():
                return
        self.append(name, df)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        with self.transaction():
            self._tables.pop(name.lower(), None)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a whole table with ``df`` and return the stored result."""
        with self.transaction():
            self.drop(name)
            self.append(name, df, partition_by)
        return self.read(name)

    def replace_dates(self, name: str, df: DataFrame, dates: Dates) -> None:
        """Overwrite the given date partitions with ``df``, leaving other partitions unchanged."""
        table = self._table(name)
        replaced_partitions = set(map(_format_partition_value, dates))
        if not table["partition_by"]:
            raise RequestError(f"table {name!r} is not partitioned by date")
        with self.transaction():
            for write in table["writes"]:
                write["dates"] = [
                    partition
                    for partition in write["dates"]
                    if partition not in replaced_partitions
                ]
            table["writes"] = [write for write in table["writes"] if write["dates"]]
            if not set(self.append(name, df)) <= set(dates):
                raise RequestError(
                    f"some rows for table {name!r} lie outside the dates that they replace"
                )

    def compact(self, name: str, most_writes: int) -> None:
        """Compact each partition, or the whole table if unpartitioned, that spans more than ``most_writes`` writes."""
        table = self._table(name)
        if not table["partition_by"] and len(table["writes"]) > most_writes:
            self.replace(name, self.read(name))
        if fragmented_dates := [
            day
            for day, write_count in self.writes_per_date(name).items()
            if write_count > most_writes
        ]:
            self.replace_dates(
                name, self.read(name, fragmented_dates), fragmented_dates
            )

    def _write(self, name: str, df: DataFrame, arranged: bool) -> Dates:
        table = self._table(name)
        write = {"id": uuid.uuid4().hex, "narrower": {}, "dates": []}
        partition_col = table["partition_by"]
        path = self._write_folder(name, write)
        if partition_col:
            # Unlike a repartition by date, a rebalance splits a large quarter across many tasks.
            df = df if arranged else df.hint("rebalance", partition_col)
            with small_tasks(df.sparkSession):
                df.write.parquet(path, partitionBy=partition_col, compression="zstd")
            entries = HadoopFolder(self.spark, path).names()
            write["dates"] = [
                entry.partition("=")[2] for entry in entries if "=" in entry
            ]
            should_register = bool(write["dates"])
        else:
            df.write.parquet(path, compression="zstd")
            should_register = (
                not table["writes"]
                or not self._scan(name, schema_to_columns(df.schema), [path]).isEmpty()
            )
        if should_register:
            table["writes"].append(write)
        return [_parse_partition_value(partition) for partition in write["dates"]]

    def _scan(self, name: str, columns: Columns, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(columns_to_schema(columns))
        partition_col = self._table(name)["partition_by"]
        if not partition_col:
            return reader.parquet(*map(escape_glob, paths))
        with batched_listing(self.spark):
            df = reader.option("basePath", f"{self.folder}/{name.lower()}").parquet(
                *map(escape_glob, paths)
            )
        # Spark moves the partition column to the end, so restore the original column order.
        leading_columns = [
            *map(quoted, takewhile(lambda column: column != partition_col, columns)),
            partition_col,
        ]
        return df.selectExpr(
            *leading_columns, f"* EXCEPT ({', '.join(leading_columns)}, `write-id`)"
        )

    def _paths(self, name: str, write: dict, dates: Dates | None) -> list[str]:
        partition_col = self._table(name)["partition_by"]
        folder = self._write_folder(name, write)
        if not partition_col:
            return [folder]
        return [
            f"{folder}/{partition_col}={value}"
            for value in write["dates"]
            if dates is None or _parse_partition_value(value) in dates
        ]

    def _write_folder(self, name: str, write: dict) -> str:
        return f"{self.folder}/{name.lower()}/write-id=w{write['id']}"

    def _table(self, name: str) -> dict:
        if not self.exists(name):
            raise RequestError(f"no table {name!r} in {self.folder}")
        return self._tables[name.lower()]

    def _state(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks})


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared folder, scoped to the lifetime of the application."""
    return Store(spark, create_scratch_folder(spark))


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _format_partition_value(day: date | None) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()


def _parse_partition_value(value: str) -> date | None:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
