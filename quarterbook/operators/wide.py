"""Pivot cell maps into thousands of typed columns, one per variable, and compute metrics across those columns."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarterbook.batches import map_batches
from quarterbook.functions.cells import CELL_TYPES, cast_cell, number, type_rank
from quarterbook.functions.sql import exprs, quoted, text_array
from quarterbook.operators.variables import explode_variable_occurrences
from quarterbook.sources.schemas import Columns, get_cell_types

# Key and provenance columns of a stored table, which are not treated as variables.
RESERVED_COLUMNS = ("feed_id", "callymd", "cert", "archive_path", "delivered_at")

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64()}

# Null numeric values also take 8 bytes, so a batch is about 16 MB even when rows are sparse.
_BATCH_CELLS = 2 << 20


def encode_column_name(variable: str) -> str:
    """Return a variable's lowercase column name, percent-encoding special characters and escaping reserved names."""
    name = quote(variable, safe="").replace(".", "%2E").replace("-", "%2D").lower()
    return name + "%" if not name or name in RESERVED_COLUMNS else name


def variable_name(column: str) -> str:
    """Decode a column name to its variable name. The inverse of ``encode_column_name``."""
    return unquote(column.removesuffix("%")).upper()


@dataclass
class CellKinds:
    """Type inference results for a set of variables.

    Attributes:
        widest: Maps each variable to the widest of the ``CELL_TYPES`` found in its cells.
        too_long: Variables containing a number that would lose precision as a double.
    """

    widest: dict[str, str] = field(default_factory=dict)
    too_long: set[str] = field(default_factory=set)

    def including(
        self, stored_columns: Columns, too_long: Collection[str]
    ) -> "CellKinds":
        """Return a copy merged with an existing table's type information for the same variables."""
        stored_types = get_cell_types(stored_columns)
        widest = {
            name: max(
                dtype,
                stored_types.get(encode_column_name(name), dtype),
                key=CELL_TYPES.index,
            )
            for name, dtype in self.widest.items()
        }
        return CellKinds(widest, self.too_long.union(too_long))

    def storage_types(self) -> dict[str, str]:
        """Return the narrowest lossless types. Variables mixing fractions and large integers remain strings."""
        return self.widest | {
            name: "string"
            for name in self.too_long
            if self.widest.get(name) == "double"
        }


def infer_cell_kinds(
    records: DataFrame, text_variables: Collection[str], table: str = "''"
) -> dict[str, CellKinds]:
    """Infer variable types from the records, grouped by the value of the SQL expression ``table``."""
    may_be_large = "length(cell) > 15 OR contains(cell, 'e') OR contains(cell, 'E')"
    exceeds_precision = f"({may_be_large}) AND abs({number('cell')}) >= {2**53}"
    by_variable = explode_variable_occurrences(records, f"{table} AS target").groupBy(
        "target", "var_name"
    )
    ranks = by_variable.agg(
        *exprs(
            f"max({type_rank('cell')}) AS rank",
            f"bool_or({exceeds_precision}) AS too_long",
        )
    )
    kinds_by_table: dict[str, CellKinds] = defaultdict(CellKinds)
    for target, variable, rank, has_large_number in sorted(ranks.collect()):
        kinds_by_table[target].widest[variable] = (
            "string" if variable in text_variables else CELL_TYPES[rank or 0]
        )
        if has_large_number:
            kinds_by_table[target].too_long.add(variable)
    return kinds_by_table


def pivot_cells(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Pivot the ``cells`` map into one column per variable, using types from ``CellKinds.storage_types``.

    Spark map lookups are linear scans, so one lookup per column would make the per-row cost quadratic in the number
    of columns. Arrow scatters each cell once instead. Row order and partitioning are preserved.
    """
    base_fields = [column for column in df.schema if column.name != "cells"]
    schema = StructType(
        base_fields
        + [
            StructField(encode_column_name(name), _SPARK_TYPES[dtype])
            for name, dtype in types.items()
        ]
    )
    return map_batches(
        df, partial(_pivot_batches, types=dict(types), names=schema.names), schema
    )


def _pivot_batches(
    batches: Iterator[pa.RecordBatch], types: dict[str, str], names: list[str]
) -> Iterator[pa.RecordBatch]:
    variables_by_type = {
        dtype: [name for name in types if types[name] == dtype] for dtype in CELL_TYPES
    }
    max_rows = max(1, _BATCH_CELLS // len(names))
    for chunk in (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    ):
        columns = {}
        for dtype, variables in variables_by_type.items():
            columns.update(
                zip(variables, _scatter_to_columns(chunk["cells"], variables, dtype))
            )
        yield pa.record_batch(
            chunk.drop_columns("cells").columns + [columns[name] for name in types],
            names=names,
        )


def _scatter_to_columns(
    cells: pa.MapArray, variables: list[str], dtype: str
) -> list[pa.Array]:
    num_rows = len(cells)
    offsets = cells.offsets.to_numpy()
    row_idx = np.repeat(np.arange(num_rows), np.diff(offsets))
    keys, raw_values = (
        array[offsets[0] : offsets[-1]] for array in (cells.keys, cells.items)
    )
    col_idx = (
        pc.index_in(keys, pa.array(variables, pa.string()))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    is_selected = col_idx >= 0
    values = raw_values.filter(is_selected)
    if dtype in _ARROW_TYPES:
        values = pc.ascii_trim(pc.replace_substring(values, ",", ""), " +").cast(
            _ARROW_TYPES[dtype]
        )
    value_idx = np.full(len(variables) * num_rows, -1, np.int32)
    value_idx[col_idx[is_selected] * num_rows + row_idx[is_selected]] = np.arange(
        len(values)
    )
    matrix = values.take(pa.array(value_idx, mask=value_idx < 0))
    return [matrix.slice(i * num_rows, num_rows) for i in range(len(variables))]


class StoredVariables:
    """SQL expression builder for a table's variable columns, regardless of their storage types."""

    def __init__(self, columns: Columns):
        self.types = {
            name: dtype
            for name, dtype in get_cell_types(columns).items()
            if name not in RESERVED_COLUMNS
        }

    def typed(self, types: Mapping[str, str]) -> list[str]:
        """Return casts to the given types, aliased by variable name. Missing or incompatible values become null."""
        return [
            f"{self._converted(name, dtype)} AS {quoted(name)}"
            for name, dtype in types.items()
        ]

    def whole_numbers(self, *names: str) -> list[str]:
        """Return expressions that cast the given variables to bigint. See ``typed``."""
        return self.typed(dict.fromkeys(names, "bigint"))

    def filled_values(self) -> str:
        """Return an expression that counts a row's non-null variables."""
        return (
            "("
            + " + ".join(
                f"size(array_compact({self._array(dtype)}))" for dtype in CELL_TYPES
            )
            + ")"
        )

    def number_sum(self) -> str:
        """Return an expression that sums a row's numeric values, including numeric strings."""
        value_exprs = {"bigint": "value", "double": "value", "string": number("value")}
        sum_exprs = (
            f"aggregate({self._array(dtype)}, 0D, (total, value) -> total + coalesce({value_expr}, 0))"
            for dtype, value_expr in value_exprs.items()
        )
        return "(" + " + ".join(sum_exprs) + ")"

    def magnitudes(self) -> str:
        """Return an array expression of a row's absolute values (lengths for strings), in ``catalog`` order."""
        sizes = {
            "bigint": "abs(double(value))",
            "double": "abs(value)",
            "string": "double(length(value))",
        }
        return f"concat({', '.join(f'transform({self._array(dtype)}, value -> {sizes[dtype]})' for dtype in CELL_TYPES)})"

    def catalog(self) -> str:
        """Return a constant array expression of ``var_name`` and ``stored_type`` structs, narrowest types first."""
        columns = sorted(
            self.types, key=lambda name: CELL_TYPES.index(self.types[name])
        )
        pairs = f"arrays_zip({text_array(map(variable_name, columns))}, {text_array(map(self.types.get, columns))})"
        return f"CAST({pairs} AS array<struct<var_name string, stored_type string>>)"

    def _converted(self, name: str, target_type: str) -> str:
        stored_type = self.types.get(name)
        column = quoted(name)
        if stored_type == "string":
            return cast_cell(column, target_type)
        if (stored_type, target_type) == ("double", "bigint"):
            return f"IF({column} = rint({column}), try_cast({column} AS bigint), NULL)"
        return f"CAST({column if stored_type else 'NULL'} AS {target_type})"

    def _array(self, dtype: str) -> str:
        # Use one flat array per type: chaining thousands of additions would overflow the Spark analyzer's stack.
        columns = ", ".join(
            quoted(name) for name in self.types if self.types[name] == dtype
        )
        return f"array({columns})" if columns else f"CAST(array() AS array<{dtype}>)"
