"""Schema evolution helpers for data whose columns and types drift between deliveries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarterbook.errors import RequestError
from quarterbook.functions.cells import CELL_TYPES
from quarterbook.functions.sql import quoted

# Ordered mapping of column names to data types in Spark's JSON format.
Columns = dict[str, str | dict]

_JSON_TYPE_NAMES = dict(zip(CELL_TYPES, ("long", "double", "string"), strict=True))
_WIDENING_ORDER = ("byte", "short", "integer", *_JSON_TYPE_NAMES.values())


def schema_to_columns(schema: StructType) -> Columns:
    """Convert a schema to a mapping that can be compared and serialized as JSON."""
    return {field.name: field.dataType.jsonValue() for field in schema.toNullable()}


def columns_to_schema(columns: Columns) -> StructType:
    """Convert a column mapping to a nullable schema; the inverse of ``schema_to_columns``."""
    fields = [
        {"name": name, "type": data_type, "nullable": True, "metadata": {}}
        for name, data_type in columns.items()
    ]
    return StructType.fromJson({"fields": fields})


def get_cell_types(columns: Columns) -> dict[str, str]:
    """Return the SQL type name of each column whose type is in ``CELL_TYPES``."""
    sql_names = {json_name: name for name, json_name in _JSON_TYPE_NAMES.items()}
    return {
        name: sql_names[data_type]
        for name, data_type in columns.items()
        if isinstance(data_type, str) and data_type in sql_names
    }


def widen(known: Columns, new: Columns) -> Columns:
    """Merge two schemas, matching names case-insensitively and widening types that differ."""
    canonical_names = {name.lower(): name for name in known}
    widened = dict(known)
    for name, new_type in new.items():
        name = canonical_names.get(name.lower(), name)
        existing_type = widened.setdefault(name, new_type)
        if existing_type == new_type:
            continue
        if existing_type not in _WIDENING_ORDER or new_type not in _WIDENING_ORDER:
            raise RequestError(
                f"column {name!r} can't hold both {existing_type} and {new_type}"
            )
        widened[name] = max(existing_type, new_type, key=_WIDENING_ORDER.index)
    return widened


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Rename and cast the columns of ``df`` that differ from ``columns``. Missing columns are not added."""
    canonical_names, source_columns = {
        name.lower(): name for name in columns
    }, schema_to_columns(df.schema)
    if renames := {
        name: canonical_names[name.lower()]
        for name in source_columns
        if name not in columns
    }:
        df = df.withColumnsRenamed(renames)
    source_columns = {
        renames.get(name, name): data_type for name, data_type in source_columns.items()
    }
    if fields_to_cast := columns_to_schema(
        {
            name: columns[name]
            for name in source_columns
            if source_columns[name] != columns[name]
        }
    ):
        df = df.withColumns(
            {
                field.name: df[quoted(field.name)].cast(field.dataType)
                for field in fields_to_cast
            }
        )
    return df


def union_with_widened_schema(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name under their widened schema, filling missing columns with null."""
    columns = reduce(widen, (schema_to_columns(df.schema) for df in dfs))
    conformed_dfs = (conform_to_schema(df, columns) for df in dfs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), conformed_dfs
    )
