"""Read quarterly Parquet files, ``FEED/pq/rpt_YYYYMM.pq``, whose schemas drift from file to file.

A single Spark scan fails when a column is a bigint in one file and a double or string in another. The files are
therefore inspected once and scanned in groups with compatible schemas, and strings are parsed like CSV cells. Files
stored in a binary column are read with Arrow, since Spark's reader can't access them.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, Conventions
from quarterbook.functions.cells import CELL_TYPES, cast_cell
from quarterbook.functions.paths import quarter_of_file
from quarterbook.functions.periods import parse_day
from quarterbook.functions.sql import exprs, literal, one_of, quoted
from quarterbook.operators.skew import broadcast_if_small
from quarterbook.scratch import materialize
from quarterbook.session import batched_listing, has_low_parallelism
from quarterbook.sources.expand import expand_rows
from quarterbook.sources.files import content_or_location, list_files
from quarterbook.sources.parquet_files import (
    INSPECTION_SCHEMA,
    inspect_file,
    read_contents,
)
from quarterbook.sources.tables import escape_glob

# Column metadata from file inspection, keyed by lowercase column name.
Layout = dict[str, Row]

_FILE_KEY = ["file_path", "feed_id"]


class QuarterFiles:
    """Reader for Parquet files listed in a DataFrame of ``file_path``, ``feed_id`` and ``file_bytes`` or ``uri``."""

    def __init__(
        self, files: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
    ):
        self.spark = files.sparkSession
        self.conventions = conventions
        self._by_location = "file_bytes" not in files.columns
        if not self._by_location and has_low_parallelism(files):
            files = files.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )
        # ``identity`` distinguishes files that share the same path.
        identity_expr = "uri" if self._by_location else "xxhash64(file_bytes)"
        self._files = files.selectExpr(
            *_FILE_KEY,
            f"{identity_expr} AS identity",
            *content_or_location(files, "file_bytes"),
        )
        self._inspection: DataFrame | None = None

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        skip: tuple[str, ...] = (),
    ) -> "QuarterFiles":
        """Create a reader for the ``.pq`` files under a folder, excluding the directories named in ``skip``."""
        return cls(list_files(spark, folder, "*.pq", skip), conventions)

    def inventory(self) -> DataFrame:
        """Return one row per file, with the ``quarter_end`` from its name and its ``row_count`` or ``problem``."""
        return self._inspected().selectExpr(
            "file_path",
            "feed_id",
            f"{self._quarter()} AS quarter_end",
            "row_count",
            "problem",
        )

    def unreadable(self) -> DataFrame:
        """Return the truncated, empty and corrupt files, with the failure reason."""
        return (
            self.inventory()
            .filter("problem IS NOT NULL")
            .selectExpr("feed_id", "file_path", "problem AS reason")
        )

    def variable_types(self) -> dict[str, str]:
        """Return the merged schema, mapping each lowercase variable name to its widest type across all files."""
        columns_df = (
            self._inspected()
            .selectExpr("inline(columns)")
            .filter(f"NOT {one_of('name', KEY)}")
        )
        max_type_ranks = (
            columns_df.groupBy("name").agg(*exprs("max(type_rank)")).collect()
        )
        return {name: CELL_TYPES[rank] for name, rank in sorted(max_type_ranks)}

    def scan(self, types: Mapping[str, str] | None = None) -> DataFrame:
        """Scan all readable files for ``file_path``, ``feed_id``, ``quarter_end``, the key and the requested variables.

        ``types`` maps variable names to target types and defaults to ``variable_types``. Names are matched
        case-insensitively. Missing columns, NaN and values that can't be cast to the target type become null.
        """
        types = {
            "callymd": "date",
            "cert": "bigint",
            **(self.variable_types() if types is None else types),
        }
        raw_df = (
            self._scan_locations(types)
            if self._by_location
            else self._scan_contents(types)
        )
        value_exprs = (
            f"coalesce(typed{index}, {self._parsed(f'text{index}', data_type)}) AS {quoted(name)}"
            for index, (name, data_type) in enumerate(types.items())
        )
        return raw_df.selectExpr(
            *_FILE_KEY, f"{self._quarter()} AS quarter_end", *value_exprs
        )

    def _inspected(self) -> DataFrame:
        if self._inspection is None:
            inspection_df = expand_rows(
                self._files, ["content", "uri"], inspect_file, INSPECTION_SCHEMA
            )
            self._inspection = materialize(inspection_df)
        return self._inspection

    def _scan_contents(self, types: Mapping[str, str]) -> DataFrame:
        corrupt_df = broadcast_if_small(
            self._inspected()
            .filter("problem IS NOT NULL")
            .select(*_FILE_KEY, "identity")
        )
        readable_df = self._files.join(corrupt_df, corrupt_df.columns, "left_anti")
        schema = f"file_path string, feed_id bigint, {_build_scan_schema(types)}"
        return readable_df.mapInArrow(partial(read_contents, types=types), schema)

    def _scan_locations(self, types: Mapping[str, str]) -> DataFrame:
        """Scan files by URI. The file list is collected to the driver, as it is for any native Spark scan."""
        requested_columns_expr = (
            f"filter(columns, stored -> {one_of('stored.name', map(str.lower, types))})"
        )
        readable_df = self._inspected().filter("row_count > 0")
        groups = _group_by_compatible_schema(
            readable_df.selectExpr("identity", requested_columns_expr).collect()
        )
        scans = [self._scan_alike(uris, layout, types) for layout, uris in groups]
        raw_df = reduce(
            DataFrame.union,
            scans
            or [
                self.spark.createDataFrame(
                    [], f"path string, {_build_scan_schema(types)}"
                )
            ],
        )
        files_df = readable_df.selectExpr(
            *_FILE_KEY, f"{_strip_scheme_expr('identity')} AS path"
        )
        normalized_df = raw_df.withColumn(
            "path", expr(_strip_scheme_expr("url_decode(replace(path, '+', '%2B'))"))
        )
        return normalized_df.join(broadcast_if_small(files_df), "path", "left")

    def _scan_alike(
        self, uris: list[str], layout: Layout, types: Mapping[str, str]
    ) -> DataFrame:
        fields = [
            f"{quoted(column.spelling)} {column.read_as}"
            for column in layout.values()
            if column.read_as
        ]
        with batched_listing(self.spark):
            df = self.spark.read.schema(", ".join(fields) or "_none string").parquet(
                *map(escape_glob, uris)
            )
        select_exprs = []
        for index, (name, data_type) in enumerate(types.items()):
            typed_expr, text_expr = _typed_and_text_exprs(
                layout.get(name.lower()), data_type
            )
            select_exprs += [
                f"CAST({typed_expr} AS {data_type}) AS typed{index}",
                f"CAST({text_expr} AS string) AS text{index}",
            ]
        return df.selectExpr("_metadata.file_path AS path", *select_exprs)

    def _parsed(self, text_expr: str, data_type: str) -> str:
        return (
            parse_day(text_expr, self.conventions.date_formats)
            if data_type == "date"
            else cast_cell(text_expr, data_type)
        )

    def _quarter(self) -> str:
        return quarter_of_file("file_path", self.conventions.prefix)


def _build_scan_schema(types: Mapping[str, str]) -> str:
    """Build a DDL schema with two fields per column: one in the target type and one for unparsed text."""
    return ", ".join(
        f"typed{index} {data_type}, text{index} string"
        for index, data_type in enumerate(types.values())
    )


def _group_by_compatible_schema(
    files: list[tuple[str, list[Row]]],
) -> list[tuple[Layout, list[str]]]:
    """Group files that can be read with one schema. A file may be missing some of its group's columns."""
    uris_by_columns, groups = defaultdict(list), []
    for uri, columns in files:
        uris_by_columns[tuple(columns)].append(uri)
    for columns, uris in uris_by_columns.items():
        layout = {column.name: column for column in reversed(columns)}
        compatible_group = next(
            (group for group in groups if group[0] | layout == layout | group[0]), None
        )
        if compatible_group is None:
            groups.append(compatible_group := ({}, []))
        compatible_group[0].update(layout)
        compatible_group[1].extend(uris)
    return groups


def _typed_and_text_exprs(column: Row | None, target_type: str) -> tuple[str, str]:
    """Return SQL expressions for a stored column's typed value and its unparsed text. At least one is NULL."""
    if column is None or not column.read_as:
        return "NULL", "NULL"
    value = quoted(column.spelling)
    source_type = column.read_as
    if (ticks := column.ticks_per_second) or source_type == "timestamp":
        epoch_seconds = (
            f"({value} - pmod({value}, {ticks})) div {ticks}"
            if ticks
            else f"unix_seconds({value})"
        )
        local_timestamp = f"from_utc_timestamp(timestamp_seconds({epoch_seconds}), {literal(column.zone or 'UTC')})"
        value = (
            f"date_from_unix_date(int(floor(unix_seconds({local_timestamp}) / 86400)))"
        )
        source_type = "date"
    if source_type == "double":
        value = f"IF(abs({value}) < double('inf'), {value}, NULL)"
        if target_type == "bigint":
            return (
                f"IF({value} = rint({value}) AND {value} < pow(2, 63), try_cast({value} AS bigint), NULL)",
                "NULL",
            )
        if target_type != "double":
            return "NULL", f"regexp_replace(string({value}), '[.]0$', '')"
    return (
        (value, "NULL")
        if source_type == target_type
        or (source_type, target_type) == ("bigint", "double")
        else ("NULL", value)
    )


def _strip_scheme_expr(uri: str) -> str:
    return f"regexp_replace({uri}, '^[^/]+:(//[^/]*)?', '')"
