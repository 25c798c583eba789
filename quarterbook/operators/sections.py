"""Join stored section tables into reports, and compare them with each other and with new batches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.errors import RequestError
from quarterbook.functions.measures import without_nan
from quarterbook.functions.sql import exprs, literal, quoted
from quarterbook.operators.keys import (
    key_not_null_expr,
    get_rejected_rows,
    rows_with_unique_key,
)
from quarterbook.operators.skew import join_lookup
from quarterbook.sources.schemas import union_with_widened_schema

LOAD_TIME_COLUMN = "loaded_at"


@dataclass(frozen=True)
class JoinedSections:
    """The result of joining section tables into reports.

    Attributes:
        reports: One row per key.
        set_aside: The rows rejected for a null or duplicate key: ``section_name``, the key, the ``reason`` and
            the other values as JSON.
    """

    reports: DataFrame
    set_aside: DataFrame


def get_section_variables(table: DataFrame) -> list[str]:
    """Return a section table's columns, excluding the key and the load time."""
    return [
        name for name in table.columns if name.lower() not in (*KEY, LOAD_TIME_COLUMN)
    ]


def select_section_values(
    table: DataFrame, variables: Sequence[str] | None = None
) -> DataFrame:
    """Select the key and the given variables (all by default) from a section table, replacing NaN with null."""
    types = dict(table.dtypes)
    return table.selectExpr(
        *KEY,
        *(
            (
                f"{without_nan(quoted(name))} AS {quoted(name)}"
                if types[name] in ("float", "double")
                else quoted(name)
            )
            for name in (
                get_section_variables(table) if variables is None else variables
            )
        ),
    )


def join_sections_inner(
    sections: Mapping[str, DataFrame], variables: Sequence[str]
) -> JoinedSections:
    """Select the given variables (case-insensitive) by inner-joining their source sections on the key.

    A section that supplies none of them is not read and has no effect on the result.
    """
    requested = [
        name for name in dict.fromkeys(map(str.lower, variables)) if name not in KEY
    ]
    sources = _resolve_variable_sources(sections)
    unknown = [name for name in requested if name not in sources]
    if unknown or not requested:
        raise RequestError(
            f"no section has {', '.join(unknown)}"
            if unknown
            else "no variable was asked for"
        )
    section_cols: dict[str, list[str]] = {}
    for section, column in map(sources.get, requested):
        section_cols.setdefault(section, []).append(column)
    dfs = {
        section: select_section_values(sections[section], columns)
        for section, columns in section_cols.items()
    }
    joined = reduce(
        lambda left, right: left.join(right, list(KEY)),
        map(rows_with_unique_key, dfs.values()),
    )
    return JoinedSections(
        joined.selectExpr(*KEY, *(quoted(sources[name][1]) for name in requested)),
        _union_rejected_rows(dfs),
    )


def join_sections_outer(sections: Mapping[str, DataFrame]) -> JoinedSections:
    """Full-outer-join all sections on the key, adding ``section_count``, the number of sections that have the key.

    A variable comes from the first section with that column; later duplicates never fill its nulls. The sections
    are unioned and grouped in one shuffle, whereas chained full joins would shuffle ever wider rows at each step.
    """
    sources = _resolve_variable_sources(sections).values()
    dfs = {
        name: select_section_values(
            table, [column for section, column in sources if section == name]
        )
        for name, table in sections.items()
    }
    indices = {name: index for index, name in enumerate(dfs)}
    unioned = union_with_widened_schema(
        [df.selectExpr("*", f"{indices[name]} AS _section") for name, df in dfs.items()]
    )
    has_unique_key = {
        name: f"count_if(_section = {index}) = 1" for name, index in indices.items()
    }
    reports = (
        unioned.filter(key_not_null_expr())
        .groupBy(*KEY)
        .agg(
            *exprs(
                *(
                    f"IF({has_unique_key[section]}, first({quoted(column)}, true), NULL) AS {quoted(column)}"
                    for section, column in sources
                ),
                " + ".join(
                    f"CAST({condition} AS int)" for condition in has_unique_key.values()
                )
                + " AS section_count",
            )
        )
    )
    return JoinedSections(
        reports.filter("section_count > 0"), _union_rejected_rows(dfs)
    )


def _resolve_variable_sources(
    sections: Mapping[str, DataFrame],
) -> dict[str, tuple[str, str]]:
    sources: dict[str, tuple[str, str]] = {}
    for section, table in sections.items():
        for column in get_section_variables(table):
            sources.setdefault(column.lower(), (section, column))
    return sources


def _union_rejected_rows(sections: Mapping[str, DataFrame]) -> DataFrame:
    def select_rejected_rows(name: str, df: DataFrame) -> DataFrame:
        json_expr = (
            f"to_json(struct({', '.join(map(quoted, df.columns))})) AS row_values"
        )
        return get_rejected_rows(df).selectExpr(
            f"{literal(name)} AS section_name", *KEY, "reason", json_expr
        )

    return reduce(
        DataFrame.union,
        (select_rejected_rows(name, df) for name, df in sections.items()),
    )


def build_section_inventory(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, banks, exclusive banks and missing banks per section and date, with the latest load time."""
    unioned = reduce(
        DataFrame.union,
        (
            table.filter(key_not_null_expr()).selectExpr(
                *KEY, LOAD_TIME_COLUMN, f"{index} AS place"
            )
            for index, table in enumerate(sections.values())
        ),
    )
    indices = range(len(sections))
    bank_stats = unioned.groupBy(*KEY).agg(
        *exprs(
            "bit_count(bit_or(shiftleft(1L, place))) AS holders",
            *(f"count_if(place = {index}) AS rows{index}" for index in indices),
            *(
                f"max(IF(place = {index}, {LOAD_TIME_COLUMN}, NULL)) AS loaded{index}"
                for index in indices
            ),
        )
    )
    section_structs = ", ".join(
        f"""named_struct(
            'section_name', {literal(name)},
            'row_count', sum(rows{index}),
            'bank_count', count_if(rows{index} > 0),
            'lacking_banks', count_if(rows{index} = 0),
            'only_here_banks', count_if(rows{index} > 0 AND holders = 1),
            'last_loaded_at', max(loaded{index}))"""
        for index, name in enumerate(sections)
    )
    date_stats = bank_stats.groupBy("callymd").agg(
        *exprs(f"array({section_structs}) AS figures")
    )
    return date_stats.selectExpr("callymd", "inline(figures)").selectExpr(
        "section_name", "* EXCEPT (section_name)"
    )


def batch_key_overlap(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys of each batch that are already stored, with the row counts on both sides.

    ``same_values`` is true if every batch row for the key matches a stored row on the shared variables.
    """
    shared_cols = [
        quoted(name)
        for name in get_section_variables(stored)
        if name.lower() in map(str.lower, batches.columns)
    ]
    version_expr = f"struct({', '.join(f'{name} AS v{index}' for index, name in enumerate(shared_cols))}) AS version"
    incoming = batches.filter(key_not_null_expr()).selectExpr(
        "batch_id", *KEY, version_expr
    )
    incoming = incoming.groupBy("batch_id", *KEY, "version").agg(
        *exprs("count(*) AS copies")
    )
    existing = stored.filter(key_not_null_expr()).selectExpr(*KEY, version_expr)
    compared = join_lookup(
        incoming,
        existing.distinct().selectExpr("*", "true AS known"),
        [*KEY, "version"],
    )
    batch_keys = compared.groupBy("batch_id", *KEY).agg(
        *exprs(
            "sum(copies) AS batch_rows", "bool_and(known IS NOT NULL) AS same_values"
        )
    )
    overlap = join_lookup(
        batch_keys,
        existing.groupBy(*KEY).agg(*exprs("count(*) AS stored_rows")),
        KEY,
        "inner",
    )
    return overlap.selectExpr(
        "batch_id", *KEY, "batch_rows", "stored_rows", "same_values"
    )
