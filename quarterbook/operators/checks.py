"""Data quality checks. Each returns its violations or, with ``strict``, raises ``DataCheckError`` if any exist."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, KEY_NAMES
from quarterbook.errors import DataCheckError
from quarterbook.functions.sql import exprs, literal, one_of, quoted, text_array
from quarterbook.operators.keys import key_not_null_expr
from quarterbook.operators.sections import select_section_values
from quarterbook.sources.archives import DELIVERY_KEY, MEMBER_KEY

_MAX_EXAMPLES = 3

# SQL expressions over a member's uppercase header ``names``.
HAS_DUPLICATE_COLUMNS = "size(array_distinct(names)) < size(names)"
MISSING_KEY_COLUMNS = f"array_except({text_array(KEY_NAMES)}, names)"
HAS_MISSING_KEY_COLUMNS = f"size({MISSING_KEY_COLUMNS}) > 0"

# A header this wide means the member lost its line endings and its rows were parsed as the header.
# No table could hold that many columns.
HAS_OVERSIZED_HEADER = "size(names) > 100000"


def require_empty(violations_df: DataFrame, description: str) -> None:
    """Raise ``DataCheckError`` with the row count and a few examples if ``violations_df`` is not empty."""
    count = violations_df.count()
    if count:
        examples = "; ".join(
            str(row.asDict()) for row in violations_df.take(_MAX_EXAMPLES)
        )
        raise DataCheckError(f"{count} {description}, for example {examples}")


def require_empty_if_strict(
    violations_df: DataFrame, description: str, strict: bool
) -> DataFrame:
    """Return ``violations_df``. In strict mode, raise ``DataCheckError`` if it is not empty."""
    if strict:
        require_empty(violations_df, description)
    return violations_df


def check_member_headers(
    headers: DataFrame,
    sections: Sequence[str] = DEFAULT_CONVENTIONS.sections,
    strict: bool = False,
) -> DataFrame:
    """Validate headers and return one row per member, ``problem`` and ``subject``.

    ``problem`` is ``repeated_name``, ``no_key_name`` or ``unknown_section``.
    """
    sorted_names_df = headers.selectExpr(
        "*", f"IF({HAS_DUPLICATE_COLUMNS}, sort_array(names), array()) AS ordered"
    )
    subject_exprs = {
        "repeated_name": "array_distinct(filter(ordered, (name, place) -> name = get(ordered, place + 1)))",
        "no_key_name": MISSING_KEY_COLUMNS,
        "unknown_section": f"IF({one_of('section_name', sections)}, array(), array(coalesce(section_name, '')))",
    }
    problems_sql = ", ".join(
        f"transform({subject_expr}, name -> named_struct('problem', '{problem}', 'subject', name))"
        for problem, subject_expr in subject_exprs.items()
    )
    violations_df = sorted_names_df.selectExpr(
        *MEMBER_KEY, f"inline(concat({problems_sql}))", "member_path"
    )
    return require_empty_if_strict(violations_df, "header problems", strict)


def check_report_dates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Find deliveries with rows whose report date does not match the quarter end of their directory.

    ``problem`` is ``mixed_dates`` if the rows have multiple distinct dates (an unparseable date counts as one),
    otherwise ``wrong_date``. Members without a date column are handled by the header check.
    """
    date_counts_df = (
        df.filter("date_text IS NOT NULL")
        .groupBy(*DELIVERY_KEY, "callymd")
        .agg(*exprs("count(*) AS row_count"))
    )
    delivery_stats_df = date_counts_df.groupBy(*DELIVERY_KEY).agg(
        *exprs(
            "sum(row_count) AS row_count",
            "sum(IF(callymd = quarter_end, 0, row_count)) AS off_rows",
            "count(*) AS date_count",
            "IF(count(*) > 1, 'mixed_dates', 'wrong_date') AS problem",
        )
    )
    return require_empty_if_strict(
        delivery_stats_df.filter("off_rows > 0"), "deliveries with wrong dates", strict
    )


def check_section_keys(
    sections: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Find null and duplicate keys in section tables, with their row counts and number of distinct row versions.

    ``problem`` is ``null_key``, ``conflict`` if the duplicates differ in value, or ``repeat`` if they are identical.
    """

    def count_rows_per_version(section_name: str, section_df: DataFrame) -> DataFrame:
        values_df = select_section_values(section_df)
        counts_df = values_df.groupBy(*map(quoted, values_df.columns)).agg(
            *exprs("count(*) AS _copies")
        )
        return counts_df.selectExpr(
            f"{literal(section_name)} AS section_name", *KEY, "_copies"
        )

    versions_df = reduce(
        DataFrame.union,
        (count_rows_per_version(name, df) for name, df in sections.items()),
    )
    key_counts_df = versions_df.groupBy("section_name", *KEY).agg(
        *exprs("sum(_copies) AS row_count", "count(*) AS version_count")
    )
    violations_df = key_counts_df.filter(
        f"row_count > 1 OR NOT {key_not_null_expr()}"
    ).selectExpr(
        "*",
        f"CASE WHEN NOT {key_not_null_expr()} THEN 'null_key' WHEN version_count > 1 THEN 'conflict' ELSE 'repeat' END"
        " AS problem",
    )
    return require_empty_if_strict(violations_df, "null or repeated keys", strict)


def require_unique_key(lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Enforce unique keys on the lookup side of a many-to-one join. Jobs that read its values fail on a duplicate.

    The check is embedded in each value column so the optimizer can't prune it. It adds no shuffle if the table is
    already grouped by the key.
    """
    error_expr = f"raise_error(concat('more than one row for the key ', to_json(struct({', '.join(key)}))))"
    value_columns = [quoted(name) for name in lookup_df.columns if name not in key]
    return lookup_df.groupBy(*key).agg(
        *exprs(
            *(
                f"IF(count(*) = 1, first({c}), {error_expr}) AS {c}"
                for c in value_columns
            )
        )
    )
