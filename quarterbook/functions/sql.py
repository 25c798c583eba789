"""Helpers for building Spark SQL expressions."""

import string
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns for methods that do not accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def text_array(values: Iterable[str]) -> str:
    """A constant ``array<string>``, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def one_of(value: str, choices: Iterable[str | date]) -> str:
    """Build an ``IN`` predicate over literal ``choices``; false if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    return f"{text} RLIKE " + literal(rf"\A(?:{pattern})\z")


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def upper_case(text: str) -> str:
    """Uppercase ``text``. An ASCII fast path avoids the Unicode case tables, which take seconds to load per JVM."""
    ascii_upper = (
        f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    return f"IF(octet_length({text}) > length({text}), upper({text}), {ascii_upper})"
