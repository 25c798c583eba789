"""Numeric parsing of CSV cells. Thousands separators (commas) and surrounding spaces are ignored."""

from quarterbook.functions.sql import matches

# Ordered from narrowest to widest. ``type_rank`` returns an index into this tuple.
CELL_TYPES = ("bigint", "double", "string")

_INTEGER = "[+-]?[0-9]+"
_NUMBER = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_ZERO = "[+-]?[0.]+(?:[eE].*)?"


def _may_be_number(cell: str) -> str:
    """Rule out most non-numeric text without a regex: a number's first character sorts at or before ``9``."""
    return f"{cell} < ':'"


def _clean_numeric_text(cell: str) -> str:
    return f"trim(replace({cell}, ',', ''))"


def number(cell: str) -> str:
    """Parse the cell as a double; null unless it is decimal digits with an optional sign, fraction and exponent."""
    cleaned = _clean_numeric_text(cell)
    return f"""CASE
        WHEN {cell} = '0' THEN 0D
        WHEN {_may_be_number(cell)} AND {matches(cleaned, _NUMBER)} THEN try_cast({cleaned} AS double)
    END"""


def whole_number(cell: str) -> str:
    """Parse the cell as a bigint; null unless its value is a 64-bit integer (``1,234``, ``12.0``, ``1e3``).

    The integer check uses the digits directly, because a double would lose precision on large IDs.
    """
    cleaned = _clean_numeric_text(cell)
    scale = f"length(regexp_extract({cleaned}, '[.]([0-9]*)'))"
    trailing_zeros = (
        f"length(regexp_extract(replace({cleaned}, '.', ''), '[1-9](0*)(?:[eE]|$)'))"
    )
    exponent = f"coalesce(try_cast(nullif(regexp_extract({cleaned}, '[eE](.+)'), '') AS double), 0)"
    return f"""CASE
        WHEN {matches(cleaned, _INTEGER)} THEN try_cast({cleaned} AS bigint)
        WHEN NOT {matches(cleaned, _NUMBER)} THEN NULL
        WHEN {matches(cleaned, _ZERO)} THEN 0
        WHEN {trailing_zeros} + {exponent} >= {scale} THEN try_cast(try_cast({cleaned} AS decimal(38, 0)) AS bigint)
    END"""


def type_rank(cell: str) -> str:
    """Infer the narrowest type for the cell's raw text and return its ``CELL_TYPES`` index; null for a null cell."""
    cleaned = _clean_numeric_text(cell)
    return f"""CASE
        WHEN {cell} = '0' THEN 0
        WHEN NOT {_may_be_number(cell)} THEN 2
        WHEN {matches(cleaned, _INTEGER)} THEN IF(length({cell}) < 19 OR try_cast({cleaned} AS bigint) IS NOT NULL, 0, 1)
        WHEN {matches(cleaned, _NUMBER)} THEN 1
        WHEN {cell} IS NOT NULL THEN 2
    END"""


def same_value(left: str, right: str) -> str:
    """Check two cells for null-safe equality, comparing numbers by value and other text exactly."""
    return f"""({left} <=> {right} OR coalesce(
        {whole_number(left)} = {whole_number(right)}, {number(left)} = {number(right)}, false))"""


def cast_cell(cell: str, data_type: str) -> str:
    """Cast the cell to one of ``CELL_TYPES``; null if it is not valid for that type."""
    if data_type not in CELL_TYPES:
        raise ValueError(
            f"unknown type {data_type!r}; choose from {', '.join(CELL_TYPES)}"
        )
    return {"bigint": whole_number, "double": number, "string": str}[data_type](cell)
