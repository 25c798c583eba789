"""Bank name normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import StringType

from quarterbook.functions.sql import literal

_WHITE_SPACE = r" \t\r\n"


def has_text(name: str) -> str:
    """Check whether a name contains a non-whitespace character."""
    return f"{name} RLIKE {literal(f'[^{_WHITE_SPACE}]')}"


def normalize_name(name: str) -> Column:
    """Normalize a name to Unicode NFC and uppercase, trimming and collapsing whitespace.

    Spark has no built-in Unicode normalization, so this returns a pandas UDF column rather than a SQL string.
    """
    collapsed = expr(
        f"trim(regexp_replace({name}, {literal(f'[{_WHITE_SPACE}]+')}, ' '))"
    )
    return pandas_udf(_normalize_nfc_upper, StringType())(collapsed)


def _normalize_nfc_upper(names: pd.Series) -> pd.Series:
    """Normalize each distinct name once per batch, since bank names repeat across quarters."""
    codes, unique_names = names.astype(object).factorize()
    return pd.Series(
        unique_names.str.normalize("NFC").str.upper().array.take(codes, allow_fill=True)
    )
