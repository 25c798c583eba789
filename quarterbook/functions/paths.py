"""Expressions for parsing and building the paths of archive members and quarter files."""

import re

from quarterbook.functions.periods import month_start
from quarterbook.functions.sql import ascii_lower, literal, matches


def _trim_path(path: str) -> str:
    return rf"btrim({path}, ' \t\r\n')"


def _is_merger(path: str) -> str:
    return f"{path} RLIKE '(?i)merg'"


def member_directory(path: str) -> str:
    """Extract the first segment of a member's path."""
    return f"substring_index({_trim_path(path)}, '/', 1)"


def member_file(path: str) -> str:
    """Extract the last segment of a member's path."""
    return f"substring_index({_trim_path(path)}, '/', -1)"


def is_monthly_csv(path: str, prefix: str) -> str:
    """Check whether a member is a CSV file directly inside a monthly directory."""
    return matches(
        _trim_path(path),
        f"{re.escape(prefix)}[0-9]{{2}}(?:0[1-9]|1[0-2])/[^/]*(?i:csv)[^/]*",
    )


def member_kind(path: str, prefix: str) -> str:
    """Classify a member as ``data`` (a CSV directly in a monthly directory), ``merger`` (a merger list) or ``other``."""
    return f"""CASE
        WHEN {is_monthly_csv(path, prefix)} AND NOT {_is_merger(member_file(path))} THEN 'data'
        WHEN {_is_merger(path)} THEN 'merger'
        ELSE 'other'
    END"""


def member_month(path: str) -> str:
    """Parse the month from a data member's directory name and return its first day."""
    return month_start(f"right({member_directory(path)}, 4)")


def member_section(path: str) -> str:
    """Extract the lowercase section name (the letters before the digits and ``.csv`` suffix); null if absent."""
    section = f"regexp_extract({member_file(path)}, '(?i)([a-z]+)[0-9]+[.]csv$')"
    return f"nullif({ascii_lower(section)}, '')"


def directory_name(end_date: str, prefix: str) -> str:
    """Build a quarter's directory name within an archive, such as ``rpt8612``."""
    return f"concat({literal(prefix)}, date_format({end_date}, 'yyMM'))"


def quarter_file_name(end_date: str, prefix: str) -> str:
    """Build a quarter's Parquet file name, such as ``rpt_198612.pq``."""
    return f"concat({literal(prefix)}, '_', date_format({end_date}, 'yyyyMM'), '.pq')"


def quarter_of_file(path: str, prefix: str) -> str:
    """Parse the quarter-end date from a Parquet file name; null if the name does not match."""
    pattern = literal(f"(?:^|/){re.escape(prefix)}_([0-9]{{4}})(03|06|09|12)[.]pq$")
    year, month = (
        f"CAST(nullif(regexp_extract({path}, {pattern}, {group}), '') AS int)"
        for group in (1, 2)
    )
    return f"last_day(make_date({year}, {month}, 1))"
