"""Naming and format conventions for report files."""

from dataclasses import dataclass

KEY = ("callymd", "cert")
DATE_NAME = "CALLYMD"
CERT_NAME = "CERT"
KEY_NAMES = (DATE_NAME, CERT_NAME)


@dataclass(frozen=True)
class Conventions:
    """A publisher's naming and format conventions for report files.

    Attributes:
        prefix: Name prefix of archives (``rpt*.zip``), their directories (``rptYYMM``) and
            quarter files (``rpt_YYYYMM.pq``).
        sections: Column groups that a report may be split into.
        missing_tokens: Cell values that are treated as null.
        date_formats: Accepted report date formats, using ``yyyy``, ``MM``, ``M``, ``dd`` and ``d``.
        text_variables: Variables stored as raw strings even if every value looks numeric.
        required_variables: Variables that ``load_quarter`` and ``load_range`` always include before the requested ones.
    """

    prefix: str = "rpt"
    sections: tuple[str, ...] = ("stru", "fts", "cdi", "rat")
    missing_tokens: tuple[str, ...] = ("", "NA", "N/A", "NULL", "NaN")
    date_formats: tuple[str, ...] = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yyyy")
    text_variables: tuple[str, ...] = ("NAME",)
    required_variables: tuple[str, ...] = ()


DEFAULT_CONVENTIONS = Conventions()
