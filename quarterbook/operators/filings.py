"""Validate, deduplicate and upsert individual bank filings: new reports, amendments and duplicate submissions."""

from datetime import date

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.periods import is_quarter_end
from quarterbook.functions.sql import exprs, quoted

FILING_ORDER = ("received_at", "filing_id")

# The rejection reason for a filing, or null if it is valid.
FILING_ERROR_EXPR = f"""CASE
    WHEN cert IS NULL THEN 'no_cert'
    WHEN callymd IS NULL THEN 'no_date'
    WHEN NOT {is_quarter_end("callymd")} THEN 'not_a_quarter_end'
END"""


def get_valid_filings(filings: DataFrame) -> DataFrame:
    """Return filings with a non-null ``cert`` and a quarter-end report date."""
    return filings.filter(f"cert IS NOT NULL AND {is_quarter_end('callymd')}")


def get_invalid_filings(filings: DataFrame) -> DataFrame:
    """Return the distinct invalid filings with their rejection ``reason``."""
    return (
        filings.selectExpr("*", f"{FILING_ERROR_EXPR} AS reason")
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_filing_key_columns(filings: DataFrame) -> list[str]:
    """Return the report key columns, including ``feed_id`` if present, since feeds can assign their own bank IDs."""
    return [*KEY, "feed_id"] if "feed_id" in filings.columns else list(KEY)


def get_filing_value_columns(filings: DataFrame) -> list[str]:
    """Return the report value columns, excluding key and ordering columns."""
    return [
        name
        for name in filings.columns
        if name not in (*get_filing_key_columns(filings), *FILING_ORDER)
    ]


def latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest valid filing per key by ``received_at``, breaking ties by highest ``filing_id``."""
    return _deduplicate_filings(filings, "max")


def first_filings(filings: DataFrame) -> DataFrame:
    """Return the earliest valid filing per key by ``received_at``, breaking ties by lowest ``filing_id``."""
    return _deduplicate_filings(filings, "min")


def _deduplicate_filings(filings: DataFrame, agg_func: str) -> DataFrame:
    fields = ", ".join([*FILING_ORDER, *map(quoted, get_filing_value_columns(filings))])
    deduplicated_df = (
        get_valid_filings(filings)
        .groupBy(*get_filing_key_columns(filings))
        .agg(*exprs(f"{agg_func}(struct({fields})) AS filing"))
    )
    return deduplicated_df.selectExpr(*get_filing_key_columns(filings), "filing.*")


def get_filing_quarters(filings: DataFrame) -> list[date]:
    """Return the sorted, distinct quarter ends of valid filings. With four per year, they are safe to collect."""
    return sorted(
        row.callymd
        for row in get_valid_filings(filings).selectExpr("callymd").distinct().collect()
    )


def apply_filing_upserts(panel: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` (one filing per key) into the panel and return the filing key and value columns."""
    columns = [
        *get_filing_key_columns(updates_df),
        *map(quoted, get_filing_value_columns(updates_df)),
    ]
    unchanged_df = panel.join(
        updates_df, get_filing_key_columns(updates_df), "left_anti"
    )
    return unchanged_df.selectExpr(*columns).union(updates_df.selectExpr(*columns))
