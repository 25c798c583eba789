"""Upsert filings into a stored panel, keeping the latest filing for each key."""

from datetime import date

from pyspark.sql import DataFrame

from quarterbook.functions.sql import exprs, quoted
from quarterbook.operators.checks import require_empty
from quarterbook.operators.filings import (
    FILING_ORDER,
    get_filing_key_columns,
    get_filing_quarters,
    get_filing_value_columns,
    latest_filings,
    get_invalid_filings,
)
from quarterbook.scratch import materialize
from quarterbook.sources.store import Store

REPORTS_TABLE = "reports"
QUARANTINE_TABLE = "quarantined_filings"


def init_panel(store: Store, panel: DataFrame) -> None:
    """Write the panel as the upsert target, partitioned by quarter. No-op if the table exists.

    Each row tracks its source filing (``filing_id`` and ``received_at``) and its current ``outcome``:
    ``kept``, ``updated`` or ``inserted``.
    """
    if not store.exists(REPORTS_TABLE):
        audit_columns = (
            "CAST(NULL AS timestamp) AS received_at",
            "CAST(NULL AS bigint) AS filing_id",
            "'kept' AS outcome",
        )
        store.append(
            REPORTS_TABLE, panel.selectExpr("*", *audit_columns), partition_by="callymd"
        )


def quarantine_filings(store: Store, filings: DataFrame) -> None:
    """Quarantine invalid filings with their rejection reason, skipping any already quarantined."""
    store.append_unseen(QUARANTINE_TABLE, get_invalid_filings(filings), ["filing_id"])


def merge_filings(store: Store, filings: DataFrame) -> list[date]:
    """Upsert the latest filing's values for each key, including nulls, and return the merged quarters.

    A filing only replaces an older one, so the merge is idempotent and batches can be applied in any order.
    Quarters without filings are not rewritten. If the panel has feeds, a filing without a ``feed_id`` is assigned
    its bank's feed; if that is ambiguous, ``DataCheckError`` is raised and the store is left unchanged.
    """
    quarters = get_filing_quarters(filings)
    target = store.read(REPORTS_TABLE, quarters)
    update_columns = [*FILING_ORDER, *get_filing_value_columns(filings)]
    updates = _align_to_panel_key(latest_filings(filings), store.read(REPORTS_TABLE))
    key = get_filing_key_columns(updates)
    updates = updates.selectExpr(
        *key, f"struct({', '.join(map(quoted, update_columns))}) AS _filing"
    )
    is_newer = "filing_id IS NULL OR (_filing.received_at, _filing.filing_id) > (received_at, filing_id)"
    joined = target.join(updates, key, "full").selectExpr(
        "*", f"_filing IS NOT NULL AND ({is_newer}) AS _wins"
    )
    merge_exprs = {name: quoted(name) for name in target.columns}
    for name in update_columns:
        merge_exprs[name] = (
            f"IF(_wins, _filing.{quoted(name)}, {merge_exprs.get(name, 'NULL')})"
        )
    merge_exprs["outcome"] = (
        "IF(_wins AND outcome = 'kept', 'updated', coalesce(outcome, 'inserted'))"
    )
    merged = joined.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in merge_exprs.items())
    )
    with store.transaction():
        store.replace_dates(REPORTS_TABLE, merged, quarters)
        quarantine_filings(store, filings)
    return quarters


def _align_to_panel_key(updates: DataFrame, panel: DataFrame) -> DataFrame:
    """Align filings with the panel's key columns. Unknown banks default to the panel's feed if it has only one."""
    if "feed_id" not in panel.columns:
        return (
            latest_filings(updates.drop("feed_id"))
            if "feed_id" in updates.columns
            else updates
        )
    if "feed_id" not in updates.columns:
        unique_feed_expr = "IF(min(feed_id) = max(feed_id), min(feed_id), NULL)"
        bank_feeds = panel.groupBy("cert").agg(
            *exprs(f"{unique_feed_expr} AS _own_feed", "true AS _known")
        )
        joined = updates.join(bank_feeds, "cert", "left").withColumn(
            "_only_feed", panel.selectExpr(unique_feed_expr).scalar()
        )
        feed_expr = "IF(_known, _own_feed, _only_feed) AS feed_id"
        updates = materialize(
            joined.selectExpr(*map(quoted, updates.columns), feed_expr)
        )
    missing_feed = updates.filter("feed_id IS NULL").select("filing_id", "cert")
    require_empty(
        missing_feed, "filings need a feed_id to tell which feed's bank they are for"
    )
    return updates
