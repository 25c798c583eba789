"""Export delivered CSV members to a validated panel with one row per bank and quarter and one column per variable.

Three tables are committed atomically, so a quarter is complete only after all of its data has been written:

- ``panel``: zstd Parquet partitioned by ``callymd``, with each row's feed and source archive.
- ``deliveries``: every processed delivery, with its ``status`` (``stored``, ``rejected``, ``passed_over``
  or ``replaced``) and its validation errors (``faults``).
- ``unreadable_archives``: a log of archives that could not be read.

The three jobs differ in which delivery they select for each feed and quarter. Use only one of them per store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import DEFAULT_CONVENTIONS, Conventions
from quarterbook.functions.measures import total
from quarterbook.functions.sql import exprs
from quarterbook.operators.deliveries import (
    DELIVERY_COLUMNS,
    CheckedDeliveries,
    get_first_deliveries,
    list_deliveries,
    outer_join_members,
)
from quarterbook.operators.skew import broadcast_if_small, repartition_by_date
from quarterbook.operators.wide import (
    RESERVED_COLUMNS,
    CellKinds,
    StoredVariables,
    infer_cell_kinds,
    pivot_cells,
)
from quarterbook.scratch import materialize, scratch_scope
from quarterbook.session import run_concurrently
from quarterbook.sources.archives import (
    FEED_QUARTER_KEY,
    Archives,
    MemberSource,
    get_data_rows,
)
from quarterbook.sources.hadoop import HadoopFolder
from quarterbook.sources.publications import DRAFTS, HISTORY
from quarterbook.sources.quarter_files import QuarterFiles
from quarterbook.sources.store import Store

PANEL_TABLE = "panel"
DELIVERIES_TABLE = "deliveries"
UNREADABLE_ARCHIVES_TABLE = "unreadable_archives"

# Initial table schemas, used before any data has been ingested.
_PROVENANCE_SCHEMA = "archive_path string, delivered_at timestamp"
_BASE_SCHEMAS = {
    PANEL_TABLE: f"feed_id bigint, callymd date, cert bigint, {_PROVENANCE_SCHEMA}",
    DELIVERIES_TABLE: f"feed_id bigint, quarter_end date, {_PROVENANCE_SCHEMA}, status string, faults array<string>",
    UNREADABLE_ARCHIVES_TABLE: f"feed_id bigint, {_PROVENANCE_SCHEMA}, reason string",
}

_ARRIVAL_ORDER = "struct(delivered_at, archive_path)"


def export_folder(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> Store:
    """Export the archives under ``archive_dir`` to ``output_dir``, skipping completed quarters.

    Quarters with a readable ``FEED/pq/rpt_YYYYMM.pq`` file written to ``output_dir`` by other tools are also skipped.
    """
    archives = Archives.in_folder(spark, archive_dir, conventions)
    store = Store(spark, output_dir)
    export_panel(
        archives,
        store,
        get_completed_quarters(list_existing_quarter_files(store, conventions)),
    )
    return store


def list_existing_quarter_files(
    store: Store, conventions: Conventions = DEFAULT_CONVENTIONS
) -> QuarterFiles:
    """List the per-quarter files in the store's folder, excluding its managed directories."""
    HadoopFolder(store.spark, store.folder).create()
    managed_dirs = (
        PANEL_TABLE,
        "_commits",
        "_streams",
        DRAFTS,
        HISTORY,
        *store.names(),
    )
    return QuarterFiles.in_folder(
        store.spark, store.folder, conventions, skip=managed_dirs
    )


def get_completed_quarters(files: QuarterFiles) -> DataFrame:
    """Return the feeds and quarters parsed from the paths of readable files, ignoring corrupt and empty files."""
    readable_files = files.inventory().filter(
        "problem IS NULL AND quarter_end IS NOT NULL"
    )
    return materialize(readable_files.selectExpr(*FEED_QUARTER_KEY).distinct())


def export_panel(
    source: MemberSource, store: Store, completed_quarters: DataFrame | None = None
) -> None:
    """Export the first delivery by path for each feed and quarter, with no fallback if it fails validation.

    Quarters already stored or listed in ``completed_quarters`` are skipped without extracting their members.
    """
    candidates = _exclude_stored_quarters(get_first_deliveries(source.members()), store)
    if completed_quarters is not None:
        candidates = candidates.join(completed_quarters, FEED_QUARTER_KEY, "left_anti")
    _apply(source, store, candidates)


def ingest_first_valid(source: MemberSource, store: Store) -> None:
    """Ingest the earliest valid delivery for each feed and quarter. Invalid deliveries do not block later ones.

    Deliveries are ordered by ``delivered_at``, then by path. An earlier delivery processed out of order replaces
    the stored one, so the result does not depend on how archives are batched across calls.
    """
    stored = get_source_deliveries(store).selectExpr(
        *FEED_QUARTER_KEY, f"{_ARRIVAL_ORDER} AS stored"
    )
    incoming = list_deliveries(source.members()).join(stored, FEED_QUARTER_KEY, "left")
    _apply(
        source,
        store,
        incoming.filter(f"stored IS NULL OR {_ARRIVAL_ORDER} < stored"),
        pick="min",
    )


def apply_reissues(source: MemberSource, store: Store) -> None:
    """Fully overwrite each feed's quarter with its latest valid delivery, leaving other data unchanged."""
    _apply(source, store, list_deliveries(source.members()), pick="max")


def read_panel(store: Store) -> DataFrame:
    """Read the current version of the exported panel."""
    return _read(store, PANEL_TABLE)


def get_panel_variables(store: Store) -> StoredVariables:
    """Return an expression builder for the variable columns of ``read_panel``."""
    return StoredVariables(store.columns(PANEL_TABLE))


def get_source_deliveries(store: Store) -> DataFrame:
    """Return the source delivery for each stored feed and quarter."""
    return (
        _read(store, DELIVERIES_TABLE)
        .filter("status = 'stored'")
        .selectExpr(*DELIVERY_COLUMNS)
    )


def read_rejected_deliveries(store: Store) -> DataFrame:
    """Read the rejected deliveries, with their validation errors in ``reasons``."""
    rejected = _read(store, DELIVERIES_TABLE).filter("status = 'rejected'")
    return rejected.selectExpr(
        *FEED_QUARTER_KEY, "archive_path", "array_join(faults, ',') AS reasons"
    )


def log_unreadable(source: MemberSource, store: Store) -> None:
    """Log the source's unreadable archives, skipping those already logged."""
    store.append_unseen(
        UNREADABLE_ARCHIVES_TABLE, source.unreadable(), ["archive_path", "delivered_at"]
    )


def read_unreadable_archive_log(store: Store) -> DataFrame:
    """Read the log of archives whose entries could not be listed, with the failure ``reason``."""
    return _read(store, UNREADABLE_ARCHIVES_TABLE)


def summarize_stored_quarters(store: Store, *amount_columns: str) -> DataFrame:
    """Return the source archive, ``row_count`` and sums of the given integer variables per stored feed and quarter."""
    reports = read_panel(store).selectExpr(
        "feed_id",
        "callymd AS quarter_end",
        *get_panel_variables(store).whole_numbers(*amount_columns),
    )
    return _with_totals(
        get_source_deliveries(store).drop("delivered_at"), reports, amount_columns
    )


def resume_export(source: MemberSource, store: Store) -> DataFrame:
    """Resume an export from an interrupted run's per-quarter files and return a summary of every quarter.

    ``status`` is ``kept`` if the quarter already has a readable file, otherwise ``exported`` or ``rejected``.
    """
    files = list_existing_quarter_files(store, source.conventions)
    completed = get_completed_quarters(files)
    export_panel(source, store, completed)
    existing = _with_totals(completed, files.scan({"asset": "bigint"}), ["asset"])
    exported = summarize_stored_quarters(store, "asset").join(
        completed, FEED_QUARTER_KEY, "left_anti"
    )
    rejected = _exclude_stored_quarters(
        get_first_deliveries(source.members()), store
    ).join(completed, FEED_QUARTER_KEY, "left_anti")
    return (
        exported.selectExpr(
            *FEED_QUARTER_KEY,
            "'exported' AS status",
            "archive_path",
            "row_count",
            "asset_sum",
        )
        .union(
            existing.selectExpr(
                *FEED_QUARTER_KEY, "'kept'", "NULL", "row_count", "asset_sum"
            )
        )
        .union(
            rejected.selectExpr(
                *FEED_QUARTER_KEY,
                "'rejected'",
                "archive_path",
                "0 AS row_count",
                "0 AS asset_sum",
            )
        )
    )


def _with_totals(
    quarters: DataFrame, reports: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    totals = reports.groupBy(*FEED_QUARTER_KEY).agg(
        *exprs(
            "count(*) AS row_count",
            *(f"{total(column)} AS {column}_sum" for column in amount_columns),
        )
    )
    metric_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in totals.columns
        if name not in FEED_QUARTER_KEY
    )
    return quarters.join(totals, FEED_QUARTER_KEY, "left").selectExpr(
        *quarters.columns, *metric_exprs
    )


def _read(store: Store, table: str) -> DataFrame:
    return (
        store.read(table)
        if store.exists(table)
        else store.no_rows(_BASE_SCHEMAS[table])
    )


def _exclude_stored_quarters(deliveries: DataFrame, store: Store) -> DataFrame:
    return deliveries.join(get_source_deliveries(store), FEED_QUARTER_KEY, "left_anti")


def _deduplicate_by_arrival(deliveries: DataFrame, pick: str) -> DataFrame:
    selected = deliveries.groupBy(*FEED_QUARTER_KEY).agg(
        *exprs(f"{pick}({_ARRIVAL_ORDER}) AS picked")
    )
    return selected.selectExpr(
        *FEED_QUARTER_KEY, "picked.archive_path", "picked.delivered_at"
    )


def _apply(
    source: MemberSource, store: Store, candidates: DataFrame, pick: str | None = None
) -> None:
    """Validate unprocessed candidates, write the selected valid deliveries, and log each candidate's status.

    If set, ``pick`` selects the ``min`` or ``max`` arrival among a quarter's valid candidates and its stored delivery.
    """
    with scratch_scope(), store.transaction():
        log_unreadable(source, store)
        if store.exists(DELIVERIES_TABLE):
            candidates = candidates.join(
                store.read(DELIVERIES_TABLE), DELIVERY_COLUMNS, "left_anti"
            )
            if candidates.isEmpty():
                return
        checked = CheckedDeliveries.read(source, candidates)
        selected = checked.sound()
        outcomes = checked.outcomes().selectExpr("*", "true AS chosen")
        if pick:
            eligible = (
                selected.outcomes()
                .selectExpr(*DELIVERY_COLUMNS)
                .union(get_source_deliveries(store))
            )
            deduped = materialize(_deduplicate_by_arrival(eligible, pick))
            _remove_superseded_deliveries(
                store,
                get_source_deliveries(store).join(
                    deduped, DELIVERY_COLUMNS, "left_anti"
                ),
            )
            selected = selected.only(deduped)
            outcomes = checked.outcomes().join(
                deduped.selectExpr("*", "true AS chosen"), DELIVERY_COLUMNS, "left"
            )
        status = "CASE WHEN faults IS NOT NULL THEN 'rejected' WHEN chosen THEN 'stored' ELSE 'passed_over' END"
        run_concurrently(
            store.spark,
            lambda: _append_reports(store, selected, source.conventions),
            lambda: store.append(
                DELIVERIES_TABLE,
                outcomes.selectExpr(*DELIVERY_COLUMNS, f"{status} AS status", "faults"),
            ),
        )


def _remove_superseded_deliveries(store: Store, superseded: DataFrame) -> None:
    """Rewrite the affected partitions without the superseded deliveries' rows and mark the deliveries as replaced."""
    quarters = [
        row.quarter_end for row in superseded.select("quarter_end").distinct().collect()
    ]
    if not quarters:
        return
    delete_keys = broadcast_if_small(
        superseded.selectExpr("feed_id", "quarter_end AS callymd")
    )
    store.replace_dates(
        PANEL_TABLE,
        store.read(PANEL_TABLE, quarters).join(
            delete_keys, delete_keys.columns, "left_anti"
        ),
        quarters,
    )
    log = store.read(DELIVERIES_TABLE).join(
        superseded.selectExpr("*", "'replaced' AS now"), DELIVERY_COLUMNS, "left"
    )
    store.replace(
        DELIVERIES_TABLE,
        log.selectExpr(*DELIVERY_COLUMNS, "coalesce(now, status) AS status", "faults"),
    )


def _append_reports(
    store: Store, deliveries: CheckedDeliveries, conventions: Conventions
) -> None:
    """Append reports to the panel, using a single shuffle to join the members and partition the rows for writing."""
    records = materialize(deliveries.kept_records())
    kinds, bytes_by_quarter = run_concurrently(
        store.spark,
        lambda: infer_cell_kinds(records, conventions.text_variables)[""],
        # Safe to collect: directory names use two-digit years, so there are at most 400 quarters.
        lambda: dict(
            deliveries.members.groupBy("quarter_end").sum("size_bytes").collect()
        ),
    )
    rows = repartition_by_date(
        get_data_rows(records).selectExpr(*RESERVED_COLUMNS, "cells"),
        bytes_by_quarter,
        "feed_id, cert",
    )
    reports = outer_join_members(rows, [*RESERVED_COLUMNS, "slice"]).drop("slice")
    append_cells(store, PANEL_TABLE, reports, kinds, partition_by="callymd")


def append_cells(
    store: Store,
    table: str,
    df: DataFrame,
    kinds: CellKinds,
    partition_by: str | None = None,
) -> None:
    """Pivot ``cells`` to columns and append without repartitioning, widening types to fit new and existing values."""
    mark_key = f"{table}_long_numbers"
    kinds = kinds.including(store.columns(table), store.marks.get(mark_key, ()))
    with store.transaction():
        store.append(
            table, pivot_cells(df, kinds.storage_types()), partition_by, arranged=True
        )
        store.marks[mark_key] = sorted(kinds.too_long)
