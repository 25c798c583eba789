"""Write the three standard reports as plain Parquet: industry summary, deposit concentration and ownership changes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics.concentration import CONCENTRATION_CUTOFF, deposit_hhi
from quarterbook.analytics.industry import industry_summary
from quarterbook.analytics.ownership import ownership_changes
from quarterbook.conventions import DEFAULT_CONVENTIONS, Conventions
from quarterbook.functions.periods import neighbour_quarters
from quarterbook.functions.sql import exprs, one_of
from quarterbook.plans import export
from quarterbook.plans.panels import (
    get_bank_key_columns,
    read_exported_panel,
    open_panel,
)
from quarterbook.sources.archives import MemberSource
from quarterbook.sources.publications import publish
from quarterbook.sources.store import Store

SUMMARY_TABLE = "industry_summary"
CONCENTRATION_TABLE = "deposit_hhi"
CHANGES_TABLE = "ownership_changes"

# Store table of ownership changes, refreshed incrementally by quarter.
TRACKED_CHANGES_TABLE = "tracked_ownership_changes"

_CHANGES_WATERMARK = "ownership_changes_up_to"
_COMPARISON_COLUMNS = ("top_rssd", "top_rssd_next", "top_rssd_next_bankcnt")


def folder_to_reports(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    cutoff: date = CONCENTRATION_CUTOFF,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    skip_conflicts: bool = False,
) -> DataFrame:
    """Folder-based version of ``archives_to_reports``. The panel includes any per-quarter files in ``output_dir``."""
    export.export_folder(spark, archive_dir, output_dir, conventions)
    return write_reports(
        open_panel(spark, output_dir, conventions, skip_conflicts=skip_conflicts),
        output_dir,
        cutoff,
    )


def archives_to_reports(
    source: MemberSource, store: Store, cutoff: date = CONCENTRATION_CUTOFF
) -> DataFrame:
    """Export pending quarters, then run ``write_reports`` on the stored panel with all feeds combined."""
    export.export_panel(source, store)
    return write_reports(read_exported_panel(store), store.folder, cutoff)


def write_reports(
    panel: DataFrame, output_dir: str, cutoff: date = CONCENTRATION_CUTOFF
) -> DataFrame:
    """Overwrite the three reports, each in a subdirectory of ``output_dir``, and return their key metrics per date."""
    tables = {
        SUMMARY_TABLE: industry_summary(panel),
        CONCENTRATION_TABLE: deposit_hhi(panel, cutoff),
        CHANGES_TABLE: ownership_changes(panel, get_bank_key_columns(panel)),
    }
    summary, concentration, changes = publish(panel.sparkSession, output_dir, tables)
    change_counts = changes.groupBy("callymd").agg(*exprs("count(*) AS changes"))
    metrics = summary.join(concentration, "callymd", "left").join(
        change_counts, "callymd", "left"
    )
    return metrics.selectExpr(
        "callymd",
        "count AS bank_count",
        "asset_sum",
        "bhc_count",
        "hhi",
        "coalesce(changes, 0) AS change_count",
    ).orderBy("callymd")


def write_ownership_changes(panel: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``OUTPUT_DIR/ownership_changes`` from the panel. Return the saved rows, ordered by date and bank."""
    bank_key = get_bank_key_columns(panel)
    (saved,) = publish(
        panel.sparkSession,
        output_dir,
        {CHANGES_TABLE: ownership_changes(panel, bank_key)},
    )
    return saved.orderBy("callymd", *bank_key)


def init_ownership_changes(panel: DataFrame, store: Store) -> None:
    """Save the ownership changes, partitioned by quarter for incremental updates by ``refresh_ownership_changes``."""
    latest_date = _get_latest_date(panel)
    with store.transaction():
        store.drop(TRACKED_CHANGES_TABLE)
        store.append(
            TRACKED_CHANGES_TABLE,
            ownership_changes(panel, get_bank_key_columns(panel), latest_date),
            partition_by="callymd",
        )
        store.marks[_CHANGES_WATERMARK] = latest_date and latest_date.isoformat()


def refresh_ownership_changes(
    panel: DataFrame, store: Store, changed_quarters: Collection[date]
) -> DataFrame:
    """Incrementally refresh the saved ownership changes after upserts to the panel's ``changed_quarters``.

    Each row depends on its own quarter and the next, so only the changed quarters, their immediate predecessors and
    the previous watermark quarter (if the watermark advances) are recomputed. Returns the rows whose ``outcome`` is
    ``added``, ``removed`` or ``altered``, with their new values or, if removed, their old ones.
    """
    watermark = store.marks.get(_CHANGES_WATERMARK)
    previous_latest = {date.fromisoformat(watermark)} if watermark else set()
    latest_date = max({*changed_quarters, *previous_latest}, default=None)
    affected = {
        *changed_quarters,
        *neighbour_quarters(changed_quarters, -1),
        *(previous_latest - {latest_date}),
    }
    input_quarters = affected | neighbour_quarters(affected, 1)
    new_changes = ownership_changes(
        panel.filter(one_of("callymd", input_quarters)),
        get_bank_key_columns(panel),
        latest_date,
    )
    old_changes = store.read(TRACKED_CHANGES_TABLE, affected)
    with store.transaction():
        store.replace_dates(
            TRACKED_CHANGES_TABLE,
            new_changes.filter(one_of("callymd", affected)),
            affected,
        )
        store.marks[_CHANGES_WATERMARK] = latest_date and latest_date.isoformat()
    return _diff_ownership_changes(
        old_changes, store.read(TRACKED_CHANGES_TABLE, affected)
    )


def _diff_ownership_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    key = ["callymd", *get_bank_key_columns(new)]
    value_struct = f"struct({', '.join(_COMPARISON_COLUMNS)})"
    joined = old.selectExpr(*key, f"{value_struct} AS old").join(
        new.selectExpr(*key, f"{value_struct} AS new"), key, "full"
    )
    return joined.filter("NOT old <=> new").selectExpr(
        *key,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'altered' END AS outcome",
        *(f"coalesce(new, old).{name} AS {name}" for name in _COMPARISON_COLUMNS),
    )


def _get_latest_date(panel: DataFrame) -> date | None:
    return panel.selectExpr("max(callymd)").first()[0]
