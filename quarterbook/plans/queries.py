"""Batch job entry points. Each job reads tables from a data folder and writes to a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import KEY
from quarterbook.functions.holders import HOLDER_IDS
from quarterbook.functions.measures import AMOUNTS
from quarterbook.functions.sql import exprs
from quarterbook.operators.filings import (
    get_filing_quarters,
    latest_filings,
    apply_filing_upserts,
)
from quarterbook.operators.skew import join_lookup
from quarterbook.plans import export, load, mergers, publication, reports, upsert
from quarterbook.plans.panels import open_panel
from quarterbook.plans.section_tables import SectionTables
from quarterbook.scratch import materialize, create_scratch_folder
from quarterbook.sources.archives import Archives, UnpackedMembers
from quarterbook.sources.store import create_scratch_store
from quarterbook.sources.tables import read_table


def _archives(spark: SparkSession, data_dir: str) -> Archives:
    return Archives(read_table(spark, data_dir, "report_archives"))


def export_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archives and return each stored row's main variables and total count of populated values."""
    store = create_scratch_store(spark)
    export.export_panel(_archives(spark, data_dir), store)
    variables = export.get_panel_variables(store)
    return export.read_panel(store).selectExpr(
        "feed_id",
        *KEY,
        *variables.typed({"name": "string"}),
        *variables.whole_numbers(*HOLDER_IDS, *AMOUNTS),
        f"{variables.filled_values()} AS filled_values",
    )


def export_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unpacked members with thousands of variables and return control totals for each stored row."""
    store = create_scratch_store(spark)
    export.export_panel(
        UnpackedMembers(read_table(spark, data_dir, "wide_files")), store
    )
    variables = export.get_panel_variables(store)
    return export.read_panel(store).selectExpr(
        "feed_id",
        *KEY,
        *variables.whole_numbers("asset"),
        f"{variables.filled_values()} AS filled_values",
        f"{variables.number_sum()} AS number_sum",
    )


def replace_reissued_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archives, applying reissues. Return each row with its source archive and quarter's version count."""
    store = create_scratch_store(spark)
    export.apply_reissues(_archives(spark, data_dir), store)
    valid_deliveries = (
        store.read(export.DELIVERIES_TABLE)
        .filter("status != 'rejected'")
        .selectExpr("feed_id", "quarter_end AS callymd")
    )
    version_counts = valid_deliveries.groupBy("feed_id", "callymd").agg(
        *exprs("count(*) AS version_count")
    )
    rows = export.read_panel(store).selectExpr(
        "feed_id",
        *KEY,
        *export.get_panel_variables(store).whole_numbers(*AMOUNTS),
        "archive_path",
    )
    return join_lookup(rows, version_counts, ["feed_id", "callymd"])


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archives, write the three standard reports and return their key metrics per quarter."""
    return reports.archives_to_reports(
        _archives(spark, data_dir), create_scratch_store(spark)
    )


def publish_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archives, publish the panel as plain Parquet and return control totals from the published files."""
    store = create_scratch_store(spark)
    export.export_panel(_archives(spark, data_dir), store)
    panel = open_panel(spark, store.folder, variables=None)
    return publication.compute_control_totals(
        publication.publish_panel(panel, create_scratch_folder(spark))
    )


def merger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' merger files and return each event with the bank's top holder before and after."""
    return mergers.load_mergers(
        _archives(spark, data_dir), create_scratch_folder(spark)
    ).events


def export_section_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive member into its section table and return table summaries per feed and date."""
    tables = SectionTables(create_scratch_store(spark))
    tables.load_members(_archives(spark, data_dir))
    return tables.summary()


def _build_financial_table(spark: SparkSession, data_dir: str) -> SectionTables:
    tables = SectionTables(create_scratch_store(spark))
    tables.start("fts", read_table(spark, data_dir, "fts_rows"))
    return tables


def append_batches_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the ``fts`` table on an all-or-nothing basis and return the outcome per batch."""
    return _build_financial_table(spark, data_dir).append_whole_batches(
        "fts", read_table(spark, data_dir, "fts_batches")
    )


def append_batches_skip_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the ``fts`` table, skipping existing keys, and return the full table."""
    tables = _build_financial_table(spark, data_dir)
    tables.append_new_keys("fts", read_table(spark, data_dir, "fts_batches"))
    return tables.table("fts").selectExpr(
        *KEY, *AMOUNTS, "lnlsnet", "netincq", "batch_id"
    )


def load_quarter(
    spark: SparkSession, data_dir: str, period: str = "1986Q4"
) -> DataFrame:
    """Load name, deposits and capital ratio for one quarter directly from the archives."""
    variables = {"NAME": "string", "DEPDOM": "bigint", "EQTANR": "double"}
    loaded = load.load_quarter(_archives(spark, data_dir), period, variables)
    loaded.save_findings(create_scratch_store(spark))
    return loaded.reports


def load_range(
    spark: SparkSession, data_dir: str, start: str = "198403", end: str = "198612"
) -> DataFrame:
    """Load deposits, assets, equity and name for a range of quarters directly from the archives."""
    variables = {
        "DEPDOM": "bigint",
        "ASSET": "bigint",
        "EQ": "bigint",
        "NAME": "string",
    }
    loaded = load.load_range(_archives(spark, data_dir), start, end, variables)
    loaded.save_findings(create_scratch_store(spark))
    return loaded.reports


def infer_variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per variable across all members, save the types for later loads and return them."""
    return load.save_variable_types(
        _archives(spark, data_dir), create_scratch_store(spark)
    )


def _read_load_requests(spark: SparkSession, data_dir: str) -> load.LoadRequests:
    return load.LoadRequests(
        _archives(spark, data_dir), read_table(spark, data_dir, "load_requests")
    )


def resolve_request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load request to the members to read and the variables to select from each."""
    requests = _read_load_requests(spark, data_dir)
    create_scratch_store(spark).replace("unmatched_names", requests.unmatched_names())
    return requests.columns()


def serve_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells for all load requests in a single pass over the archives."""
    result = _read_load_requests(spark, data_dir).serve()
    create_scratch_store(spark).replace("unserved_requests", result.unserved)
    return result.cells


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the banks whose top holder changes in the next quarter and return the saved rows."""
    return reports.write_ownership_changes(
        read_table(spark, data_dir, "call_reports"), create_scratch_folder(spark)
    )


def upsert_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the filings into a stored copy of the panel and return every row with its outcome."""
    store = create_scratch_store(spark)
    upsert.init_panel(store, read_table(spark, data_dir, "call_reports"))
    upsert.merge_filings(store, read_table(spark, data_dir, "report_filings"))
    return store.read(upsert.REPORTS_TABLE).selectExpr(
        *KEY, "name", *HOLDER_IDS, *AMOUNTS, "filing_id", "outcome"
    )


def refresh_ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the panel's ownership changes, refresh them after applying the filings and return the diff."""
    panel = read_table(spark, data_dir, "call_reports")
    store = create_scratch_store(spark)
    reports.init_ownership_changes(panel, store)
    latest = materialize(latest_filings(read_table(spark, data_dir, "report_filings")))
    return reports.refresh_ownership_changes(
        apply_filing_upserts(panel, latest), store, get_filing_quarters(latest)
    )
