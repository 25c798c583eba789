"""Read the input panel for the analyses from any supported storage layout."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, Conventions
from quarterbook.errors import RequestError
from quarterbook.functions.holders import HOLDER_IDS
from quarterbook.functions.measures import AMOUNTS
from quarterbook.functions.sql import exprs, quoted
from quarterbook.operators.checks import require_empty
from quarterbook.operators.filings import FILING_ORDER
from quarterbook.operators.keys import key_not_null_expr, find_duplicate_keys
from quarterbook.operators.skew import broadcast_if_small
from quarterbook.operators.wide import StoredVariables, encode_column_name
from quarterbook.plans import export, upsert
from quarterbook.scratch import materialize
from quarterbook.sources.archives import FEED_QUARTER_KEY
from quarterbook.sources.hadoop import HadoopFolder
from quarterbook.sources.schemas import schema_to_columns, union_with_widened_schema
from quarterbook.sources.store import Store

# Variables used by the analyses, mapped to their standard types.
PANEL_VARIABLES = {
    "name": "string",
    **dict.fromkeys(HOLDER_IDS, "bigint"),
    "stalp": "string",
    **dict.fromkeys([*AMOUNTS, "lnlsnet", "netincq"], "bigint"),
    "eqtanr": "double",
}

_PROVENANCE_COLUMNS = ("archive_path", "delivered_at")
_QUARTER_FILE_GLOB = "{*.pq,*/*.pq,*/pq/*.pq,*/*/pq/*.pq}"


def open_panel(
    spark: SparkSession,
    path: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    variables: Collection[str] | None = tuple(PANEL_VARIABLES),
    skip_conflicts: bool = False,
) -> DataFrame:
    """Read a panel from an export's output folder, a folder of ``.pq`` files, upserted filings or plain Parquet.

    For exports and ``.pq`` files, ``variables`` selects ``PANEL_VARIABLES`` cast to their standard types, and ``None``
    selects all variables as stored. Files written by other tools are deduplicated with ``deduplicate_reports``.
    """
    store = Store(spark, path)
    folder = HadoopFolder(spark, path)
    if store.exists(upsert.REPORTS_TABLE):
        return store.read(upsert.REPORTS_TABLE).drop(*FILING_ORDER, "outcome")
    has_quarter_files = folder.has_any(_QUARTER_FILE_GLOB)
    if not (has_quarter_files or store.exists(export.PANEL_TABLE)):
        if folder.has_any("*/write-id=*"):
            raise RequestError(
                f"no panel has been committed in {path}; run the export, or again if it was stopped"
            )
        return deduplicate_reports(spark.read.parquet(path), skip_conflicts)
    read_all = variables is None
    exported = (
        export.read_panel(store).drop(*_PROVENANCE_COLUMNS)
        if read_all
        else read_exported_panel(store, variables)
    )
    if not has_quarter_files:
        return exported
    files = export.list_existing_quarter_files(store, conventions)
    types = (
        files.variable_types()
        if read_all
        else {name: PANEL_VARIABLES[name] for name in variables}
    )
    unexported = files.scan(types).join(
        export.get_source_deliveries(store), FEED_QUARTER_KEY, "left_anti"
    )
    columns = (
        f"{quoted(name)} AS {quoted(encode_column_name(name.upper()))}"
        for name in types
    )
    return union_with_widened_schema(
        [
            exported,
            deduplicate_reports(
                unexported.selectExpr("feed_id", *KEY, *columns), skip_conflicts
            ),
        ]
    )


def deduplicate_reports(df: DataFrame, skip_conflicts: bool = False) -> DataFrame:
    """Deduplicate identical rows, keeping one so that analyses neither double-count a bank nor report a false exit.

    Null keys and keys with conflicting rows raise ``DataCheckError``, or are dropped if ``skip_conflicts`` is set.
    Only key columns are shuffled to detect duplicates; the remaining rows stay a plain scan that Spark can prune.
    """
    key = ["callymd", *get_bank_key_columns(df)]
    flagged_keys = materialize(
        df.groupBy(*key)
        .count()
        .filter(f"count > 1 OR NOT {key_not_null_expr(key)}")
        .drop("count")
    )
    if flagged_keys.isEmpty():
        return df
    lookup = broadcast_if_small(flagged_keys)
    non_null_rows = df.filter(key_not_null_expr(key))
    deduped = materialize(non_null_rows.join(lookup, key, "left_semi").distinct())
    conflicts = (
        find_duplicate_keys(deduped, key)
        .select(*key)
        .union(flagged_keys.filter(f"NOT {key_not_null_expr(key)}"))
    )
    if not skip_conflicts:
        require_empty(conflicts, "keys are null or have rows that differ")
    reports = non_null_rows.join(lookup, key, "left_anti").unionByName(
        deduped.join(conflicts, key, "left_anti")
    )
    return reports.selectExpr(*map(quoted, df.columns))


def read_exported_panel(
    store: Store, variables: Collection[str] = tuple(PANEL_VARIABLES)
) -> DataFrame:
    """Read an export's feed ID, key columns and selected ``PANEL_VARIABLES``, cast to their standard types."""
    cast_exprs = export.get_panel_variables(store).typed(
        {name: PANEL_VARIABLES[name] for name in variables}
    )
    return export.read_panel(store).selectExpr("feed_id", *KEY, *cast_exprs)


def with_standard_types(panel: DataFrame) -> DataFrame:
    """Cast ``PANEL_VARIABLES`` to their standard types, adding missing ones as nulls. Other columns are unchanged."""
    stored = StoredVariables(schema_to_columns(panel.schema))
    existing_columns = {name.lower() for name in panel.columns}
    target_types = {
        name: dtype
        for name, dtype in PANEL_VARIABLES.items()
        if name in stored.types or name not in existing_columns
    }
    return panel.withColumns(
        dict(zip(target_types, exprs(*stored.typed(target_types))))
    )


def get_bank_key_columns(panel: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify a bank. ``cert`` is unique only within a feed."""
    return ("feed_id", "cert") if "feed_id" in panel.columns else ("cert",)
