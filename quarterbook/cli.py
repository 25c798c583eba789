"""Command-line interface. Each command prints the first rows of its result, or writes all of them with ``--save``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import queries as analytics_queries
from quarterbook.analytics.concentration import CONCENTRATION_CUTOFF, deposit_hhi
from quarterbook.analytics.industry import industry_summary
from quarterbook.conventions import DEFAULT_CONVENTIONS, Conventions
from quarterbook.errors import QuarterbookError
from quarterbook.functions.holders import HOLDER_IDS
from quarterbook.functions.measures import AMOUNTS
from quarterbook.models import queries as model_queries
from quarterbook.operators import queries as operator_queries
from quarterbook.operators.deliveries import check_deliveries
from quarterbook.plans import (
    export,
    load,
    mergers,
    publication,
    reports,
    section_tables,
    upsert,
)
from quarterbook.plans import queries as plan_queries
from quarterbook.plans.panels import open_panel, with_standard_types
from quarterbook.session import build_session
from quarterbook.sources.archives import Archives
from quarterbook.sources.quarter_files import QuarterFiles
from quarterbook.sources.store import Store
from quarterbook.streaming import queries as streaming_queries
from quarterbook.streaming.archives import ingest_archives, read_archive_stream

QUERIES = {
    name: function
    for module in (
        plan_queries,
        operator_queries,
        analytics_queries,
        streaming_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "archives": {"help": "folder of ZIP archives, with one directory per feed"},
    "output": {"help": "folder to write to"},
    "panel": {
        "help": "an export's output folder, a folder of .pq files, or a Parquet table"
    },
    "folder": {"help": "folder of .pq files"},
    "filings": {"help": "Parquet table of filings"},
    "start": {"help": "a period such as 2020Q1, 2020-03 or 2020-03-31"},
    "end": {"nargs": "?", "help": "the last period of a range"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with one NAME.parquet per input table"},
    "--variables": {"nargs": "+", "required": True, "metavar": "NAME"},
    "--cutoff": {
        "type": date.fromisoformat,
        "default": CONCENTRATION_CUTOFF,
        "help": "default: %(default)s",
    },
    "--strict": {"action": "store_true", "help": "fail if anything is found"},
    "--skip-conflicts": {
        "action": "store_true",
        "help": "leave out null keys and keys with differing rows",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look this often, such as '5 minutes'",
    },
}


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export archives to a Parquet panel, skipping finished quarters."""
    return _get_export_status(
        export.export_folder(spark, args.archives, args.output, args.conventions)
    )


def _reissue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export archives, overwriting a quarter when it has a later valid delivery."""
    store = Store(spark, args.output)
    export.apply_reissues(
        Archives.in_folder(spark, args.archives, args.conventions), store
    )
    return _get_export_status(store)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export archives as they arrive, keeping the first valid delivery of each quarter."""
    store = Store(spark, args.output)
    archive_stream = read_archive_stream(spark, args.archives, args.conventions)
    ingest_archives(
        archive_stream, store, args.conventions, args.every
    ).awaitTermination()
    return _get_export_status(store)


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export archives, then write the summary, the concentration series and the ownership changes."""
    folders = args.archives, args.output
    return reports.folder_to_reports(
        spark, *folders, args.cutoff, args.conventions, args.skip_conflicts
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the current panel, with all variables, as plain Parquet in OUTPUT/current."""
    return publication.compute_control_totals(
        publication.publish_panel(_panel(spark, args, variables=None), args.output)
    )


def _mergers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the events in the archives' merger files, with each bank's top holder before and after."""
    load_result = mergers.load_merger_folder(
        spark, args.archives, args.output, args.conventions
    )
    _print_findings("Rows set aside", load_result.set_aside)
    return load_result.events


def _sections(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load archives incrementally into one table per section."""
    tables = section_tables.load_section_folder(
        spark, args.archives, args.output, args.conventions
    )
    _print_findings(
        "Refused members",
        tables.store.read(section_tables.MEMBER_LOG_TABLE).filter("status = 'refused'"),
    )
    return tables.summary()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load selected variables for a quarter or a range of quarters directly from the archives."""
    load_result = load.load_folder(
        spark, args.archives, args.variables, args.start, args.end, args.conventions
    )
    _print_findings("Rows set aside", load_result.set_aside)
    if load_result.quarters_without_members:
        print("Quarters without members:", *load_result.quarters_without_members)
    return load_result.reports


def _manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the entries of the archives."""
    archives = Archives.in_folder(spark, args.archives, args.conventions)
    _print_findings("Unreadable archives", archives.unreadable())
    return archives.manifest.filter("problem IS NULL").drop("problem")


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List invalid deliveries and unreadable archives without writing anything."""
    return check_deliveries(
        Archives.in_folder(spark, args.archives, args.conventions), args.strict
    )


def _scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read per-quarter Parquet files of differing schemas as one table."""
    files = QuarterFiles.in_folder(spark, args.folder, args.conventions)
    _print_findings("Unreadable files", files.unreadable())
    return files.scan()


def _summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute industry totals, counts and leverage per quarter."""
    return industry_summary(_panel(spark, args, [*HOLDER_IDS, *AMOUNTS]))


def _hhi(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute nationwide deposit concentration per quarter after the cutoff."""
    return deposit_hhi(_panel(spark, args, [*HOLDER_IDS, "depdom"]), args.cutoff)


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the list of banks whose top holder differs next quarter."""
    return reports.write_ownership_changes(_panel(spark, args, HOLDER_IDS), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert filings into a stored panel, initialized from the input panel."""
    store = Store(spark, args.output)
    upsert.init_panel(store, with_standard_types(_panel(spark, args, variables=None)))
    upsert.merge_filings(store, spark.read.parquet(args.filings))
    _print_findings("Quarantined filings", store.read(upsert.QUARANTINE_TABLE))
    return store.read(upsert.REPORTS_TABLE).groupBy("outcome").count()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on the tables of a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


_COMMANDS: dict[Callable, tuple[str, ...]] = {
    _export: ("archives", "output"),
    _reissue: ("archives", "output"),
    _watch: ("archives", "output", "--every"),
    _reports: ("archives", "output", "--cutoff", "--skip-conflicts"),
    _publish: ("panel", "output", "--skip-conflicts"),
    _mergers: ("archives", "output"),
    _sections: ("archives", "output"),
    _load: ("archives", "start", "end", "--variables"),
    _manifest: ("archives",),
    _check: ("archives", "--strict"),
    _scan: ("folder",),
    _summary: ("panel", "--skip-conflicts"),
    _hhi: ("panel", "--cutoff", "--skip-conflicts"),
    _changes: ("panel", "output", "--skip-conflicts"),
    _merge: ("panel", "filings", "output", "--skip-conflicts"),
    _query: ("name", "data_dir"),
}


def _panel(
    spark: SparkSession, args: argparse.Namespace, variables: Collection[str] | None
) -> DataFrame:
    return open_panel(
        spark, args.panel, args.conventions, variables, args.skip_conflicts
    )


def _get_export_status(store: Store) -> DataFrame:
    _print_findings("Unreadable archives", export.read_unreadable_archive_log(store))
    _print_findings("Rejected deliveries", export.read_rejected_deliveries(store))
    return export.get_source_deliveries(store)


def _print_findings(title: str, findings_df: DataFrame) -> None:
    if count := findings_df.count():
        print(f"{title}: {count}")
        findings_df.show(truncate=False)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its arguments."""
    parser = argparse.ArgumentParser(
        prog="quarterbook", description="Quarterly bank reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        for name in arg_names:
            command.add_argument(name, **_ARGUMENTS[name])
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet directory"
        )
        command.add_argument(
            "--prefix",
            dest="conventions",
            type=Conventions,
            default=DEFAULT_CONVENTIONS,
            metavar="TEXT",
            help=f"what the names of archives and their directories start with; default: {DEFAULT_CONVENTIONS.prefix}",
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    try:
        result_df = args.run(spark or build_session(), args)
        if args.save:
            result_df.write.parquet(args.save, compression="zstd")
        else:
            result_df.show(truncate=False)
    except (QuarterbookError, AnalysisException) as error:
        print(f"quarterbook: {error}", file=sys.stderr)
        return 1
    return 0
