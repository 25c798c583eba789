"""Entry points that run scans, checks and comparisons on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import KEY
from quarterbook.functions.holders import HOLDER_IDS
from quarterbook.functions.measures import AMOUNTS
from quarterbook.operators import (
    checks,
    comparisons,
    deliveries,
    requests,
    sections,
    variables,
)
from quarterbook.sources.archives import (
    FEED_QUARTER_KEY,
    MEMBER_KEY,
    Archives,
    UnpackedMembers,
    get_data_rows,
)
from quarterbook.sources.quarter_files import QuarterFiles
from quarterbook.sources.store import create_scratch_store
from quarterbook.sources.tables import read_sections, read_table


def _archives(spark: SparkSession, data_dir: str) -> Archives:
    return Archives(read_table(spark, data_dir, "report_archives"))


def _read_quarter_files(spark: SparkSession, data_dir: str) -> QuarterFiles:
    return QuarterFiles(read_table(spark, data_dir, "quarter_files"))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every entry of every readable archive, with its kind, quarter and section."""
    archives = _archives(spark, data_dir)
    create_scratch_store(spark).replace("unreadable_archives", archives.unreadable())
    entries = archives.manifest.filter("problem IS NULL")
    return entries.selectExpr(
        *MEMBER_KEY,
        "feed_id",
        "member_path",
        "size_bytes",
        "kind",
        "quarter_end",
        "section_name"
    )


def member_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each data member's header cells, flagging the first occurrence of each name, which an export keeps."""
    cells = deliveries.explode_headers(_archives(spark, data_dir).headers())
    return cells.selectExpr(
        *MEMBER_KEY, "col_position", "raw_name", "col_name", "is_key", "is_first_copy"
    )


def member_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data member's text encoding, row count and non-ASCII character count."""
    headers = _archives(spark, data_dir).headers(count_rows=True)
    return headers.selectExpr(
        *MEMBER_KEY, "member_path", "text_encoding", "row_count", "non_ascii_chars"
    )


def archive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of all data members in long format."""
    return variables.explode_cells(get_data_rows(_archives(spark, data_dir).records()))


def scan_quarter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readable quarter files with a common schema."""
    files = _read_quarter_files(spark, data_dir)
    create_scratch_store(spark).replace("unreadable_files", files.unreadable())
    types = {
        "name": "string",
        **dict.fromkeys([*HOLDER_IDS, *AMOUNTS, "lnlsnet"], "bigint"),
        "eqtanr": "double",
    }
    return files.scan(types).selectExpr("file_path", *KEY, *types)


def profile_wide_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and quality of the thousands of variables in the wide files, per quarter."""
    return variables.profile_variables(
        UnpackedMembers(read_table(spark, data_dir, "wide_files")).records()
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables added to or dropped from each section between the quarters of a feed."""
    archives = _archives(spark, data_dir)
    members = deliveries.filter_by_deliveries(
        archives.members(), deliveries.get_first_deliveries(archives.members())
    )
    return variables.detect_schema_drift(
        archives.headers(
            members.selectExpr(*MEMBER_KEY, *FEED_QUARTER_KEY, "section_name")
        )
    )


def pending_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters not yet exported, each with its source archive."""
    archives = _archives(spark, data_dir)
    members = archives.entries().filter("kind = 'data'")
    files = _read_quarter_files(spark, data_dir).inventory()
    return deliveries.pending_quarters(members, files, archives.conventions.prefix)


def request_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters and directories covered by each load request."""
    return requests.request_quarters(
        requests.parse_requests(read_table(spark, data_dir, "load_requests"))
    )


def members_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members per quarter in ZIP order, with their uncompressed size."""
    deliveries_df = deliveries.list_deliveries(
        _archives(spark, data_dir).entries().filter("kind = 'data'")
    )
    return deliveries_df.selectExpr(
        "* EXCEPT (member_paths)", "array_join(member_paths, ',') AS member_paths"
    )


def check_deliveries(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return all delivery validation failures and unreadable archives, to show what the publisher needs to resend."""
    return deliveries.check_deliveries(_archives(spark, data_dir), strict)


def check_report_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the deliveries with rows whose report date doesn't match their directory."""
    return checks.check_report_dates(
        get_data_rows(_archives(spark, data_dir).records(variables=[])), strict
    )


def check_member_headers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the members with a duplicate column name, a missing key column or an unknown section."""
    archives = _archives(spark, data_dir)
    return checks.check_member_headers(
        archives.headers(), archives.conventions.sections, strict
    )


def check_section_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the null and duplicate keys in the section tables."""
    return checks.check_section_keys(read_sections(spark, data_dir), strict)


def shadowed_variable_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values lost by keeping only the first occurrence of a duplicate variable."""
    return comparisons.find_duplicate_variable_conflicts(_archives(spark, data_dir))


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that differ between deliveries of the same quarter."""
    return comparisons.find_reissue_differences(_archives(spark, data_dir))


def join_sections_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name, deposits, equity and capital ratio for the reports present in all three required section tables."""
    joined = sections.join_sections_inner(
        read_sections(spark, data_dir), ["NAME", "DEPDOM", "EQ", "EQTANR"]
    )
    create_scratch_store(spark).replace("set_aside_rows", joined.set_aside)
    return joined.reports


def join_sections_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join the four section tables into one wide panel, write it partitioned by quarter and return it."""
    joined = sections.join_sections_outer(read_sections(spark, data_dir))
    store = create_scratch_store(spark)
    with store.transaction():
        store.replace("set_aside_rows", joined.set_aside)
        return store.replace("panel", joined.reports, partition_by="callymd")


def section_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage of each section table per quarter."""
    return sections.build_section_inventory(read_sections(spark, data_dir))


def batch_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of each batch that already exist in the ``fts`` table, and whether their values match."""
    batches = read_table(spark, data_dir, "fts_batches")
    stored = read_table(spark, data_dir, "fts_rows")
    return sections.batch_key_overlap(batches, stored)
