"""Run each streaming job on a new scratch store until it has processed all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.store import create_scratch_store
from quarterbook.sources.tables import SECTION_TABLES, read_table, stream_table
from quarterbook.streaming import filings
from quarterbook.streaming.sections import SectionCompleteness


def _run_until_caught_up(job: filings.FilingJob, data_dir: str) -> DataFrame:
    job.follow(stream_table(job.store.spark, data_dir, "report_filings"))
    return job.result()


def stream_first_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest filing of each new report."""
    panel = read_table(spark, data_dir, "call_reports")
    return _run_until_caught_up(
        filings.FirstFilings(create_scratch_store(spark), panel), data_dir
    )


def stream_industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry summary for quarters with filings."""
    panel = read_table(spark, data_dir, "call_reports")
    return _run_until_caught_up(
        filings.IndustrySummary(create_scratch_store(spark), panel), data_dir
    )


def stream_deposit_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposit concentration (HHI) for quarters with filings."""
    panel = read_table(spark, data_dir, "call_reports")
    return _run_until_caught_up(
        filings.DepositConcentration(create_scratch_store(spark), panel), data_dir
    )


def stream_ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top holder changes that remain after all amendments are applied."""
    return _run_until_caught_up(
        filings.OwnershipChanges(create_scratch_store(spark)), data_dir
    )


def stream_filing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of total, late and invalid filings."""
    return _run_until_caught_up(
        filings.FilingArrivals(create_scratch_store(spark)), data_dir
    )


def stream_section_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections received for each report and the time it became complete."""
    job = SectionCompleteness(create_scratch_store(spark), SECTION_TABLES)
    job.follow(
        {
            section: stream_table(spark, data_dir, name)
            for section, name in SECTION_TABLES.items()
        }
    )
    return job.result()
