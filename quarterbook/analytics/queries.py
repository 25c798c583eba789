"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import (
    concentration,
    distributions,
    event_study,
    industry,
    lifecycle,
    lineage,
    ownership,
    revisions,
)
from quarterbook.operators import timeline
from quarterbook.sources.store import create_scratch_store
from quarterbook.sources.tables import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_reports")


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry totals, bank and holder counts, and leverage per quarter."""
    return industry.industry_summary(_panel(spark, data_dir))


def holder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the panel by quarter and top holder."""
    return industry.holder_totals(_panel(spark, data_dir))


def size_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry totals and the median capital ratio by size class."""
    return industry.size_class_summary(_panel(spark, data_dir))


def size_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year size class transitions and exits."""
    return industry.size_class_transitions(_panel(spark, data_dir))


def deposit_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nationwide deposit HHI per quarter."""
    return concentration.deposit_hhi(_panel(spark, data_dir))


def bank_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's and its holder's share of nationwide deposits."""
    return concentration.bank_market_shares(_panel(spark, data_dir))


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders by deposits in each quarter."""
    return concentration.top_holders(_panel(spark, data_dir))


def hhi_by_holder_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deposit HHI under four definitions of a firm."""
    return concentration.hhi_by_holder_rule(_panel(spark, data_dir))


def market_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deposit HHI and largest holder in each home market."""
    return concentration.market_hhi(_panel(spark, data_dir))


def acquisition_hhi_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in market HHI caused by each acquisition."""
    return concentration.acquisition_hhi_effect(_panel(spark, data_dir))


def ownership_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ownership changes by quarter and kind."""
    return ownership.ownership_change_kinds(_panel(spark, data_dir))


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bank's ownership history, with start and end dates."""
    return ownership.ownership_spells(_panel(spark, data_dir))


def holder_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the banks, assets and deposits transferred between holders per year."""
    return ownership.holder_flows(_panel(spark, data_dir))


def holder_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holder's change in deposits by source."""
    return ownership.holder_growth_sources(_panel(spark, data_dir))


def holder_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting ownership ids."""
    return ownership.holder_id_conflicts(_panel(spark, data_dir))


def takeover_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean deposit growth and capital ratios in the year before and after a takeover."""
    return event_study.takeover_event_study(_panel(spark, data_dir))


def holder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each bank's chain of direct holders."""
    return lineage.holder_chains(_panel(spark, data_dir))


def holder_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holder's immediate and final successor."""
    return lineage.holder_successors(_panel(spark, data_dir))


def ownership_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of banks ever linked by common owners."""
    return lineage.ownership_networks(_panel(spark, data_dir))


def presence_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced panel: one row per bank and date, flagged if the bank reported."""
    return timeline.presence_grid(_panel(spark, data_dir))


def entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bank entries, returns, pauses and exits per quarter."""
    return lifecycle.entries_and_exits(_panel(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reporting gaps of banks that later resumed reporting."""
    return lifecycle.reporting_gaps(_panel(spark, data_dir))


def bank_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for new banks by entry decade."""
    return lifecycle.bank_survival(_panel(spark, data_dir))


def name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in normalized bank names and flag whether the owner also changed."""
    return lifecycle.name_changes(_panel(spark, data_dir))


def bank_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and yearly growth and trailing net income for each report."""
    return lifecycle.bank_growth(_panel(spark, data_dir))


def low_capital_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcomes of banks whose capital ratio fell to the closure threshold."""
    return lifecycle.low_capital_outcomes(_panel(spark, data_dir))


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's percentile ranks among all banks in the same quarter."""
    return distributions.peer_percentiles(_panel(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of assets, deposits and equity per quarter."""
    return distributions.approx_size_quantiles(_panel(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bank and holder counts per quarter, per year and overall from persisted sketches."""
    sketches = distributions.quarter_sketches(_panel(spark, data_dir))
    return distributions.distinct_counts(
        create_scratch_store(spark).replace("quarter_sketches", sketches)
    )


def filing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much amendments change each quarter's reported amounts."""
    return revisions.filing_revisions(read_table(spark, data_dir, "report_filings"))
