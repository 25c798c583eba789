"""Streaming reports over filings. Results are independent of arrival order and micro-batch boundaries."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.analytics.concentration import (
    CONCENTRATION_CUTOFF,
    filter_after_date,
    deposit_concentration,
)
from quarterbook.analytics.industry import industry_summary
from quarterbook.analytics.ownership import with_top_holder
from quarterbook.conventions import KEY
from quarterbook.functions.holders import holder_changed
from quarterbook.functions.periods import (
    neighbour_quarters,
    quarter_end,
    shift_quarters,
    utc_day,
)
from quarterbook.functions.sql import exprs, one_of
from quarterbook.operators.filings import (
    FILING_ERROR_EXPR,
    get_filing_quarters,
    first_filings,
    latest_filings,
    apply_filing_upserts,
)
from quarterbook.operators.keys import anti_join
from quarterbook.operators.timeline import with_next_quarter
from quarterbook.plans.upsert import QUARANTINE_TABLE, quarantine_filings
from quarterbook.session import run_concurrently
from quarterbook.sources.store import Store
from quarterbook.streaming.runner import (
    MAX_WRITES,
    MergeOnReadTable,
    apply_stream,
    update_series,
)

# A valid filing is late if it is received more than this many days after its report date.
FILING_DAYS = 30


class FilingJob(ABC):
    """Base class for jobs that incrementally maintain a result table. Each job should have a dedicated store."""

    name: str

    def __init__(self, store: Store):
        self.store = store

    def follow(
        self, filings_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of filings, resuming from the last checkpoint; see ``apply_stream``."""
        return apply_stream(
            filings_df, self.store, self.name, self._apply, trigger_interval
        )

    def result(self) -> DataFrame:
        """Return the result for all filings processed so far."""
        return self.store.read(self.name)

    def _apply(self, batch_df: DataFrame) -> None:
        run_concurrently(
            self.store.spark,
            lambda: quarantine_filings(self.store, batch_df),
            lambda: self._update(batch_df),
        )
        self.store.compact(QUARANTINE_TABLE, MAX_WRITES)

    @abstractmethod
    def _update(self, batch_df: DataFrame) -> None:
        """Update the stored result with a micro-batch."""


class FirstFilings(FilingJob):
    """Tracks the earliest filing of each report that is missing from the panel."""

    name = "first_filings"

    def __init__(self, store: Store, panel: DataFrame):
        super().__init__(store)
        self._panel = panel
        self._firsts = MergeOnReadTable(store, self.name, first_filings)

    def result(self) -> DataFrame:
        return self._firsts.read().selectExpr(
            *KEY, "filing_id", "* EXCEPT (callymd, cert, filing_id)"
        )

    def _update(self, batch_df: DataFrame) -> None:
        existing_keys_df = self._panel.filter(
            one_of("callymd", get_filing_quarters(batch_df))
        ).selectExpr(*KEY)
        self._firsts.merge(
            first_filings(batch_df).join(existing_keys_df, list(KEY), "left_anti")
        )


class _AmendedPanelSeries(FilingJob):
    """Aggregates the panel by quarter after upserting the latest filings. Only quarters with filings are read."""

    def __init__(self, store: Store, panel: DataFrame):
        super().__init__(store)
        self._panel = panel
        self._winners = MergeOnReadTable(store, "latest_filings", latest_filings)

    def _update(self, batch_df: DataFrame) -> None:
        quarters = self._winners.merge(batch_df)
        quarter_filter = one_of("callymd", quarters)
        amended_df = apply_filing_upserts(
            self._panel.filter(quarter_filter), self._winners.read(quarters)
        )
        update_series(self.store, self.name, self._figures(amended_df), quarter_filter)

    @abstractmethod
    def _figures(self, panel: DataFrame) -> DataFrame:
        """Compute one row of metrics per quarter. ``panel`` contains all rows for those quarters."""


class IndustrySummary(_AmendedPanelSeries):
    """Maintains the industry summary for quarters with filings."""

    name = "industry_summary"

    def _figures(self, panel: DataFrame) -> DataFrame:
        return industry_summary(panel)


class DepositConcentration(_AmendedPanelSeries):
    """Maintains total deposits and their concentration index (HHI) for quarters after the cutoff that have filings."""

    name = "deposit_hhi"

    def __init__(
        self, store: Store, panel: DataFrame, cutoff: date = CONCENTRATION_CUTOFF
    ):
        super().__init__(store, panel)
        self._cutoff = cutoff

    def _update(self, batch_df: DataFrame) -> None:
        super()._update(filter_after_date(batch_df, self._cutoff))

    def _figures(self, panel: DataFrame) -> DataFrame:
        return deposit_concentration(panel)


class OwnershipChanges(FilingJob):
    """Tracks top holder changes between consecutive quarters that both have filings. Amendments can retract a change."""

    name = "ownership_changes"

    def __init__(self, store: Store):
        super().__init__(store)
        self._winners = MergeOnReadTable(store, "latest_filings", latest_filings)

    def _update(self, batch_df: DataFrame) -> None:
        """Recompute changes only for the batch's banks, in the batch's quarters and the quarter before each."""
        batch_quarters = set(self._winners.merge(batch_df))
        if not self.store.exists(self.name):
            self.store.append(
                self.name, self._entries(self._winners.read()), partition_by="callymd"
            )
            return
        affected_quarters = batch_quarters | neighbour_quarters(batch_quarters, -1)
        banks_df = batch_df.selectExpr("cert")
        latest_df = self._winners.read(
            affected_quarters | neighbour_quarters(affected_quarters, 1), among=banks_df
        )
        recomputed_df = self._entries(latest_df).filter(
            one_of("callymd", affected_quarters)
        )
        unchanged_df = anti_join(
            self.store.read(self.name, affected_quarters), banks_df, ["cert"]
        )
        self.store.replace_dates(
            self.name, recomputed_df.unionByName(unchanged_df), affected_quarters
        )

    @staticmethod
    def _entries(latest_df: DataFrame) -> DataFrame:
        paired_df = with_next_quarter(
            with_top_holder(latest_df, "filing_id"), ["top_rssd", "filing_id"]
        )
        return paired_df.filter(
            f"has_next AND {holder_changed('top_rssd', 'top_rssd_next')}"
        ).selectExpr(
            *KEY,
            f"{shift_quarters('callymd', 1)} AS callymd_next",
            "top_rssd",
            "top_rssd_next",
            "filing_id",
            "filing_id_next",
        )


class FilingArrivals(FilingJob):
    """Counts total, invalid and late filings, and distinct filing banks, per UTC day of receipt."""

    name = "filing_arrivals"

    def __init__(self, store: Store, filing_days: int = FILING_DAYS):
        super().__init__(store)
        self._filing_days = int(filing_days)
        self._receipts = MergeOnReadTable(
            store, "receipts", lambda df: df.distinct(), partition_by="received_quarter"
        )

    def _update(self, batch_df: DataFrame) -> None:
        arrivals_df = batch_df.selectExpr(
            "filing_id", *KEY, f"{utc_day('received_at')} AS received_day"
        )
        quarters = self._receipts.merge(
            arrivals_df.selectExpr(
                "*", f"{quarter_end('received_day')} AS received_quarter"
            )
        )
        day_filter = one_of(
            "received_day",
            arrivals_df.selectExpr("collect_set(received_day)").first()[0],
        )
        receipts_df = (
            self._receipts.read(quarters)
            .filter(day_filter)
            .selectExpr("*", f"{FILING_ERROR_EXPR} IS NULL AS usable")
        )
        counts_df = receipts_df.groupBy("received_day").agg(
            *exprs(
                "count(*) AS filing_count",
                "count_if(NOT usable) AS unusable_count",
                f"count_if(usable AND datediff(received_day, callymd) > {self._filing_days}) AS late_count",
                "count(DISTINCT IF(usable, cert, NULL)) AS bank_count",
            )
        )
        update_series(self.store, self.name, counts_df, day_filter)
