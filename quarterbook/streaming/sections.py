"""Track the completeness of each bank's quarterly report from one stream per section."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY
from quarterbook.functions.sql import exprs, literal, quoted
from quarterbook.operators.keys import key_not_null_expr
from quarterbook.operators.sections import LOAD_TIME_COLUMN
from quarterbook.sources.store import Store
from quarterbook.streaming.runner import MergeOnReadTable, apply_stream


class SectionCompleteness:
    """Persist per-key status: each section's first arrival time, missing sections (``awaited``) and ``complete_at``.

    Streams are unioned rather than joined. Arrival times are aggregated with min, so duplicate and late rows are safe.
    """

    name = "section_status"

    def __init__(
        self, store: Store, sections: Iterable[str] = DEFAULT_CONVENTIONS.sections
    ):
        self._store = store
        self._arrivals = {
            section: quoted(f"{section}_arrived_at") for section in sorted(sections)
        }
        self._status = MergeOnReadTable(store, self.name, self._combine)

    def follow(
        self, streams: Mapping[str, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge all section streams into the status table, resuming from the last run; see ``apply_stream``."""
        arrivals_df = reduce(
            DataFrame.union,
            (self._as_arrivals(name, streams[name]) for name in self._arrivals),
        )
        return apply_stream(
            arrivals_df, self._store, self.name, self._status.merge, trigger_interval
        )

    def result(self) -> DataFrame:
        """Return the current status of every key seen so far."""
        return self._status.read().selectExpr(
            *KEY, "section_count", "awaited", "first_at", "complete_at"
        )

    def _as_arrivals(self, section: str, df: DataFrame) -> DataFrame:
        arrival_exprs = (
            f"{LOAD_TIME_COLUMN if name == section else 'CAST(NULL AS timestamp)'} AS {column}"
            for name, column in self._arrivals.items()
        )
        return df.filter(key_not_null_expr()).selectExpr(*KEY, *arrival_exprs)

    def _combine(self, df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy(*KEY).agg(
            *exprs(*(f"min({col}) AS {col}" for col in self._arrivals.values()))
        )
        arrivals_expr = f"array({', '.join(self._arrivals.values())})"
        section_count_expr = " + ".join(
            f"CAST({col} IS NOT NULL AS int)" for col in self._arrivals.values()
        )
        missing_expr = ", ".join(
            f"IF({col} IS NULL, {literal(name)}, NULL)"
            for name, col in self._arrivals.items()
        )
        return earliest_df.selectExpr(
            "*",
            f"{section_count_expr} AS section_count",
            f"concat_ws(',', {missing_expr}) AS awaited",
            f"array_min({arrivals_expr}) AS first_at",
            f"IF({section_count_expr} = {len(self._arrivals)}, array_max({arrivals_expr}), NULL) AS complete_at",
        )
