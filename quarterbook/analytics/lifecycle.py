"""Bank lifecycle analytics: entries, reporting gaps, growth, name changes, low capital and exits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from quarterbook.analytics.ownership import with_top_holder
from quarterbook.conventions import KEY
from quarterbook.functions.measures import growth, without_nan
from quarterbook.functions.names import has_text, normalize_name
from quarterbook.functions.periods import quarter_index
from quarterbook.functions.sql import exprs
from quarterbook.operators.timeline import (
    earliest_date_subquery,
    follows_banks_by_cert,
    latest_date_subquery,
    bank_history_window,
    quarter_range_window,
    quarter_offset_expr,
    with_calendar,
    with_quarter_no,
)

# Tangible equity ratio, in percent, at or below which a bank is subject to closure.
CLOSURE_CAPITAL_THRESHOLD = 2.0

_HISTORY_WINDOW = bank_history_window()


@follows_banks_by_cert
def entries_and_exits(panel: DataFrame) -> DataFrame:
    """Count reporting banks, those that ``entered`` or ``returned``, and departures for every date after the first.

    A bank that stops reporting counts as ``paused`` if it reports again later, and as ``exited`` otherwise.
    """
    reports = with_calendar(panel.selectExpr(*KEY), panel).selectExpr(
        "callymd",
        "previous_date",
        "next_date",
        f"lag(callymd) {_HISTORY_WINDOW} AS own_previous",
        f"lead(callymd) {_HISTORY_WINDOW} AS own_next",
    )
    counts_by_date = reports.groupBy("callymd", "previous_date", "next_date").agg(
        *exprs(
            "count(*) AS bank_count",
            "count_if(own_previous IS NULL) AS entered",
            "count_if(own_previous < previous_date) AS returned",
            "count_if(own_next > next_date) AS paused",
            "count_if(own_next IS NULL) AS exited",
        )
    )
    count_columns = ["bank_count", "entered", "returned", "paused", "exited"]
    # Attribute entries and returns to the current date, and pauses and exits to the next one.
    stacked = counts_by_date.selectExpr(f"""stack(2,
            callymd, previous_date, bank_count, entered, returned, 0L, 0L,
            next_date, callymd, 0L, 0L, 0L, paused, exited
        ) AS (callymd, previous_date, {", ".join(count_columns)})""")
    by_period = stacked.filter(
        "callymd IS NOT NULL AND previous_date IS NOT NULL"
    ).groupBy("callymd", "previous_date")
    return by_period.agg(*exprs(*(f"sum({name}) AS {name}" for name in count_columns)))


@follows_banks_by_cert
def reporting_gaps(panel: DataFrame) -> DataFrame:
    """Find gaps where a bank misses dates that other banks report, with its top holder before and after each gap."""
    report_pairs = with_calendar(with_top_holder(panel), panel).selectExpr(
        "cert",
        "callymd AS last_before",
        f"lead(callymd) {_HISTORY_WINDOW} AS first_after",
        f"lead(date_no) {_HISTORY_WINDOW} - date_no - 1 AS missed_dates",
        "top_rssd AS holder_before",
        f"lead(top_rssd) {_HISTORY_WINDOW} AS holder_after",
    )
    return report_pairs.filter("missed_dates > 0")


@follows_banks_by_cert
def bank_survival(panel: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves by entry decade, over bank age in quarters.

    Banks present on the first date are excluded because their age is unknown. Banks still reporting on the last date
    are ``censored``.
    """
    banks = panel.groupBy("cert").agg(
        *exprs("min(callymd) AS first_date", "max(callymd) AS last_date")
    )
    with_bounds = banks.withColumns(
        {
            "earliest": earliest_date_subquery(panel),
            "latest": latest_date_subquery(panel),
        }
    )
    lifetimes = with_bounds.filter("first_date > earliest").selectExpr(
        "year(first_date) - year(first_date) % 10 AS entry_decade",
        f"{quarter_index('last_date')} - {quarter_index('first_date')} + 1 AS age_quarters",
        "last_date < latest AS exited",
    )
    counts_by_age = lifetimes.groupBy("entry_decade", "age_quarters").agg(
        *exprs("count_if(exited) AS exits", "count_if(NOT exited) AS censored")
    )
    at_risk_expr = "sum(exits + censored) OVER (PARTITION BY entry_decade ORDER BY age_quarters DESC) AS exposed"
    cumulative_window = Window.partitionBy("entry_decade").orderBy("age_quarters")
    survival = product(expr("(exposed - exits) / exposed")).over(cumulative_window)
    life_table = counts_by_age.selectExpr(
        "entry_decade", "age_quarters", at_risk_expr, "exits", "censored"
    )
    return life_table.withColumn("survival", survival)


@follows_banks_by_cert
def name_changes(panel: DataFrame) -> DataFrame:
    """Find reports where the bank's name differs from its previous one, ignoring case, whitespace and Unicode form.

    Identical names stay equal after normalization, so only the few pairs that differ are normalized.
    """
    name_pairs = with_top_holder(panel.filter(has_text("name")), "name").selectExpr(
        "cert",
        "callymd",
        f"lag(callymd) {_HISTORY_WINDOW} AS previous_date",
        f"lag(name) {_HISTORY_WINDOW} AS old_name",
        "name AS new_name",
        f"lag(top_rssd) {_HISTORY_WINDOW} != top_rssd AS holder_changed",
    )
    return name_pairs.filter("old_name != new_name").filter(
        normalize_name("old_name") != normalize_name("new_name")
    )


@follows_banks_by_cert
def bank_growth(panel: DataFrame) -> DataFrame:
    """Compute each report's calendar QoQ and YoY asset and deposit growth, and trailing twelve-month net income."""
    growth_exprs = (
        f"{growth(amount, f'{amount}_{period}')} AS {amount}_{period}"
        for amount in ("asset", "depdom")
        for period in ("qoq", "yoy")
    )
    ttm_window = quarter_range_window(-3, 0)
    lagged = with_quarter_no(panel).selectExpr(
        *KEY,
        "asset",
        "depdom",
        *(
            f"{quarter_offset_expr(amount, -1)} AS {amount}_qoq"
            for amount in ("asset", "depdom")
        ),
        *(
            f"{quarter_offset_expr(amount, -4)} AS {amount}_yoy"
            for amount in ("asset", "depdom")
        ),
        f"IF(count(netincq) {ttm_window} = 4, sum(netincq) {ttm_window}, NULL) AS netinc_ttm",
    )
    return lagged.selectExpr(*KEY, *growth_exprs, "netinc_ttm")


@follows_banks_by_cert
def low_capital_outcomes(
    panel: DataFrame, threshold: float = CLOSURE_CAPITAL_THRESHOLD
) -> DataFrame:
    """Classify banks whose tangible equity ratio ever fell to ``threshold``: ``recovered``, ``exited`` or ``open``."""
    is_low, is_healthy = (
        f"{without_nan('eqtanr')} {comparison} {float(threshold)}D"
        for comparison in ("<=", ">")
    )
    banks = panel.groupBy("cert").agg(
        *exprs(
            f"min(IF({is_low}, callymd, NULL)) AS first_low_date",
            f"max(IF({is_low}, callymd, NULL)) AS last_low_date",
            f"count_if({is_low}) AS low_reports",
            "min(eqtanr) AS lowest_eqtanr",
            "max(callymd) AS last_date",
            f"max(IF({is_healthy}, callymd, NULL)) AS last_healthy",
        )
    )
    return (
        banks.filter("low_reports > 0")
        .withColumn("latest", latest_date_subquery(panel))
        .selectExpr(
            "* EXCEPT (last_healthy, latest)",
            """CASE WHEN last_healthy > last_low_date THEN 'recovered'
            WHEN last_date < latest THEN 'exited' ELSE 'open' END AS outcome""",
        )
    )
