"""Load merger files, which exports skip, into an event table with each bank's top holder before and after the event."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, Conventions
from quarterbook.functions.cells import whole_number
from quarterbook.functions.holders import HOLDER_IDS, TOP_HOLDER
from quarterbook.functions.periods import parse_day
from quarterbook.functions.sql import exprs
from quarterbook.operators.deliveries import (
    CheckedDeliveries,
    get_first_deliveries,
    outer_join_members,
)
from quarterbook.operators.keys import semi_join
from quarterbook.scratch import materialize, scratch_scope
from quarterbook.sources.archives import (
    MEMBER_KEY,
    Archives,
    MemberSource,
    get_data_rows,
)
from quarterbook.sources.publications import publish

EVENTS_TABLE = "merger_events"
REJECTED_ROWS_TABLE = "merger_rows_set_aside"

_FEED_BANK_KEY = ["feed_id", "cert"]


@dataclass(frozen=True)
class Mergers:
    """The tables published from the archives' merger files.

    Attributes:
        events: One row per feed, bank and ``event_date``, with its ``mention_count``. ``date_before`` is the bank's
            last report date before the event and ``date_after`` its first on or after it, with no limit on the gap.
            ``holder_before`` and ``holder_after`` are its top holders on those dates.
        set_aside: Rows rejected for a missing or unparseable bank number or event date, with the ``reason``.
    """

    events: DataFrame
    set_aside: DataFrame


def load_merger_folder(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> Mergers:
    """Run ``load_mergers`` on the archives under ``archive_dir``."""
    return load_mergers(Archives.in_folder(spark, archive_dir, conventions), output_dir)


def load_mergers(source: MemberSource, output_dir: str) -> Mergers:
    """Publish the events and rejected rows from all merger files as plain Parquet under ``output_dir``."""
    with scratch_scope():
        records = source.merger_files().extract().records(variables=["EVENT_DATE"])
        rows = get_data_rows(records).selectExpr(
            *_FEED_BANK_KEY,
            *MEMBER_KEY,
            "row_no",
            "cert_text",
            "cells.EVENT_DATE AS event_text",
        )
        date_expr = parse_day("event_text", source.conventions.date_formats)
        reason = "CASE WHEN cert IS NULL THEN 'bad_cert' WHEN event_date IS NULL THEN 'bad_event_date' END AS reason"
        parsed_rows = materialize(
            rows.selectExpr("*", f"{date_expr} AS event_date").selectExpr("*", reason)
        )
        valid_by_event = parsed_rows.filter("reason IS NULL").groupBy(
            *_FEED_BANK_KEY, "event_date"
        )
        events = _with_holders(
            valid_by_event.agg(*exprs("count(*) AS mention_count")), source
        )
        tables = {
            EVENTS_TABLE: events,
            REJECTED_ROWS_TABLE: parsed_rows.filter("reason IS NOT NULL"),
        }
        return Mergers(*publish(source.spark, output_dir, tables))


def _with_holders(events: DataFrame, source: MemberSource) -> DataFrame:
    """Add the top holder before and after each event with an as-of join to the reports an export would store.

    A bank's event count and collected history are both bounded by the number of calendar dates.
    """
    deliveries = semi_join(get_first_deliveries(source.members()), events, ["feed_id"])
    records = (
        CheckedDeliveries.read(source, deliveries)
        .sound()
        .kept_records([name.upper() for name in HOLDER_IDS])
    )
    reports = outer_join_members(
        semi_join(get_data_rows(records), events, _FEED_BANK_KEY), ["feed_id", *KEY]
    )
    holder_ids = reports.selectExpr(
        "*",
        *(f"{whole_number(f'cells.{name.upper()}')} AS {name}" for name in HOLDER_IDS),
    )
    histories = holder_ids.groupBy(*_FEED_BANK_KEY).agg(
        *exprs(f"collect_list(struct(callymd, {TOP_HOLDER} AS holder)) AS history")
    )
    enriched_events = events.join(histories, _FEED_BANK_KEY, "left").selectExpr(
        *events.columns,
        "array_max(filter(history, report -> report.callymd < event_date)) AS before",
        "array_min(filter(history, report -> report.callymd >= event_date)) AS after",
    )
    return enriched_events.selectExpr(
        *events.columns,
        "before.callymd AS date_before",
        "after.callymd AS date_after",
        "before.holder AS holder_before",
        "after.holder AS holder_after",
    )
