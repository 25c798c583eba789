"""Append-only tables, one per section, with key overlap checks that prevent loading a report twice."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, Conventions
from quarterbook.errors import DataCheckError, RequestError
from quarterbook.functions.sql import exprs, literal, one_of
from quarterbook.operators.checks import (
    HAS_OVERSIZED_HEADER,
    HAS_MISSING_KEY_COLUMNS,
    HAS_DUPLICATE_COLUMNS,
)
from quarterbook.operators.keys import key_not_null_expr, anti_join
from quarterbook.operators.offers import decide_offers
from quarterbook.operators.skew import broadcast_if_small
from quarterbook.operators.wide import CellKinds, StoredVariables, infer_cell_kinds
from quarterbook.plans.export import append_cells, log_unreadable
from quarterbook.scratch import materialize, materialize_partitioned, scratch_scope
from quarterbook.session import run_concurrently, match_scan_parallelism
from quarterbook.sources.archives import (
    MEMBER_KEY,
    Archives,
    MemberSource,
    get_data_rows,
    get_header_rows,
)
from quarterbook.sources.store import Store

MEMBER_LOG_TABLE = "member_log"
REJECTED_ROWS_TABLE = "set_aside_rows"

_FEED_KEY = ["feed_id", *KEY]
_ROLE_CONDITIONS = {
    "header": "row_no IS NULL",
    "keyed": key_not_null_expr(),
    "keyless": "true",
}
_ROLE_EXPR = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{role}'"
        for role, condition in _ROLE_CONDITIONS.items()
    )
    + " END"
)
_HEADER_ERROR_EXPR = f"""CASE
    WHEN {HAS_MISSING_KEY_COLUMNS} THEN 'no_key_name'
    WHEN {HAS_DUPLICATE_COLUMNS} THEN 'repeated_name'
    WHEN {HAS_OVERSIZED_HEADER} THEN 'runaway_header'
END"""
_OFFER_STATUS_EXPR = """CASE
    WHEN overlap_keys <=> batch_keys THEN 'already_stored' WHEN overlap_keys > 0 THEN 'refused' ELSE 'appended'
END"""


class SectionTables:
    """Manage a store's section tables. Each is created on first use and named after its section (case-insensitive).

    Every call commits atomically. Columns are matched by name: new columns are null in existing rows, and a
    batch may omit columns. Rows with a null key are quarantined in the table ``SECTION_set_aside``.
    """

    def __init__(
        self, store: Store, sections: Sequence[str] = DEFAULT_CONVENTIONS.sections
    ):
        self.store = store
        self.sections = tuple(sections)

    def exists(self, section: str) -> bool:
        """Return whether the section's table exists."""
        return self.store.exists(self._permitted(section))

    def table(self, section: str) -> DataFrame:
        """Return the section's table and register it as the temp view ``section_NAME``."""
        rows = self.store.read(self._permitted(section))
        rows.createOrReplaceTempView(f"section_{section.lower()}")
        return rows

    def set_aside(self, section: str) -> DataFrame:
        """Return the batch rows rejected for having a null key."""
        return self.store.read(f"{self._permitted(section)}_set_aside")

    def start(self, section: str, rows: DataFrame) -> None:
        """Create the table from ``rows`` without validating them. No-op if the table exists."""
        if not self.exists(section):
            self._append(section, rows)

    def append(self, section: str, rows: DataFrame, skip_overlap: bool = False) -> None:
        """Append a single batch that has no ``batch_id``. The table is unchanged if all its keys already exist.

        On a partial overlap, raise ``DataCheckError`` or, with ``skip_overlap``, append only the rows with new keys.
        Rejected rows carry a ``batch_digest``, a hash of the whole batch, so a retry does not write them twice.
        """
        valid_rows = new_rows = rows.filter(key_not_null_expr())
        if (existing_keys := self._stored_keys(section, valid_rows)) is not None:
            new_rows = materialize(anti_join(valid_rows, existing_keys))
            key_count, new_key_count = (
                df.select(*KEY).distinct().count() for df in (valid_rows, new_rows)
            )
            if 0 < new_key_count < key_count and not skip_overlap:
                raise DataCheckError(
                    f"{key_count - new_key_count} of {key_count} keys are already in {section}"
                )
        digest = rows.selectExpr(
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20, 0)))"
        ).first()[0]
        self._take(
            section,
            rows.selectExpr("*", f"'{digest}' AS batch_digest"),
            new_rows,
            identity="batch_digest",
        )

    def append_whole_batches(self, section: str, batches: DataFrame) -> DataFrame:
        """Process batches in ascending ``batch_id`` order, appending each only if none of its keys exist yet.

        Returns one row per batch with its ``status`` (``appended``, ``already_stored`` or ``refused``) and the counts
        ``batch_keys`` (distinct keys), ``overlap_keys`` (keys stored before this batch) and ``rows_appended``.
        """
        valid_rows = batches.filter(key_not_null_expr())
        incoming_keys = valid_rows.selectExpr("batch_id AS offer", *KEY)
        overlap_stats = decide_offers(
            incoming_keys, self._stored_keys(section, valid_rows), KEY
        ).withColumnRenamed("offer", "batch_id")
        outcomes = materialize(
            batches.selectExpr("batch_id")
            .distinct()
            .join(overlap_stats, "batch_id", "left")
            .selectExpr(
                "batch_id",
                f"{_OFFER_STATUS_EXPR} AS status",
                "coalesce(batch_keys, 0) AS batch_keys",
                "coalesce(overlap_keys, 0) AS overlap_keys",
                "IF(overlap_keys = 0, row_count, 0) AS rows_appended",
            )
        )
        self._take(
            section,
            batches,
            valid_rows.join(
                outcomes.filter("status = 'appended'"), "batch_id", "left_semi"
            ),
        )
        return outcomes

    def append_new_keys(self, section: str, batches: DataFrame) -> None:
        """Append batches in ascending ``batch_id`` order, skipping rows whose key already exists.

        Each new key takes its rows from the lowest ``batch_id`` containing it, so one aggregation covers all batches.
        """
        valid_rows = batches.filter(key_not_null_expr())
        first_batches = valid_rows.groupBy(*KEY).agg(
            *exprs("min(batch_id) AS batch_id")
        )
        existing_keys = self._stored_keys(section, valid_rows)
        new_keys = (
            first_batches
            if existing_keys is None
            else first_batches.join(existing_keys.distinct(), list(KEY), "left_anti")
        )
        self._take(
            section, batches, valid_rows.join(new_keys, [*KEY, "batch_id"], "left_semi")
        )

    def load_members(self, source: MemberSource) -> None:
        """Load each data member into its section table, by archive and then in ZIP order, checking overlap per feed.

        ``member_log`` records each member's ``status`` and, if it was rejected, the ``reason``: ``unknown_section``,
        ``no_key_name``, ``repeated_name``, ``runaway_header`` or ``overlap``. Rows with an invalid key go to
        ``set_aside_rows``. Members already in the log are not unpacked again.
        """
        log_key = [*MEMBER_KEY, "delivered_at"]
        members = source.members().selectExpr(
            *log_key, "feed_id", "member_path", "section_name"
        )
        with scratch_scope(), self.store.transaction():
            log_unreadable(source, self.store)
            if self.store.exists(MEMBER_LOG_TABLE):
                members = members.join(
                    self.store.read(MEMBER_LOG_TABLE), log_key, "left_anti"
                )
                if members.isEmpty():
                    return
            self._load(
                source,
                members.selectExpr(
                    "*", f"({one_of('section_name', self.sections)}) IS TRUE AS known"
                ),
            )

    def summary(self) -> DataFrame:
        """Count rows, banks and populated values per section, feed and date, for tables loaded from members."""
        tables = [
            self.table(section).selectExpr(
                f"{literal(section)} AS section_name",
                *_FEED_KEY,
                f"{StoredVariables(self.store.columns(section)).filled_values()} AS filled",
            )
            for section in filter(self.exists, self.sections)
        ]
        empty = self.store.no_rows(
            "section_name string, feed_id bigint, callymd date, cert bigint, filled int"
        )
        grouped = reduce(DataFrame.union, tables, empty).groupBy(
            "section_name", "feed_id", "callymd"
        )
        return grouped.agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT cert) AS bank_count",
                "sum(filled) AS filled_values",
            )
        )

    def _load(self, source: MemberSource, members: DataFrame) -> None:
        records = self._unpack(source, members.filter("known"))
        headers = get_header_rows(records.filter("role = 'header'"))
        header_errors = materialize(
            headers.selectExpr(*MEMBER_KEY, f"{_HEADER_ERROR_EXPR} AS problem").dropna()
        )
        rows = get_data_rows(records).join(header_errors, MEMBER_KEY, "left_anti")
        overlap_stats = self._decide_members(rows.filter("role = 'keyed'"))
        log = materialize(
            members.join(header_errors, MEMBER_KEY, "left")
            .join(overlap_stats, MEMBER_KEY, "left")
            .selectExpr(
                "* EXCEPT (known, problem)",
                f"IF(known AND problem IS NULL, {_OFFER_STATUS_EXPR}, 'refused') AS status",
                """CASE WHEN NOT known THEN 'unknown_section'
                    WHEN overlap_keys BETWEEN 1 AND batch_keys - 1 THEN 'overlap' ELSE problem END AS reason""",
            )
        )
        skipped_members = broadcast_if_small(
            log.filter("status != 'appended'").selectExpr(*MEMBER_KEY)
        )
        accepted = records.join(skipped_members, MEMBER_KEY, "left_anti")
        rejected_rows = rows.filter("role = 'keyless'").drop("role", *KEY)
        # Each section's rows are sorted before the write, so the scan must not be packed into fewer tasks.
        with match_scan_parallelism(records):
            run_concurrently(
                self.store.spark,
                lambda: self._append_records(
                    accepted.filter("role != 'keyless'"), source.conventions
                ),
                lambda: self.store.append(MEMBER_LOG_TABLE, log),
                lambda: self.store.append(
                    REJECTED_ROWS_TABLE,
                    rejected_rows.selectExpr("*", "'bad_key' AS reason"),
                ),
            )

    def _unpack(self, source: MemberSource, members: DataFrame) -> DataFrame:
        """Materialize the members' records, partitioned by section and ``role`` to enable partition pruning."""
        records = source.records(
            members.selectExpr(*MEMBER_KEY, "feed_id", "section_name")
        )
        max_partitions = len(self.sections) * len(_ROLE_CONDITIONS)
        return materialize_partitioned(
            records.selectExpr("*", f"{_ROLE_EXPR} AS role"),
            ["section_name", "role"],
            max_partitions,
        )

    def _decide_members(self, rows: DataFrame) -> DataFrame:
        key = ["section_name", *_FEED_KEY]
        existing_keys = [
            self._stored_keys(section, rows, _FEED_KEY).selectExpr(
                f"{literal(section)} AS section_name", "*"
            )
            for section in filter(self.exists, self.sections)
        ]
        incoming_keys = rows.selectExpr("struct(archive_path, ordinal) AS offer", *key)
        overlap_stats = decide_offers(
            incoming_keys,
            reduce(DataFrame.union, existing_keys) if existing_keys else None,
            key,
        )
        return overlap_stats.selectExpr("offer.*", "batch_keys", "overlap_keys")

    def _append_records(self, records: DataFrame, conventions: Conventions) -> None:
        def append_section(section: str, kinds: CellKinds) -> None:
            rows = get_data_rows(records).filter(
                f"section_name = {literal(section)} AND role = 'keyed'"
            )
            sorted_rows = rows.selectExpr(
                *_FEED_KEY, "archive_path", "cells"
            ).sortWithinPartitions(*KEY)
            append_cells(self.store, section, sorted_rows, kinds)

        kinds_by_section = infer_cell_kinds(
            records, conventions.text_variables, "section_name"
        )
        run_concurrently(
            self.store.spark,
            *(partial(append_section, *item) for item in kinds_by_section.items()),
        )

    def _stored_keys(
        self, section: str, incoming: DataFrame, key: Sequence[str] = KEY
    ) -> DataFrame | None:
        """Return the existing keys in the incoming date range. Parquet statistics let the scan skip other dates."""
        if not self.exists(section):
            return None
        min_date, max_date = incoming.selectExpr("min(callymd)", "max(callymd)").first()
        in_range = (
            f"callymd BETWEEN {literal(min_date)} AND {literal(max_date)}"
            if min_date
            else "false"
        )
        return self.store.read(section).filter(in_range).selectExpr(*key)

    def _take(
        self,
        section: str,
        batches: DataFrame,
        accepted: DataFrame,
        identity: str = "batch_id",
    ) -> None:
        with self.store.transaction():
            self._append(section, accepted)
            self.store.append_unseen(
                f"{section}_set_aside",
                batches.filter(f"NOT {key_not_null_expr()}"),
                [identity],
            )
        # Refresh the section's temp view.
        self.table(section)

    def _append(self, section: str, rows: DataFrame) -> None:
        self.store.append(self._permitted(section), rows.sortWithinPartitions(*KEY))

    def _permitted(self, section: str) -> str:
        if section.lower() not in self.sections:
            raise RequestError(
                f"{section!r} is no section; choose from {', '.join(self.sections)}"
            )
        return section.lower()


def load_section_folder(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> SectionTables:
    """Load the archives under ``archive_dir`` into the section tables in ``output_dir``."""
    tables = SectionTables(Store(spark, output_dir), conventions.sections)
    tables.load_members(Archives.in_folder(spark, archive_dir, conventions))
    return tables
