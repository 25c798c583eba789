"""Select and validate deliveries, and join their archive members."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY, KEY_NAMES
from quarterbook.functions.paths import quarter_file_name
from quarterbook.functions.sql import exprs, one_of, text_array
from quarterbook.operators.checks import (
    HAS_OVERSIZED_HEADER,
    HAS_MISSING_KEY_COLUMNS,
    HAS_DUPLICATE_COLUMNS,
    require_empty_if_strict,
)
from quarterbook.operators.keys import key_not_null_expr
from quarterbook.operators.variables import HEADER_VARIABLES
from quarterbook.scratch import materialize
from quarterbook.sources.archives import (
    DELIVERY_KEY,
    FEED_QUARTER_KEY,
    MEMBER_KEY,
    MemberSource,
    get_data_rows,
    get_header_rows,
)

DELIVERY_COLUMNS = [*FEED_QUARTER_KEY, "archive_path", "delivered_at"]


def list_deliveries(members: DataFrame) -> DataFrame:
    """Return one row per delivery, with its ``member_count``, ``size_bytes`` and ``member_paths`` in ZIP order."""
    return members.groupBy(*DELIVERY_COLUMNS).agg(
        *exprs(
            "count(*) AS member_count",
            "sum(size_bytes) AS size_bytes",
            "sort_array(collect_list(struct(ordinal, member_path))).member_path AS member_paths",
        )
    )


def get_first_deliveries(members: DataFrame) -> DataFrame:
    """Return the delivery with the lowest ``archive_path`` and the total ``delivery_count`` per feed and quarter."""
    grouped_by_quarter = list_deliveries(members).groupBy(*FEED_QUARTER_KEY)
    first_deliveries_df = grouped_by_quarter.agg(
        *exprs(
            "min(struct(archive_path, delivered_at, member_count)) AS lowest",
            "count(*) AS delivery_count",
        )
    )
    return first_deliveries_df.selectExpr(
        *FEED_QUARTER_KEY, "lowest.*", "delivery_count"
    )


def filter_by_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter members, or their rows, to the given deliveries."""
    return df.join(deliveries.selectExpr(*DELIVERY_KEY), DELIVERY_KEY, "left_semi")


def pending_quarters(
    members: DataFrame, quarter_files: DataFrame, prefix: str
) -> DataFrame:
    """Return delivered quarters with no readable file in ``quarter_files``, along with their source delivery.

    ``reason`` is ``damaged`` if a file exists but can't be read, otherwise ``new``.
    """
    file_status_df = quarter_files.groupBy(*FEED_QUARTER_KEY).agg(
        *exprs("bool_or(problem IS NULL) AS finished")
    )
    pending_df = (
        get_first_deliveries(members)
        .join(file_status_df, FEED_QUARTER_KEY, "left")
        .filter("finished IS NOT TRUE")
    )
    return pending_df.selectExpr(
        *FEED_QUARTER_KEY,
        "archive_path",
        "member_count",
        "delivery_count",
        f"{quarter_file_name('quarter_end', prefix)} AS target_name",
        "IF(finished IS NULL, 'new', 'damaged') AS reason",
    )


def explode_headers(headers: DataFrame) -> DataFrame:
    """Return one row per header column, with ``col_position``, ``col_name``, ``is_key`` and ``is_first_copy``.

    The first occurrence of a name in a delivery, ordered by member and then by position, takes precedence.
    """
    return headers.selectExpr(
        "*", "posexplode(names) AS (col_position, col_name)"
    ).selectExpr(
        *(name for name in headers.columns if name not in ("names", "raw_names")),
        "col_position",
        *(
            ["raw_names[col_position] AS raw_name"]
            if "raw_names" in headers.columns
            else []
        ),
        "col_name",
        f"{one_of('col_name', KEY_NAMES)} AS is_key",
        "row_number() OVER (PARTITION BY archive_path, quarter_end, col_name ORDER BY ordinal, col_position) = 1"
        " AS is_first_copy",
    )


def find_delivery_faults(records: DataFrame) -> DataFrame:
    """Return the deliveries in ``records`` that fail validation, each with a sorted array of ``faults``.

    Header faults are ``repeated_name``, ``no_key_name`` and ``runaway_header``. Row faults are ``bad_key``,
    ``repeated_key`` (within a member) and ``wrong_date``. Only keys are shuffled.
    """
    header_checks = {
        "repeated_name": HAS_DUPLICATE_COLUMNS,
        "no_key_name": HAS_MISSING_KEY_COLUMNS,
        "runaway_header": HAS_OVERSIZED_HEADER,
    }
    header_faults_sql = ", ".join(
        f"IF({condition}, '{fault}', NULL)"
        for fault, condition in header_checks.items()
    )
    header_faults_df = get_header_rows(records).selectExpr(
        *DELIVERY_KEY, f"explode(array({header_faults_sql})) AS fault"
    )
    key_counts_df = (
        get_data_rows(records)
        .groupBy(*DELIVERY_KEY, "ordinal", *KEY)
        .agg(*exprs("count(*) AS copies"))
    )
    row_faults_df = key_counts_df.filter(
        f"NOT {key_not_null_expr()} OR copies > 1 OR callymd != quarter_end"
    ).selectExpr(
        *DELIVERY_KEY,
        f"""explode(array(
            IF({key_not_null_expr()}, IF(copies > 1, 'repeated_key', NULL), 'bad_key'),
            IF(callymd != quarter_end, 'wrong_date', NULL))) AS fault""",
    )
    faults_df = header_faults_df.union(row_faults_df).filter("fault IS NOT NULL")
    return faults_df.groupBy(*DELIVERY_KEY).agg(
        *exprs("sort_array(collect_set(fault)) AS faults")
    )


def check_deliveries(source: MemberSource, strict: bool = False) -> DataFrame:
    """Report what an export would reject: one row per delivery and ``fault``, and one per ``unreadable_archive``."""
    members = source.members().selectExpr("feed_id", *DELIVERY_KEY, "ordinal")
    records = materialize(
        source.records(members, variables=[]).drop("date_text", "cert_text")
    )
    invalid_df = find_delivery_faults(records).join(
        members.selectExpr("feed_id", *DELIVERY_KEY).distinct(), DELIVERY_KEY
    )
    unreadable_df = source.unreadable().selectExpr(
        "feed_id", "archive_path", "NULL", "'unreadable_archive'"
    )
    violations_df = invalid_df.selectExpr(
        "feed_id", *DELIVERY_KEY, "explode(faults) AS fault"
    ).union(unreadable_df)
    return require_empty_if_strict(violations_df, "faults in deliveries", strict)


@dataclass(frozen=True)
class CheckedDeliveries:
    """Deliveries whose headers and keys have been read and checked.

    The remaining cells are parsed only once the required ones are known, so no cell is shuffled just to be filtered.

    Attributes:
        source: The source the deliveries are read from.
        members: One row per member, with the delivery's ``faults`` (null if valid) and the ``wanted`` variables,
            which are those not present in an earlier member of the delivery.
    """

    source: MemberSource
    members: DataFrame

    @classmethod
    def read(cls, source: MemberSource, deliveries: DataFrame) -> "CheckedDeliveries":
        """Unpack and validate only the members of the given deliveries."""
        columns = [*DELIVERY_COLUMNS, "ordinal", "size_bytes"]
        parsed_df = source.records(
            filter_by_deliveries(source.members(), deliveries).selectExpr(*columns),
            variables=[],
        )
        records = materialize(parsed_df.drop("date_text", "cert_text", "cells"))
        headers = get_header_rows(records)
        duplicate_columns_df = explode_headers(headers).filter(
            "NOT is_key AND NOT is_first_copy"
        )
        shadowed_df = duplicate_columns_df.groupBy(*MEMBER_KEY).agg(
            *exprs("collect_set(col_name) AS shadowed")
        )
        members = headers.join(
            find_delivery_faults(records), DELIVERY_KEY, "left"
        ).join(shadowed_df, MEMBER_KEY, "left")
        variables_expr = (
            f"array_except({HEADER_VARIABLES}, coalesce(shadowed, array())) AS wanted"
        )
        return cls(
            source, materialize(members.selectExpr(*columns, "faults", variables_expr))
        )

    def outcomes(self) -> DataFrame:
        """Return one row per delivery with its ``faults``."""
        return self.members.groupBy(*DELIVERY_COLUMNS).agg(
            *exprs("first(faults) AS faults")
        )

    def sound(self) -> "CheckedDeliveries":
        """Filter to the deliveries that passed validation."""
        return CheckedDeliveries(self.source, self.members.filter("faults IS NULL"))

    def only(self, deliveries: DataFrame) -> "CheckedDeliveries":
        """Filter to the given deliveries."""
        return CheckedDeliveries(
            self.source, self.members.join(deliveries, DELIVERY_COLUMNS, "left_semi")
        )

    def kept_records(self, variables: Sequence[str] | None = None) -> DataFrame:
        """Read the records with the first occurrence of each variable, optionally limited to ``variables``."""
        variables_expr = (
            "wanted"
            if variables is None
            else f"array_intersect(wanted, {text_array(variables)}) AS wanted"
        )
        records = self.source.records(
            self.members.selectExpr(*DELIVERY_COLUMNS, "ordinal", variables_expr)
        )
        return records.drop("date_text", "cert_text")


def outer_join_members(df: DataFrame, key: list[str]) -> DataFrame:
    """Full outer join the members of valid deliveries, returning one row per key with their ``cells`` merged.

    Storing cells as maps lets rows of any schema share one shuffle. Assumes that each key has at most one row per
    member and that each variable belongs to a single member.
    """
    return df.groupBy(*key).agg(
        *exprs("map_from_entries(flatten(collect_list(map_entries(cells)))) AS cells")
    )
