"""Read zipped or unpacked CSV deliveries as DataFrames of entries, headers and rows.

A *data member* is a CSV file in a monthly directory, ``rptYYMM/``, containing one section of that quarter's reports.
A *delivery* is the set of data members in one archive for one quarter. Entry listings are filtered and joined as
regular DataFrames. Only selected members are distributed and decompressed, and large ones are split across tasks.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.batches import map_batches
from quarterbook.conventions import DEFAULT_CONVENTIONS, Conventions
from quarterbook.functions.cells import whole_number
from quarterbook.functions.paths import (
    directory_name,
    is_monthly_csv,
    member_kind,
    member_month,
    member_section,
)
from quarterbook.functions.periods import parse_day, quarter_end
from quarterbook.functions.sql import text_array
from quarterbook.scratch import materialize
from quarterbook.session import BROADCAST_ENTRIES, has_low_parallelism, get_parallelism
from quarterbook.sources.csv_members import (
    HEADER_SCHEMA,
    cut_member,
    header_bytes,
    header_has_any_variable,
    read_header,
)
from quarterbook.sources.csv_records import RECORD_FIELDS, read_records
from quarterbook.sources.expand import expand_rows
from quarterbook.sources.files import content_or_location, list_files
from quarterbook.sources.zip_entries import (
    ENTRY_SCHEMA,
    PAYLOAD_TYPE,
    list_entries,
    parcel_bytes,
)

MEMBER_KEY = ["archive_path", "ordinal"]
DELIVERY_KEY = ["archive_path", "quarter_end"]
FEED_QUARTER_KEY = ["feed_id", "quarter_end"]

_TASK_BYTES = 128 << 20
_MAX_TASKS = 200_000


class MemberSource(ABC):
    """Base class for sources of data members.

    Attributes:
        piece_bytes: Target split size in uncompressed bytes. Larger members are split and processed in parallel.
    """

    piece_bytes = 16 << 20

    def __init__(
        self,
        files: DataFrame,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        by_location: bool = False,
    ):
        self.spark = files.sparkSession
        self.conventions = conventions
        self.by_location = by_location
        self._files = files
        self._manifest: DataFrame | None = None

    @abstractmethod
    def entries(self) -> DataFrame:
        """Return one row per entry, plus one row with a ``problem`` and a null ``ordinal`` per unreadable archive.

        Columns: ``archive_path``, ``feed_id``, ``delivered_at``, ``ordinal``, ``member_path``, ``size_bytes``,
        ``problem``, ``kind`` and, for data members, ``quarter_end``, ``section_name`` and ``closes_quarter``
        (whether the directory is named for the quarter's last month).
        """

    @abstractmethod
    def _parcels(self) -> DataFrame:
        """Return ``entries`` with an additional ``parcel`` column holding the payload for a task to decompress."""

    @property
    def manifest(self) -> DataFrame:
        """The result of ``entries``, materialized on first access for reuse."""
        if self._manifest is None:
            self._manifest = materialize(self.entries())
        return self._manifest

    def members(self) -> DataFrame:
        """Return the data members in the manifest."""
        return self.manifest.where("kind = 'data'").drop("kind", "problem")

    def unreadable(self) -> DataFrame:
        """Return the archives whose entries can't be listed, with the failure reason."""
        unreadable_df = self.manifest.where("problem IS NOT NULL")
        return unreadable_df.selectExpr(
            "feed_id", "archive_path", "delivered_at", "problem AS reason"
        )

    def headers(
        self, members_df: DataFrame | None = None, count_rows: bool = False
    ) -> DataFrame:
        """Read the headers of the given members, or of all members by default.

        Adds ``raw_names``, uppercase ``names``, ``text_encoding`` and ``non_ascii_chars``. Data rows are parsed only
        when ``row_count`` is requested. ``problem`` holds the error for a member that can't be decompressed.
        """
        if members_df is None:
            selected_df = self._data_parcels(
                *FEED_QUARTER_KEY, "member_path", "section_name"
            )
        else:
            selected_df = self._data_parcels().join(members_df, MEMBER_KEY)
        # A broadcast join would keep listing and decompression in one task, which would need two Python workers.
        if (
            members_df is not None
            or count_rows
            or self.by_location
            or has_low_parallelism(self._files)
        ):
            selected_df = selected_df.repartition(
                get_parallelism(self.spark), *MEMBER_KEY
            )
        return expand_rows(
            selected_df,
            ["parcel"],
            partial(read_header, count_rows=count_rows),
            HEADER_SCHEMA,
            header_bytes,
        )

    def records(
        self,
        members_df: DataFrame | None = None,
        variables: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the data rows and headers of the given members, or of all members by default, in a single pass.

        Each data row has ``row_no``, ``date_text``, ``cert_text``, the parsed ``callymd`` and ``cert``, and ``cells``,
        a map from variable to text that omits missing values. Each member also produces one header record with a null
        ``row_no``, its column ``names``, its ``row_count`` and a null cell for each variable read. The columns of
        ``members_df`` are passed through to both record types.

        Spark can't push column pruning into this scan, so specify the required variables either in ``variables`` for
        all members or per member in a ``wanted`` array column. Only the member size aggregation runs eagerly.
        """
        selected_df = self._spread_by_size(members_df)
        if "wanted" not in selected_df.columns:
            variables_expr = (
                "CAST(NULL AS array<string>)"
                if variables is None
                else text_array(dict.fromkeys(variables))
            )
            selected_df = selected_df.withColumn("wanted", expr(variables_expr))
        read_batches = partial(
            read_records, missing=frozenset({"", *self.conventions.missing_tokens})
        )
        schema = StructType(
            [
                *selected_df.drop("parcel", "wanted").schema,
                *from_arrow_schema(RECORD_FIELDS),
            ]
        )
        return map_batches(selected_df, read_batches, schema).selectExpr(
            "*",
            f"{parse_day('date_text', self.conventions.date_formats)} AS callymd",
            f"{whole_number('cert_text')} AS cert",
        )

    def offering(
        self,
        variables: Collection[str],
        condition: str = "true",
        with_keys: bool = True,
    ) -> "MemberSource":
        """Filter to data members that match ``condition`` and contain any of ``variables``, reading only headers."""
        variables, payloads_df = frozenset(variables), self._parcels().where(
            f"kind = 'data' AND ({condition})"
        )

        def filter_by_header(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mask = (
                    header_has_any_variable(payload.as_py(), variables, with_keys)
                    for payload in batch["parcel"]
                )
                yield batch.filter(pa.array(mask, pa.bool_()))

        return _Extract(
            payloads_df.mapInArrow(filter_by_header, payloads_df.schema), self
        )

    def merger_files(self) -> "MemberSource":
        """Return a source that exposes the merger files, which all other jobs skip, as its data members."""
        mergers_df = self._parcels().where(
            f"kind = 'merger' AND {is_monthly_csv('member_path', self.conventions.prefix)}"
        )
        return _Extract(mergers_df.withColumn("kind", lit("data")), self)

    def extract(self) -> "MemberSource":
        """Materialize the member payloads so that later scans don't read the rest of their archives."""
        return _Extract(materialize(self._parcels()), self)

    def _data_parcels(self, *columns: str) -> DataFrame:
        return (
            self._parcels()
            .where("kind = 'data'")
            .selectExpr(*MEMBER_KEY, *columns, "parcel")
        )

    def _spread_by_size(self, members_df: DataFrame | None) -> DataFrame:
        """Repartition the selected payloads, sizing partitions by uncompressed rather than compressed bytes."""
        entries_df = (
            self.entries() if self._manifest is None else self._manifest
        ).where("kind = 'data'")
        sizes_df = entries_df.selectExpr(*MEMBER_KEY, "size_bytes AS _size")
        sizes_df = (
            sizes_df if members_df is None else sizes_df.join(members_df, MEMBER_KEY)
        )
        entry_count_expr = "1 + size(wanted)" if "wanted" in sizes_df.columns else "1"
        total_bytes, max_bytes, num_entries = (
            sizes_df.selectExpr("sum(_size)", "max(_size)", f"sum({entry_count_expr})")
            .fillna(0)
            .first()
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            min(total_bytes // _TASK_BYTES, _MAX_TASKS),
        )
        if members_df is None:
            partitioned_df = self._data_parcels(*FEED_QUARTER_KEY).repartition(
                num_partitions, *MEMBER_KEY
            )
        elif num_entries <= BROADCAST_ENTRIES:
            partitioned_df = (
                self._data_parcels()
                .join(broadcast(members_df), MEMBER_KEY)
                .repartition(num_partitions, *MEMBER_KEY)
            )
        else:
            partitioned_df = (
                self._data_parcels()
                .repartition(num_partitions, *MEMBER_KEY)
                .join(members_df, MEMBER_KEY)
            )
        if max_bytes <= self.piece_bytes:
            return partitioned_df
        split_member = partial(cut_member, piece_bytes=self.piece_bytes)
        splits_df = expand_rows(
            partitioned_df,
            ["parcel"],
            split_member,
            f"piece int, parcel {PAYLOAD_TYPE}",
            parcel_bytes,
        )
        partition_id_expr = f"CAST(pmod(CAST(hash({', '.join(MEMBER_KEY)}) AS bigint) + piece, {num_partitions}) AS int)"
        return splits_df.repartitionById(num_partitions, expr(partition_id_expr)).drop(
            "piece"
        )

    def _classified(self, entries_df: DataFrame) -> DataFrame:
        with_kind_df = entries_df.selectExpr(
            "*", f"{member_kind('member_path', self.conventions.prefix)} AS kind"
        )
        with_month_df = with_kind_df.selectExpr(
            "*", f"IF(kind = 'data', {member_month('member_path')}, NULL) AS first_day"
        )
        return with_month_df.selectExpr(
            "* EXCEPT (first_day)",
            f"{quarter_end('first_day')} AS quarter_end",
            f"IF(kind = 'data', {member_section('member_path')}, NULL) AS section_name",
            "month(first_day) % 3 = 0 AS closes_quarter",
        )


class Archives(MemberSource):
    """ZIP files from a DataFrame of ``archive_path``, ``feed_id``, ``delivered_at`` and ``zip_bytes`` or ``uri``."""

    def __init__(
        self, archives: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
    ):
        super().__init__(
            archives, conventions, by_location="zip_bytes" not in archives.columns
        )
        self._archives = archives.selectExpr(
            "archive_path",
            "feed_id",
            "delivered_at",
            *content_or_location(archives, "zip_bytes"),
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ) -> "Archives":
        """Create a source from the ``rpt*.zip`` files under a folder.

        Archives can be any size, because no task reads one in full.
        """
        files_df = list_files(
            spark, folder, f"{conventions.prefix}*.zip"
        ).withColumnRenamed("file_path", "archive_path")
        return cls(files_df, conventions)

    def entries(self) -> DataFrame:
        return self._list(parcels=False).drop("parcel")

    def _parcels(self) -> DataFrame:
        return self._list(parcels=True)

    def _list(self, parcels: bool) -> DataFrame:
        read_entries = partial(list_entries, parcels=parcels)
        return self._classified(
            expand_rows(
                self._archives,
                ["content", "uri"],
                read_entries,
                ENTRY_SCHEMA,
                parcel_bytes,
            )
        )


class UnpackedMembers(MemberSource):
    """Unpacked members from a DataFrame of ``file_path``, ``feed_id`` and ``csv_text``.

    Files are grouped into deliveries by feed and quarter, and ordered by path.
    """

    def entries(self) -> DataFrame:
        entries_df = self._files.selectExpr(
            "file_path",
            "feed_id",
            "substring_index(file_path, '/', -2) AS member_path",
            "CAST(octet_length(csv_text) AS bigint) AS size_bytes",
        )
        return self._classified(entries_df).selectExpr(
            "*",
            f"concat('feed', feed_id, '/', {directory_name('quarter_end', self.conventions.prefix)}) AS archive_path",
            "row_number() OVER (PARTITION BY feed_id, quarter_end ORDER BY file_path) - 1 AS ordinal",
            "timestamp_micros(0) AS delivered_at",
            "CAST(NULL AS string) AS problem",
        )

    def _parcels(self) -> DataFrame:
        payload_expr = "struct(CAST(csv_text AS binary) AS packed, CAST(octet_length(csv_text) AS bigint) AS size)"
        return self._files.selectExpr("file_path", f"{payload_expr} AS parcel").join(
            self.manifest, "file_path", "left"
        )


class _Extract(MemberSource):
    def __init__(self, parcels: DataFrame, parent: MemberSource):
        super().__init__(parcels, parent.conventions, parent.by_location)

    def entries(self) -> DataFrame:
        return self._files.drop("parcel")

    def _parcels(self) -> DataFrame:
        return self._files


def get_data_rows(records_df: DataFrame) -> DataFrame:
    """Return the data rows from the output of ``MemberSource.records``."""
    return records_df.where("row_no IS NOT NULL").drop("names", "row_count")


def get_header_rows(records_df: DataFrame) -> DataFrame:
    """Return each member's header record from the output of ``MemberSource.records``."""
    return records_df.where("row_no IS NULL").drop(
        "row_no", "date_text", "cert_text", "cells", "callymd", "cert"
    )
