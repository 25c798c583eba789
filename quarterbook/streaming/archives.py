"""Streaming ingestion of archives from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarterbook.conventions import DEFAULT_CONVENTIONS, Conventions
from quarterbook.plans.export import (
    DELIVERIES_TABLE,
    PANEL_TABLE,
    UNREADABLE_ARCHIVES_TABLE,
    ingest_first_valid,
    log_unreadable,
)
from quarterbook.session import batched_listing
from quarterbook.sources.archives import Archives
from quarterbook.sources.files import describe_files, list_files
from quarterbook.sources.hadoop import HadoopFolder
from quarterbook.sources.store import Store
from quarterbook.sources.tables import UNLIMITED_FILE_AGE, escape_glob
from quarterbook.streaming.runner import MAX_WRITES, apply_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LANDING_FOLDER = "landing_folder"


def read_archive_stream(
    spark: SparkSession,
    folder: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the locations of the ``rpt*.zip`` files under a folder, oldest first, without loading their contents.

    Each path is processed only once, so move files into the folder only after they are fully written.
    """
    root = HadoopFolder(spark, folder).path
    options = {
        "pathGlobFilter": f"{conventions.prefix}*.zip",
        "recursiveFileLookup": True,
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    with batched_listing(spark):
        files_df = spark.readStream.load(
            escape_glob(root), format="binaryFile", schema=_FILE_SCHEMA, **options
        )
    locations_df = files_df.selectExpr("path AS uri", "modificationTime AS modified_at")
    archives_df = describe_files(locations_df, root).withColumnRenamed(
        "file_path", "archive_path"
    )
    return archives_df.withMetadata("archive_path", {_LANDING_FOLDER: root})


def ingest_archives(
    archives_df: DataFrame,
    store: Store,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest the first valid delivery for each feed and quarter from a stream of archives; see ``apply_stream``.

    Invalid deliveries and unreadable archives are logged in the store and don't fail the query.
    """
    landing_folder = archives_df.schema["archive_path"].metadata.get(_LANDING_FOLDER)

    def ingest_batch(batch_df: DataFrame) -> None:
        ingest_first_valid(Archives(batch_df, conventions), store)
        if landing_folder:
            # A zero-byte file triggers a micro-batch, but Spark emits no row for it.
            empty_files_df = list_files(
                store.spark,
                landing_folder,
                f"{conventions.prefix}*.zip",
                only_empty=True,
            )
            log_unreadable(
                Archives(
                    empty_files_df.withColumnRenamed("file_path", "archive_path"),
                    conventions,
                ),
                store,
            )
        for table in filter(
            store.exists, (PANEL_TABLE, DELIVERIES_TABLE, UNREADABLE_ARCHIVES_TABLE)
        ):
            store.compact(table, MAX_WRITES)

    return apply_stream(archives_df, store, "archives", ingest_batch, trigger_interval)
