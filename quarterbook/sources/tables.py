"""Read input tables from a data directory with one Parquet file or directory, ``NAME.parquet``, per table."""

import re

from pyspark.sql import DataFrame, SparkSession

_KEY_SCHEMA = "callymd date, cert bigint"
_ID_SCHEMA = "rssdid bigint, rssdhcd bigint, rssdhcr bigint"
_AMOUNT_SCHEMA = "asset bigint, depdom bigint, eq bigint"

SCHEMAS = {
    "call_reports": (
        f"{_KEY_SCHEMA}, name string, {_ID_SCHEMA}, stalp string, {_AMOUNT_SCHEMA}, lnlsnet bigint, netincq bigint, eqtanr double"
    ),
    "report_filings": f"filing_id bigint, received_at timestamp, {_KEY_SCHEMA}, {_ID_SCHEMA}, {_AMOUNT_SCHEMA}",
    "stru_rows": f"{_KEY_SCHEMA}, name string, {_ID_SCHEMA}, stalp string, loaded_at timestamp",
    "fts_rows": f"{_KEY_SCHEMA}, {_AMOUNT_SCHEMA}, loaded_at timestamp",
    "cdi_rows": f"{_KEY_SCHEMA}, asset bigint, numemp bigint, aaslrind bigint, loaded_at timestamp",
    "rat_rows": f"{_KEY_SCHEMA}, eqtanr double, roa double, loaded_at timestamp",
    "fts_batches": f"batch_id bigint, {_KEY_SCHEMA}, {_AMOUNT_SCHEMA}, lnlsnet bigint, netincq bigint, loaded_at timestamp",
    "report_archives": "archive_path string, feed_id bigint, delivered_at timestamp, zip_bytes binary",
    "wide_files": "file_path string, feed_id bigint, csv_text string",
    "quarter_files": "file_path string, feed_id bigint, file_bytes binary",
    "load_requests": "request_id bigint, feed_id bigint, start_text string, end_text string, var_names array<string>",
}

# In order of precedence: a column that appears in several sections is taken from the first.
SECTION_TABLES = {
    "stru": "stru_rows",
    "fts": "fts_rows",
    "cdi": "cdi_rows",
    "rat": "rat_rows",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the section tables, keyed by section in order of precedence."""
    return {
        section: read_table(spark, data_dir, name)
        for section, name in SECTION_TABLES.items()
    }


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream requires a directory or a glob; using a glob also allows the path to be a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
