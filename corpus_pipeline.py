"""Build training sequences from raw documents: quality filtering, exact and near deduplication, then packing.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. ``TOKENIZER_DIR`` sets the tokenizer directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.documents import read_corpus_table
from quarterbook.llm.exact_dedup import drop_exact_duplicates
from quarterbook.llm.near_dedup import drop_near_duplicates
from quarterbook.llm.packing import pack_documents, explode_pieces
from quarterbook.llm.quality import drop_low_quality, learn_quality_rules
from quarterbook.llm.queries import END_ID, SEQUENCE_LENGTH, WORD_TOKENIZER
from quarterbook.llm.tokenizer import resolve_tokenizer_path
from quarterbook.scratch import IterationCheckpoint
from quarterbook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with the base quality rules and those learned from the labels. Drops null and short texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% five-word shingle similarity. Texts without words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack training sequences, one row per piece: document, position, token ids (little-endian uint32) and checksum."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    return explode_pieces(sequences).selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory for the next stage.

    Every stage except the last preserves its input columns. Empty input produces empty output.
    """
    (_, first_stage), *remaining_stages = STAGES
    checkpoint = IterationCheckpoint(
        first_stage(spark, read_corpus_table(spark, data_dir, "documents"), data_dir)
    )
    for _, stage in remaining_stages:
        checkpoint.replace(stage(spark, checkpoint.rows, data_dir))
    return checkpoint.rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
