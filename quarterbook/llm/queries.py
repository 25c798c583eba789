"""Queries that run the corpus operators with production settings on the tables in a data folder.

Tokenizer files are loaded from the folder specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.functions.sql import literal
from quarterbook.llm import quality, url_filter, warc
from quarterbook.llm.documents import SPACE_CLASS, read_corpus_table
from quarterbook.llm.exact_dedup import mark_exact_duplicates
from quarterbook.llm.masked_lm import score_documents, train_model
from quarterbook.llm.near_dedup import group_near_duplicates
from quarterbook.llm.packing import pack_documents, explode_pieces
from quarterbook.llm.token_counts import count_tokens
from quarterbook.llm.token_files import read_token_files, write_token_files
from quarterbook.llm.tokenizer import resolve_tokenizer_path
from quarterbook.llm.word_table import decode_documents, encode_documents
from quarterbook.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 4096

ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]
_SITE_TIER = 1


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, storing duplicate payloads as revisits, and read back each page's record."""
    folder = create_scratch_folder(spark)
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    records = warc.read_pages(spark, folder)
    return records.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the longest matching site rule, falling back to the default patterns."""
    site_rules = url_filter.site_rules(spark, BLOCKED_SITES, ALLOWED_SITES, _SITE_TIER)
    pattern_rules = url_filter.pattern_rules(
        spark, url_filter.BLOCKED_PATTERNS, url_filter.ALLOWED_PATTERNS
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    site_rule_expr = f"IF(tier = {_SITE_TIER}, substring(pattern, 3), NULL) AS rule"
    evaluated = url_filter.evaluate_urls(pages, site_rules.union(pattern_rules))
    return evaluated.selectExpr(
        "page_id", "host", "path", site_rule_expr, "verdict", "pattern"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics, verdict and rejecting rule."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(documents, rules).drop("text")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and return per-document pseudo-likelihood and pseudo-perplexity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_documents(documents, train_model(documents))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    normalized = (
        f"regexp_replace(coalesce(text, ''), {literal(f'[{SPACE_CLASS}]+')}, '')"
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        documents.selectExpr(
            "doc_id", "text", f"sha2({normalized}, 256) AS text_sha256"
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return decode_documents(encoded, tokenizer_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files and read back each document's offset, length and checksum."""
    folder = create_scratch_folder(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    stored = read_token_files(spark, folder)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position and checksum of each document piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = explode_pieces(
        pack_documents(
            documents, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, SEQUENCE_LENGTH
        )
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )
