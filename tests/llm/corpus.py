"""Small test corpora. All text in this module is synthetic."""

import random
import re
from functools import cache
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from quarterbook.llm.tokenizer import resolve_tokenizer_path

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMN_NAMES = [
    "input",
    "words",
    "ids",
    "kept",
    "count",
    "id_key",
    "text_key",
    "n_tokens",
    "partition",
    "a.b`c",
]

_SYLLABLES = "ba de ki lo mu ran sel tor vi wen é ñu ßa".split()
_FRAGMENTS = [
    *"aZ9 \n\t\r\x0b\x0c.,'!<|>_#",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'LL",
        "it",
        "3.14",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "\x00",
        "\x1c",
    ],
    *["\x85", "\xa0", " ", "᠎", " ", " ", "　", "​", "﻿"],
    *[
        "é",
        "é",
        "̸",
        "İ",
        "Σ",
        "ß",
        "ǅ",
        "я",
        "٣",
        "²",
        "漢字",
        "한",
        "🙂",
        "\U0001e4d0",
    ],
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate lines of synthetic words with few repeats."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip()


def generate_edge_case_text(rng: random.Random, num_fragments: int) -> str:
    """Generate a random mix of whitespace variants, punctuation, combining marks, scripts and special tokens."""
    return "".join(rng.choices(_FRAGMENTS, k=num_fragments))


@cache
def odd_documents() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty and very long texts; null, duplicate, negative and huge IDs; duplicate rows."""
    rng = random.Random(7)
    dup_text = generate_prose(rng, 80)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t "),
            (None, None),
            (None, generate_prose(rng, 70)),
            (None, generate_prose(rng, 3)),
        ],
        *[
            (4, dup_text),
            (4, dup_text),
            (4, dup_text),
            (4, generate_prose(rng, 60)),
            (5, dup_text),
            (0, generate_prose(rng, 55)),
        ],
        *[
            (-6, generate_prose(rng, 200_000)),
            (2**62, "x" * 70_000),
            (7, "a  <|endoftext|>\n\n<|endoftext|> b"),
            (8, "!" * 600),
        ],
        *(
            (100 + i, generate_edge_case_text(rng, rng.randint(1, 120)))
            for i in range(150)
        ),
        *((300 + i, generate_prose(rng, rng.randint(1, 900))) for i in range(60)),
    ]


def make_df(
    spark, rows, partitions: int = 3, schema: str = "doc_id bigint, text string"
):
    """Create a DataFrame from the rows, with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(partitions)
    return df.selectExpr(
        *(f"'extra' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMN_NAMES),
        "*",
    )


def sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_documents(data_dir, rows) -> str:
    """Write the rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CLASHING_COLUMN_NAMES
    }
    pq.write_table(pa.table(columns | extra_columns), f"{data_dir}/documents.parquet")
    return str(data_dir)


@cache
def library(tokenizer_name: str) -> Tokenizer:
    """Load a reference tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))


@cache
def library_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return library(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int) -> frozenset:
    """Return the distinct shingles of ``size`` words. A shorter, non-blank text yields a single shingle."""
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def cluster_near_duplicates(
    texts, shingle_size: int, threshold_pct: int = 80
) -> list[int]:
    """Return each text's connected component label, using brute-force pairwise Jaccard similarity."""
    shingle_sets, labels = [get_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and labels[i] != labels[j]
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)
