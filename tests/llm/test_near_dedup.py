import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import hyperminhash, queries
from quarterbook.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from quarterbook.llm.ragged import Ragged, lengths_to_bounds
from quarterbook.llm.shingles import shingle_hashes, shingle_set
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def brute_force_dedup(rows, shingle_size: int, threshold_pct: int = 80) -> list[tuple]:
    labels = corpus.cluster_near_duplicates(
        [text for _, text in rows], shingle_size, threshold_pct
    )
    ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label].add(doc_id)
    min_ids = [min(ids_by_label[label] - {None}, default=None) for label in labels]
    shingle_counts = [len(corpus.get_shingles(text, shingle_size)) for _, text in rows]
    return [
        (doc_id, count, min_id, doc_id == min_id)
        for (doc_id, _), count, min_id in zip(rows, shingle_counts, min_ids)
    ]


def sketch_sets(hash_sets: list[np.ndarray]) -> np.ndarray:
    return hyperminhash.build_sketches(
        Ragged(
            np.concatenate([np.sort(hashes) for hashes in hash_sets]),
            lengths_to_bounds(list(map(len, hash_sets))),
        )
    )


def make_sketch_pairs(
    num_pairs: int, set_size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(set_size).integers(
        0, 2**64, (num_pairs, 2 * set_size - overlap), np.uint64
    )
    return sketch_sets(list(hashes[:, :set_size])), sketch_sets(
        list(hashes[:, -set_size:])
    )


def test_shingle_intersection_sizes_match_reference():
    rng = random.Random(1)
    words = ["a", "A", "É", "é", "b\xa0c", "w" * 24, "w" * 25, "W" * 25, "w" * 24 + "x"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "\r\n", "\x0b"]) for _ in range(n % 9)
        )
        for n in range(200)
    ]
    texts = [text.rstrip() if i % 2 else text for i, text in enumerate(texts)]
    hash_sets = [
        set(row.tolist())
        for row in shingle_hashes(Ragged.from_arrow(pa.array(texts)), 3)
    ]
    reference_sets = [corpus.get_shingles(text, 3) for text in texts]
    shingle_sets = [shingle_set(text.encode(), 3) for text in texts]
    for sets in (hash_sets, shingle_sets):
        assert [len(a & b) for a in sets for b in sets] == [
            len(a & b) for a in reference_sets for b in reference_sets
        ]


@pytest.mark.parametrize("size", [9, 90, 3600])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(size):
    left, right = make_sketch_pairs(1000, size, size * 8 // 9)
    band_width = hyperminhash.band_width(0.8)
    sizes = np.full(1000, size)
    assert (
        (
            hyperminhash.band_keys(left, band_width)
            == hyperminhash.band_keys(right, band_width)
        )
        .any(axis=1)
        .all()
    )
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert (estimates >= 0.8 - hyperminhash.estimate_margin(left, right, 0.8)).all()


def test_collision_correction_matches_collisions_between_disjoint_sets():
    left, right = make_sketch_pairs(4000, 1500, 0)
    sizes = np.full(4000, 1500)
    corrections = hyperminhash.BUCKETS * (
        1 - hyperminhash.estimate_jaccard(left, left, sizes, sizes)
    )
    assert corrections.mean() == pytest.approx(
        ((left == right) & (left > 0)).sum(axis=1).mean(), rel=0.25
    )


def test_duplicate_groups_match_brute_force(spark, corpus_dir):
    assert_same_rows(
        queries.near_copies(spark, corpus_dir),
        brute_force_dedup(corpus.sample_rows(corpus_dir), 4),
    )


def make_overlapping_documents() -> list[tuple]:
    """Generate template variants (excluding the template), a chain of edits, and texts sharing a long passage."""
    rng = random.Random(2)
    template = corpus.generate_prose(rng, 150)
    passage = corpus.generate_prose(rng, 100)
    edit_chain = [corpus.generate_prose(rng, 120)]
    texts = [
        corpus.replace_random_words(rng, template, rng.randint(1, 6))
        for _ in range(250)
    ]
    for _ in range(40):
        edit_chain.append(corpus.replace_random_words(rng, edit_chain[-1], 2))
    texts += edit_chain + [
        f"{corpus.generate_prose(rng, rng.randint(3, 60))} {passage}"
        for _ in range(200)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 90])
def test_finds_all_duplicates_in_large_lsh_buckets(spark, percent):
    rows = make_overlapping_documents()
    assert_same_rows(
        group_near_duplicates(corpus.make_df(spark, rows), 5, percent),
        brute_force_dedup(rows, 5, percent),
    )


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    letters = "a b c d e f g h i j k l m n".split()
    boundary_rows = [
        (3, " ".join(letters)),
        (2, " ".join(letters[:12]).upper()),
        (1, " ".join(letters[:10])),
    ]
    documents_df = corpus.make_df(
        spark,
        [
            *boundary_rows,
            (2, " ".join(letters[:12]).upper()),
            (7, ""),
            (8, None),
            (8, None),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (1, 2, 7, 8)],
    )


def test_resolves_hash_collisions_by_comparing_shingles(spark):
    # The second word is crafted so that its hash collides with the first.
    colliding_words = ["abcdefghabcdefghabcdefgh", "p7k(h|tpkdvmlknmabcdefgh"]
    assert (
        len(set(shingle_hashes(Ragged.from_arrow(pa.array(colliding_words)), 5).values))
        == 1
    )
    rows = list(
        enumerate(
            [*colliding_words, f" {colliding_words[1].upper()}\n", "la " * 5, "la " * 9]
        )
    )
    groups_df = group_near_duplicates(corpus.make_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, enumerate([0, 1, 1, 3, 3]))
