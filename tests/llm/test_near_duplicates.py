"""Test near-duplicate grouping against brute-force pairwise comparison. All texts are synthetic."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tallyguard.llm import near_duplicates as module
from tallyguard.llm.minhash import MinHasher, SimilarityConfig
from tallyguard.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyguard.llm.queries import NEAR_DUPLICATE_SIMILARITY
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    generate_text,
    with_edge_case_rows,
)


def shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + size] for i in range(max(1, len(words) - size + 1)) if words}


def brute_force_near_duplicates(rows, similarity):
    doc_shingles = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text, *_ in rows
    ]
    labels = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(
        [s for s in doc_shingles if s[1] and s[0] is not None], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(ngrams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, ngrams in doc_shingles
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_corpus():
    """Generate a near-threshold cluster, a chain of cumulative edits, pairs, duplicates and short texts."""
    rng = Random(1)
    base_text = generate_text(rng, 120)
    texts = [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 40)]
    for size in range(1, 80, 2):
        text = generate_text(rng, size)
        texts += [
            text,
            rng.choice(
                [text.upper(), f"{text} more", apply_random_edits(rng, text, 1)]
            ),
        ]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        "a a a",
        "É",
        "é",
        "a b",
        "a\tb",
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [(SimilarityConfig(), 10**7), (NEAR_DUPLICATE_SIMILARITY, 30_000)],
)
def test_groups_match_brute_force_with_single_or_multiple_tiles(
    spark, similarity, block_bytes
):
    rows = generate_near_duplicate_corpus()
    docs_df = to_dataframe(
        spark, "documents", rows, "root", "component_id", "signature"
    )
    assert_rows_equal(
        near_duplicate_groups(docs_df, similarity, block_bytes),
        brute_force_near_duplicates(rows, similarity),
    )


def test_large_cluster_is_split_across_tiles_with_low_replication(spark):
    rng = Random(2)
    base_text = generate_text(rng, 150)
    docs_df = to_dataframe(
        spark,
        "documents",
        [(i, apply_random_edits(rng, base_text, 1)) for i in range(2000)],
    )
    with patch.object(module, "_link_tiles", wraps=module._link_tiles) as link_spy:
        groups_df = near_duplicate_groups(
            docs_df, NEAR_DUPLICATE_SIMILARITY, block_bytes=200_000
        )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    tile_count_dfs = [
        call.args[0].groupBy("centre", "tile").count()
        for call in link_spy.call_args_list
    ]
    tile_sizes = [
        tile["count"] for counts_df in tile_count_dfs for tile in counts_df.collect()
    ]
    assert sum(tile_sizes) < 2 * 2000 and max(tile_sizes) < 2000 / 10


def test_links_doc_ids_that_also_have_null_or_blank_rows(spark):
    rng = Random(6)
    text = generate_text(rng, 200)
    rows = [
        (1, text),
        (1, None),
        (2, apply_random_edits(rng, text, 1)),
        (2, " \t\x0b\n"),
        (3, ""),
    ]
    groups_df = near_duplicate_groups(to_dataframe(spark, "documents", rows))
    assert_rows_equal(groups_df, brute_force_near_duplicates(rows, SimilarityConfig()))


def test_links_pairs_at_similarity_threshold_but_not_below():
    rng = Random(3)
    hasher = MinHasher(NEAR_DUPLICATE_SIMILARITY)
    for _ in range(300):
        words = generate_text(rng, 22).encode().split()
        assert hasher.link([b" ".join(words), b" ".join(words[:19])], [1, 2]) == [1, 1]
        assert hasher.link([b" ".join(words), b" ".join(words[:18])], [1, 2]) == [1, 2]


def test_minhash_collisions_match_binomial_mean_and_variance():
    rng = Random(4)
    hasher = MinHasher(NEAR_DUPLICATE_SIMILARITY)
    collisions = []
    for _ in range(1000):
        words = generate_text(rng, 202).encode().split()
        full_signature, prefix_signature = (
            hasher.sketch(b" ".join(tokens))[2] for tokens in (words, words[:172])
        )
        collisions.append(sum(full_signature == prefix_signature))
    assert np.mean(collisions) == pytest.approx(128 * 0.85, abs=0.5)
    assert np.var(collisions) == pytest.approx(128 * 0.85 * 0.15, rel=0.15)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(5)
    text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    expected = [(2, text), (7, other_text), (8, None), (9, None), (None, text)]
    rows = [*expected, (2, text), (3, text), (5, apply_random_edits(rng, text, 1))]
    deduped_df = drop_near_duplicates(
        to_dataframe(spark, "documents", rows, "kept", "row")
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept"),
        [(*row, "clash") for row in expected],
    )
