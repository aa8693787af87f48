import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_untouched,
    create_documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
    random_words,
)
from wardlens.llm.near_duplicates import (
    drop_near_duplicates,
    forest_shape,
    near_duplicate_classes,
)
from wardlens.llm.queries import near_duplicate_documents, read_table
from wardlens.llm.shingles import JaccardMatcher


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def clusters_by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        [entry for entry in shingle_sets if entry[0] is not None], 2
    ):
        intersection_size = (
            len(shingles_a & shingles_b)
            if 3 * max(len(shingles_a), len(shingles_b))
            <= 4 * min(len(shingles_a), len(shingles_b))
            else 0
        )
        if intersection_size and 100 * intersection_size >= 75 * (
            len(shingles_a) + len(shingles_b) - intersection_size
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(doc_shingles),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, doc_shingles in shingle_sets
    ]


def apply_random_edits(original: list[str], seed: int, num_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(original)), num_edits))
    return " ".join(
        f"edit{seed}x{position}" if position in edit_positions else word
        for position, word in enumerate(original)
    )


def test_edge_cases_thresholds_and_transitive_chains_match_brute_force(spark):
    chain_words = random_words("chain", 400)
    boundary_words = random_words("edge", 44)
    long_doc_words = random_words("long", 80_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\nwords "),
        (6, "two words more"),
    ]
    rows += [
        (7, "ÉA b"),
        (8, "éa b"),
        (9, "two words"),
        (None, "two words"),
        (-5, random_text("x", 30)),
    ]
    rows += [
        (10, random_text("x", 30)),
        (10, random_text("y", 30)),
        (11, random_text("y", 30)),
        (12, "same row"),
        (12, "same row"),
    ]
    # The prefix shares 30 of 40 shingles, exactly the Jaccard threshold; the suffix shares 29, just below it.
    rows += [
        (20, " ".join(boundary_words)),
        (21, " ".join(boundary_words[:34])),
        (22, " ".join(boundary_words[-33:])),
    ]
    rows += [
        (30, " ".join(long_doc_words)),
        (31, apply_random_edits(long_doc_words, 1, 500)),
        (32, " ".join(long_doc_words[:40_000] + random_words("tail", 40_000))),
    ]
    rows += [
        (100 + (7 * step) % 30, " ".join(chain_words[10 * step : 10 * step + 100]))
        for step in range(30)
    ]
    result_df = near_duplicate_classes(
        with_clashing_columns(create_documents(spark, rows))
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        clusters_by_brute_force(rows)
    )


def test_groups_far_exceeding_leaf_size_match_brute_force(spark):
    original = random_words("original", 120)
    footer = random_text("footer", 25)
    texts = [" ".join(original)] * 100 + [
        apply_random_edits(original, seed, 1 + seed % 6) for seed in range(200)
    ]
    texts += [f"{random_text(seed // 2, 50)} {seed} {footer}" for seed in range(200)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = near_duplicate_classes(create_documents(spark, rows), leaf_size=32)
    assert sorted_rows(result_df.collect()) == sorted_rows(
        clusters_by_brute_force(rows)
    )


def test_sketch_filter_keeps_all_matches_and_prunes_most_other_pairs():
    original = random_words("original", 150)
    texts = [
        apply_random_edits(original[: 110 + seed % 40], seed, seed % 5)
        for seed in range(120)
    ]
    texts.sort(key=lambda text: len(shingles(text)))
    shingle_sets = [shingles(text) for text in texts]
    matcher = JaccardMatcher()
    sizes, _, _, sketches = zip(*matcher.summaries([text.encode() for text in texts]))
    candidate_pairs = {
        (a, b)
        for a, candidates in matcher.possible_partners(np.array(sizes), sketches, [])
        for b in candidates
    }
    pairs = itertools.combinations(range(len(texts)), 2)
    matching_pairs = {
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert matching_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(matching_pairs)


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(random_words(seed, 204)[:length]).encode()
        for seed in range(200)
        for length in (204, 154)
    ]
    signatures = np.array([summary[2] for summary in JaccardMatcher().summaries(texts)])
    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.75, abs=0.01)
    assert collision_rates.std() == pytest.approx(
        (0.75 * 0.25 / signatures.shape[1]) ** 0.5, rel=0.2
    )


def test_higher_recall_requires_more_trees():
    assert [forest_shape(0.75, recall) for recall in (0.8, 0.99, 0.9999)] == [
        (2, 1),
        (2, 3),
        (2, 5),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    original = random_words("original", 100)
    rows = [
        (3, " ".join(original)),
        (2, apply_random_edits(original, 1, 1)),
        (4, "twice"),
        (4, "twice"),
        (5, None),
        (None, "twice"),
    ]
    docs = with_clashing_columns(create_documents(spark, rows)).selectExpr(
        "*", "map('has', 'no order') AS tags"
    )
    result_df = drop_near_duplicates(docs)
    result_rows = result_df.collect()
    assert sorted_rows(row[:1] for row in result_rows) == sorted_rows(
        [(2,), (4,), (5,), (None,)]
    )
    assert_columns_untouched(result_df, docs, result_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small):
    rows = read_table(spark, small, "documents").select("doc_id", "text").collect()
    assert sorted_rows(near_duplicate_documents(spark, small).collect()) == sorted_rows(
        clusters_by_brute_force(rows)
    )
