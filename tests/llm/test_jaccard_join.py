import random
from itertools import combinations

import numpy as np
import pytest

from cohortkit.llm import jobs
from cohortkit.llm.components import connected_components
from cohortkit.llm.jaccard_join import JaccardJoin
from cohortkit.llm.minhash import MinHashBanding, pairwise_jaccard, hash_ngrams
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    get_physical_plan,
    load_sample_texts,
)
from tests.support import column, table


def brute_force_jaccard_join(rows):
    """Compare all pairs and return (key, lowest key in its cluster, link count) for each (key, text) row."""
    tokenized_texts = [(text or "").lower().encode().split() for _, text in rows]
    ngram_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    n_links = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(ngram_sets[a] & ngram_sets[b]) >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b])
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return sorted(
        (key, min(rows[m][0] for m in members), n)
        for (key, _), members, n in zip(rows, clusters, n_links)
    )


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for replacement in generate_words(n_edits, seed):
        words[rng.randrange(len(words))] = replacement
    return words


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force_jaccard_join(list(load_sample_texts(small_dir).items()))
    assert (
        sorted(map(tuple, jobs.near_duplicate_classes(spark, small_dir).collect()))
        == expected
    )
    assert any(n_links for _, _, n_links in expected)


def test_tiling_does_not_drop_or_duplicate_links(spark, as_if_large):
    base = generate_words(260, seed=0)
    chain = [generate_words(150, seed=1)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, seed=100 + step))
    near_duplicates = [
        apply_random_edits(base, (1, 1, 1, 3, 5)[seed % 5], seed)
        for seed in range(2, 90)
    ]
    at_threshold = [base[:9], base[:8], base[:7]]
    texts = [
        *map(
            " ".join, near_duplicates + near_duplicates[:9] * 3 + chain + at_threshold
        ),
        *EDGE_CASE_TEXTS,
        "WORD",
        "word word",
    ]
    join = JaccardJoin(block_nodes=16, block_ngrams=2_000)
    expected = brute_force_jaccard_join(list(enumerate(texts)))
    assert (
        sorted(map(tuple, join.classes(documents(spark, texts)).collect())) == expected
    )


@pytest.fixture
def tiles(monkeypatch):
    """Capture the DataFrame of candidate rows that each join passes to verification."""
    captured, original_tiles = [], JaccardJoin._tiles

    def capture_tiles(*args):
        captured.append(original_tiles(*args))
        return captured[-1]

    monkeypatch.setattr(JaccardJoin, "_tiles", capture_tiles)
    return captured


def test_duplicate_rows_are_verified_once_but_all_counted(spark, tiles):
    words = generate_words(200, seed=1)
    rows = [(1, " ".join(words))] * 500 + [
        (2, " ".join(apply_random_edits(words, 1, seed=3)))
    ]
    result = JaccardJoin().classes(table(spark, "doc_id long, text string", rows))
    assert sorted(result.collect()) == [(1, 1, 500)] * 500 + [(2, 1, 500)]
    assert [df.count() for df in tiles] == [2]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, tiles):
    base = generate_words(400, seed=0)
    texts = [" ".join(apply_random_edits(base, 1, seed)) for seed in range(1, 600)] + [
        "another text"
    ]
    assert sorted(
        column(
            JaccardJoin(block_nodes=1).deduplicate(documents(spark, texts)), "doc_id"
        )
    ) == [0, 599]
    assert [df.count() for df in tiles] == [0]


def test_handles_null_keys_duplicate_keys_and_column_name_conflicts(spark):
    words = generate_words(200, seed=1)
    other_text = " ".join(generate_words(200, seed=2))
    text = " ".join(words)
    near_duplicate = " ".join(apply_random_edits(words, 1, seed=3))
    rows = [
        (5, text),
        (5, text),
        (7, near_duplicate),
        (7, other_text),
        (None, "alone"),
        (None, "alone"),
        (9, "alone"),
        (3, None),
    ]
    docs = table(
        spark,
        "doc_id long, text string, row int, document int",
        [(*row, 1, 2) for row in rows],
    )
    clusters = sorted(map(tuple, JaccardJoin().classes(docs).collect()), key=str)
    assert clusters == [
        (3, 3, 0),
        (5, 5, 2),
        (5, 5, 2),
        (7, 5, 2),
        (7, 7, 0),
        (9, None, 2),
        *[(None, None, 2)] * 2,
    ]
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert (
        get_physical_plan(deduplicated_df).partition("Scan")[0].count("Exchange") == 1
    )
    deduplicated_rows = sorted(map(tuple, deduplicated_df.collect()), key=str)
    assert deduplicated_rows == [
        (3, None, 1, 2),
        (5, text, 1, 2),
        (7, other_text, 1, 2),
        (None, "alone", 1, 2),
    ]


def test_empty_input_has_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = MinHashBanding.for_recall(0.8, 0.9999, 256)
    assert (
        banding.recall_at(0.8)
        >= 0.9999
        > MinHashBanding(banding.bands - 1, banding.rows).recall_at(0.8)
    )
    assert (
        MinHashBanding(256 // (banding.rows + 1), banding.rows + 1).recall_at(0.8)
        < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashBanding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    banding = MinHashBanding(31, 6)
    collision_rates = []
    for seed in range(400):
        words = generate_words(104, seed)
        full_hashes, prefix_hashes = (
            banding.band_hashes(hash_ngrams(" ".join(part), 5))
            for part in (words, words[:84])
        )
        collision_rates.append((full_hashes == prefix_hashes).mean())
    assert (
        np.mean(collision_rates) == pytest.approx(0.8**6, abs=0.015)
        and min(collision_rates) > 0
    )


def test_pairwise_jaccard_is_exact_for_very_long_texts():
    ngram_sets = [
        np.arange(start, start + 30_000, dtype=np.uint64)
        for start in (0, 10_000, 50_000)
    ]
    assert pairwise_jaccard(
        ngram_sets, np.array([0, 0]), np.array([1, 2])
    ).tolist() == [0.5, 0.0]


def test_connected_components_of_sorted_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(999, leaf) for leaf in range(500, 600)]
        + [(7, 6), (800, 800)]
    )
    members = {}
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=min) == [
        set(range(61)),
        {*range(500, 600), 999},
    ]
