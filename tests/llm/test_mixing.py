import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortkit.llm import jobs
from cohortkit.llm.mixing import Mix, document_sizes, word_count
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_key, get_physical_plan
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_mix_targets(sizes, weights, budget):
    """Compute target sizes by iteratively capping sources at three times their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_valid_mix(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    mix_df = jobs.source_mix(spark, data_dir)
    actual = collect_by_key(mix_df)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mix_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= (max_doc_sizes[source] + 1) / 2
        )
    assert len(actual) == len(docs) and "Python" not in get_physical_plan(mix_df)


def test_job_produces_valid_mix_on_sample_data(spark, medium_dir):
    assert_valid_mix(spark, medium_dir)


def test_job_handles_skewed_and_edge_case_sources(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "", "￮", "🙂", None], [300, 1, 20, 5, 40, 3, 30], k=30_000
    )
    rows = [("w " * rng.randint(0, 20), source) for source in sources]
    rows += [(text, "odd") for text in EDGE_CASE_TEXTS] + [(None, "without words")]
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_valid_mix(spark, str(tmp_path))


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1 + id % 7 AS n"
    )
    weights = table(
        spark, "source string, weight double", [("0", 3.0), ("1", 1.0), ("unseen", 9.0)]
    )

    def get_copy_counts(docs, budgets):
        assigned_df = Mix.plan(document_sizes(docs, "n"), weights, budgets).assign(docs)
        return {
            (row.budget, row.document.doc_id): row.copies
            for row in assigned_df.collect()
        }

    copy_counts = get_copy_counts(docs, [0.1, 0.5, 9.0])
    assert all(
        copy_counts[0.1, doc_id] <= copy_counts[0.5, doc_id] for doc_id in range(3_000)
    )
    assert sum(
        copy_counts[0.1, doc_id] * (1 + doc_id % 7) for doc_id in range(3_000)
    ) == pytest.approx(1_200, abs=8)
    assert [copy_counts[9.0, doc_id] for doc_id in range(3_000)] == [3, 3, 0] * 1_000
    assert get_copy_counts(docs.repartition(7), [0.5]).items() <= copy_counts.items()


def test_upsampling_repeats_rows_unchanged(spark):
    rows = [
        (None, "a b", "s", 1, 2),
        (None, "a b", "s", 1, 2),
        (4, "c d e f", None, 3, 4),
    ]
    docs = table(spark, f"{DOCUMENTS_SCHEMA}, copies int, hash int", rows)
    mix = Mix.plan(
        document_sizes(docs, word_count("text")),
        table(spark, "source string, weight int", [("s", 1)]),
    )
    assert mix.take(docs).collect() == [rows[0]] * 4
