import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from cohortkit.llm import jobs
from cohortkit.llm.chain_crf import ChainCrf
from cohortkit.llm.quality import QualityModel
from cohortkit.sources.tables import read_registry_table
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_key, documents, generate_prose
from tests.support import column, table

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return jobs.fit_quality_model(
        jobs.read_documents(spark, medium_dir),
        read_registry_table(spark, medium_dir, "labels"),
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 7, 0, 3])
    features = rng.normal(size=(11, 2))
    labels = rng.integers(2, size=11)

    def compute_brute_force(parameters):
        marginals, loss = [], 0.0
        for steps in np.split(np.arange(11), [1, 8]):
            paths = np.array(list(product([0, 1], repeat=len(steps))))
            transition_scores = (
                parameters[2:].reshape(2, 2)[paths[:, :-1], paths[:, 1:]].sum(axis=1)
            )
            potentials = np.exp(
                paths @ (features[steps] @ parameters[:2]) + transition_scores
            )
            marginals += list(potentials @ paths / potentials.sum())
            loss -= np.log(
                potentials[(paths == labels[steps]).all(axis=1)].item()
                / potentials.sum()
            )
        return marginals, loss

    parameters = rng.normal(size=6)
    crf = ChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
    marginals, loss = compute_brute_force(parameters)
    gradient = [
        (compute_brute_force(parameters + delta)[1] - loss) / 1e-7
        for delta in 1e-7 * np.eye(6)
    ]
    assert crf.marginals(features, lengths) == pytest.approx(marginals)
    assert crf.loss_and_gradient(features, labels, lengths) == (
        pytest.approx(loss),
        pytest.approx(gradient, abs=1e-5),
    )


def test_held_out_accuracy(spark, medium_dir):
    scored = collect_by_key(jobs.document_quality(spark, medium_dir))
    for doc_id, row in scored.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            row.score >= 0.5,
        )
    labels = [
        row
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        correct = [
            scored[row["doc_id"]].predicted == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(correct) > 0.95


def test_fit_is_independent_of_held_out_labels_and_partitioning(
    spark, medium_dir, model
):
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = read_registry_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped
    )
    refitted = jobs.fit_quality_model(
        jobs.read_documents(spark, medium_dir).repartition(5), labels
    )
    assert np.array_equal(refitted.field.weights, model.field.weights)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    # The junk lines are synthetic test data.
    good = [generate_prose(60, seed) for seed in range(3)]
    junk = ["BUY!! NOW!! " * 20] * 3
    lines = [*good, "", *junk, *good]
    result = model.transform(documents(spark, ["\n".join(lines)])).first()
    assert [score and score > 0.5 for score in result.line_scores] == [True] * 3 + [
        None
    ] + [False] * 3 + [True] * 3
    lengths = [len(line.strip()) for line in lines]
    assert result.score == pytest.approx(
        np.average([score or 0 for score in result.line_scores], weights=lengths)
    )


def test_short_line_score_depends_on_adjacent_lines(spark, model):
    good, junk = generate_prose(60, seed=1), "word### " * 40
    texts = [f"{good}\nSee here\n{good}", f"{junk}\nSee here\n{junk}"]
    good_context_scores, junk_context_scores = column(
        model.transform(documents(spark, texts)), "line_scores"
    )
    assert good_context_scores[1] > 0.5 > junk_context_scores[1]


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = column(model.transform(documents(spark, EDGE_CASE_TEXTS)), "score")
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_non_empty_texts_pass_without_usable_training_data(spark):
    docs = documents(spark, ["Two\nlines", "Another", None])
    labels = table(
        spark, LABELS_SCHEMA, [(0, 0), (1, None), (1, 7), (2, 0), (None, 0), (9, 0)]
    )
    assert column(
        QualityModel.fit(docs, labels, max_lines=1).transform(docs), "score"
    ) == [0.5, 0.5, 0]
