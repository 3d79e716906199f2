"""Tests for the blocks that logistic regression caches in memory and rereads on every training pass."""

import pytest

from cohortkit.operators import logistic
from cohortkit.operators.blocks import decode
from cohortkit.operators.newton import to_training_examples, pack_examples
from cohortkit.plans import explanation, retraining, validation
from cohortkit.runtime import cached
from cohortkit.sources.tables import read_patients
from cohortkit.streaming import intake
from tests.support import assert_same_rows


@pytest.fixture
def cached_bytes_per_patient(spark, medium_dir, monkeypatch):
    """Return a function that measures a job's cached bytes per patient. Raw doubles would take at least 104 bytes."""
    sizes = []

    def measure_and_cache(blocks):
        sizes.append(blocks.selectExpr("sum(length(block))").first()[0])
        return cached(blocks)

    def run(job):
        job(spark, medium_dir)
        return max(sizes) / read_patients(spark, medium_dir).count()

    monkeypatch.setattr(logistic, "cached", measure_and_cache)
    return run


def test_unsorted_keys_are_packed_losslessly_into_few_blocks(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "nullif(id % 3, 0) AS g", "id % 2 AS y", "id % 701 / 7 AS a", "id"
    )
    examples = to_training_examples(df, ["a", "id"], "y", "g")
    blocks = pack_examples(examples).collect()
    assert len(blocks) == 6
    unpacked = [
        (key, *row) for key, block in blocks for row in decode(block)[:-1].T.tolist()
    ]
    assert_same_rows(unpacked, examples.collect())


def test_monthly_retraining_caches_compact_blocks(cached_bytes_per_patient):
    assert cached_bytes_per_patient(retraining.monthly_retraining) < 60


def test_feature_elimination_caches_compact_blocks(cached_bytes_per_patient):
    assert cached_bytes_per_patient(explanation.backward_feature_elimination) < 20


def test_odds_ratios_caches_compact_blocks(cached_bytes_per_patient):
    assert cached_bytes_per_patient(explanation.odds_ratios) < 20


def test_stream_risk_scoring_caches_compact_blocks(cached_bytes_per_patient):
    assert cached_bytes_per_patient(intake.stream_risk_scoring) < 20


def test_cross_site_validation_caches_compact_blocks(cached_bytes_per_patient):
    assert cached_bytes_per_patient(validation.cross_site_validation) < 40
