"""Tests for shuffle size and for preservation of edge-case rows. All test data is synthetic."""

import math
import uuid
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, length, xxhash64

from cohortkit.functions.values import hash_key
from cohortkit.operators import evaluation
from cohortkit.operators.abbreviations import DictionaryEncoding
from cohortkit.operators.ordering import SLICE
from cohortkit.operators.records import with_rule_violations
from cohortkit.plans import admissions, screening, screening_sql
from cohortkit.registry import ADMISSION_RULES
from cohortkit.sources.tables import read_admissions, read_patients, read_registry_table
from tests.awkward_tables import MISSING_VALUES, EDGE_CASE_TEXTS, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    pairwise_auc,
    table,
)


@pytest.fixture
def probe_all_texts(monkeypatch):
    monkeypatch.setattr("cohortkit.operators.abbreviations.PROBE_SHARE", 1.0)


def measure_shuffle(spark, action):
    """Run an action and return its shuffle metrics: bytes ``written``, bytes ``read`` and ``rows`` written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In long-running sessions, Spark evicts skipped stages from the status store.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                written=stage.shuffleWriteBytes(), read=stage.shuffleReadBytes()
            )
            metrics.update(rows=stage.shuffleWriteRecords())
    return metrics


def test_validate_and_store_shuffles_less_than_drop_duplicates(
    spark, medium_dir, tmp_path
):
    admissions_df = read_admissions(spark, medium_dir)
    baseline = measure_shuffle(
        spark, admissions_df.dropDuplicates(["record_id"]).toArrow
    )
    actual = measure_shuffle(
        spark,
        lambda: admissions.validate_and_store_records(admissions_df, str(tmp_path)),
    )
    assert 0 < actual["written"] < 0.9 * baseline["written"]


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path,
        "admissions",
        [{"record_id": min(n, 9), "sex": "Male"} for n in range(5000)],
        files=3,
    )
    admissions_df = read_admissions(spark, str(tmp_path))
    assert (
        10
        <= measure_shuffle(
            spark,
            lambda: admissions.validate_and_store_records(
                admissions_df, f"{tmp_path}/out"
            ),
        )["rows"]
        < 20
    )


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_deduplication_keeps_one_intact_row_per_key_including_null(
    spark, tmp_path, count
):
    strings = [None, "Male", *EDGE_CASE_TEXTS]
    rows = [
        {
            "record_id": n % 1000 or None,
            "id": n % 7 or None,
            "sex": strings[n % len(strings)],
            "cp": f"rare {n}",
        }
        for n in range(count)
    ]
    write_table(tmp_path, "admissions", rows)
    admissions_df = read_admissions(spark, str(tmp_path))
    validated_df = with_rule_violations(admissions_df, ADMISSION_RULES)
    stored_df = admissions.validate_and_store_records(admissions_df, f"{tmp_path}/out")
    assert stored_df.dtypes == validated_df.dtypes and set(stored_df.collect()) <= set(
        validated_df.collect()
    )
    assert_same_rows(
        stored_df.select("record_id").collect(),
        admissions_df.select("record_id").distinct().collect(),
    )


def test_validate_and_store_does_not_shuffle_frequent_strings(
    spark, medium_dir, tmp_path
):
    sample_df = read_admissions(spark, medium_dir)
    rekeyed_dfs = [
        sample_df.withColumn("record_id", 10 * sample_df.record_id + offset)
        for offset in range(10)
    ]
    admissions_df = reduce(DataFrame.union, rekeyed_dfs)
    unencoded = measure_shuffle(
        spark, admissions.deduplicate_records(admissions_df, keeps_text=True).toArrow
    )
    encoded = measure_shuffle(
        spark,
        lambda: admissions.validate_and_store_records(admissions_df, str(tmp_path)),
    )
    assert 0 < encoded["written"] < 0.8 * unencoded["written"]


@pytest.mark.parametrize(
    "text_hash",
    [xxhash64, lambda text, *_: length(text)],
    ids=["distinct", "colliding"],
)
def test_dictionary_encoding_round_trip_preserves_bytes(
    spark, probe_all_texts, monkeypatch, text_hash
):
    monkeypatch.setattr(F, "xxhash64", text_hash)
    # The last two values are intentionally invalid UTF-8.
    byte_values = [
        None,
        *(text.encode() for text in ["male", "Male", "\ufffd", *EDGE_CASE_TEXTS]),
        b"\xff",
        b"\xfe",
    ]
    df = table(spark, "bytes binary", byte_values).selectExpr(
        "string(bytes) AS `a.b c`", "bytes", "'' AS empty"
    )
    encoding = DictionaryEncoding(df, df.columns)
    decoded_df = encoding.restore(encoding.shorten(df))
    assert decoded_df.dtypes == df.dtypes
    actual = decoded_df.selectExpr("binary(`a.b c`)", "bytes", "empty").collect()
    assert_same_rows(actual, [(value, value, "") for value in byte_values])


def test_dictionary_encoding_respects_max_codes_and_skips_long_strings(
    spark, probe_all_texts, monkeypatch
):
    monkeypatch.setattr("cohortkit.operators.abbreviations.MAX_CODES", 2)
    df = table(spark, "text string", [*["long" * 100] * 4, *"aaabbc"])
    assert set(column(DictionaryEncoding(df, ["text"]).shorten(df), "text")) == {
        None,
        "long" * 100,
        "c",
    }


def test_longer_site_names_do_not_increase_patient_shuffle_size(spark, as_if_large):
    def measure_shuffle_bytes(name_length):
        site_expr = (
            f"left(sha2(string(pmod(hash(id, 1), 200)), 256), {name_length}) AS dataset"
        )
        patients_df = spark.range(100_000).selectExpr(
            "id", "int(id % 5) AS num", site_expr
        )
        return measure_shuffle(
            spark,
            screening.with_diagnosis(spark.range(100), patients_df, "dataset").toArrow,
        )["written"]

    assert 0 < measure_shuffle_bytes(64) < 1.1 * measure_shuffle_bytes(6)


def test_diagnosis_join_handles_edge_case_sites_and_duplicate_patients(
    spark, tmp_path, as_if_large, probe_all_texts
):
    sites = [None, "Site", "site", *EDGE_CASE_TEXTS]
    patients = [
        {"id": n % 90 or None, "dataset": sites[n % len(sites)], "num": n % 3 * 2}
        for n in range(120)
    ]
    write_table(
        tmp_path,
        "patients",
        [*patients, *patients[:9], {"id": 95, "dataset": "undiagnosed"}],
        files=2,
    )
    write_table(
        tmp_path,
        "screenings",
        [{"id": n % 99 or None, "tool": "a", "score": n % 7 / 2} for n in range(400)],
    )
    assert_matches_sql(
        screening.auc_by_site(spark, str(tmp_path)), tmp_path, screening_sql.AUC_BY_SITE
    )
    screenings_df = read_registry_table(spark, tmp_path, "screenings")
    empty_patients_df = read_patients(spark, tmp_path).limit(0)
    assert screening.with_diagnosis(
        screenings_df, empty_patients_df, "dataset"
    ).isEmpty()


def test_auc_shuffles_and_reads_small_groups_only_twice(spark):
    scored_df = spark.range(20_000).selectExpr(
        "id % 10 AS site", "sin(id) AS score", "id % 3 = 0 AS positive"
    )
    metrics = measure_shuffle(
        spark, lambda: evaluation.roc_auc(scored_df, ["site"]).collect()
    )
    assert 0 < metrics["rows"] < 2.1 * 20_000 and metrics["read"] == metrics["written"]


@pytest.mark.parametrize("most_listed", [1, 1000])
def test_all_large_groups_are_sliced_regardless_of_list_limit(
    spark, as_if_large, monkeypatch, most_listed
):
    monkeypatch.setattr("cohortkit.operators.evaluation._LISTED_GROUPS", most_listed)
    scores_df = spark.range(6_000).selectExpr(
        "IF(id < 5, 9, nullif(id % 2, 0)) AS site", "sin(id) AS score"
    )
    slice_sizes = column(
        evaluation._slice_large_groups(scores_df, ["site"])
        .groupBy("site", SLICE)
        .count(),
        "count",
    )
    assert sum(slice_sizes) == 6_000 and max(slice_sizes) < 1_500


def test_auc_is_exact_for_large_small_and_null_key_groups(spark, as_if_large):
    scores = [
        0.0,
        -0.0,
        0.1,
        0.5,
        3.0,
        2.0**60,
        1e300,
        -1e300,
        5e-324,
        *(n / 7 for n in range(100)),
    ]
    sizes = {(None, "a"): 300, ("a", None): 9, (None, None): 12, ("a", "a"): 250}
    groups = {
        key: [(scores[n % len(scores)], n % 3 == 0) for n in range(size)]
        for key, size in sizes.items()
    }
    invalid_rows = [
        (math.pi, None),
        *((missing_value, True) for missing_value in MISSING_VALUES),
    ]
    rows = [
        (*key, *row)
        for key, valid_rows in groups.items()
        for row in valid_rows + invalid_rows
    ]
    scored_df = table(
        spark, "tool string, site string, score double, positive boolean", rows
    )
    actual = {
        (row.tool, row.site): row.auc
        for row in evaluation.roc_auc(scored_df, ["tool", "site"]).collect()
    }
    assert actual == {
        key: pytest.approx(pairwise_auc(*zip(*valid_rows)), abs=1e-12)
        for key, valid_rows in groups.items()
    }


def test_fractional_scores_are_counted_without_shuffling_hash_keys(spark):
    scored_df = spark.range(20_000).selectExpr(
        "sin(id) AS score", "id % 3 = 0 AS positive"
    )
    hashed_df = scored_df.groupBy("score", hash_key("score")).agg(
        count_if("positive"), count_if(~scored_df.positive)
    )
    counts_df = evaluation._count_by_score(scored_df, [])
    assert (
        0
        < measure_shuffle(spark, counts_df.toArrow)["written"]
        < 0.9 * measure_shuffle(spark, hashed_df.toArrow)["written"]
    )


@pytest.mark.parametrize("data_type", ["double", "float", "bigint", "decimal(4,1)"])
def test_equal_scores_tie_in_any_numeric_type(spark, data_type):
    df = table(
        spark,
        "score double, positive boolean",
        [(0.0, True), (-0.0, False), (1.1, True), (1.1, False)],
    )
    assert evaluation.roc_auc(
        df.withColumn("score", df.score.cast(data_type))
    ).collect() == [(2, 2, 0.5)]
