"""Check the physical plan properties that jobs need to scale to large tables."""

import re
import uuid

import pytest

from cohortkit.operators.correlation import correlation_matrix
from cohortkit.operators.joins import fits_broadcast
from cohortkit.operators.preparation import Preprocessor
from cohortkit.operators.records import KeyedTable
from cohortkit.plans import (
    admissions,
    exploration,
    preparing,
    reports,
    screening,
    sites,
    uploads,
    validation,
)
from cohortkit.sources.delimited import read_lines
from cohortkit.sources.tables import (
    read_patients,
    read_registry_stream,
    read_registry_table,
)
from tests.awkward_tables import write_table

JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df, mode="simple"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def count_spark_jobs(spark, action):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def test_job_count_does_not_grow_with_column_count(spark):
    def prepare_and_correlate(width):
        numeric_exprs = [f"id % {i + 2} AS n{i}" for i in range(width)]
        string_exprs = [f"CAST(id % {i + 2} AS STRING) AS t{i}" for i in range(width)]
        df = spark.range(100).selectExpr(*numeric_exprs, *string_exprs)
        correlation_matrix(
            Preprocessor(standardize=df.columns).fit(df).transform(df), df.columns
        )

    narrow_jobs, wide_jobs = (
        count_spark_jobs(spark, lambda: prepare_and_correlate(width))
        for width in (1, 10)
    )
    assert 0 < wide_jobs <= narrow_jobs


def test_report_prunes_columns_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(reports.rate_by_age_band(spark, small_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "age:int,trestbps:int,chol:int,num:int"
    ]
    assert plan.count("Exchange") == 1


def test_preprocessing_transform_has_no_shuffle_join_or_udf(spark, small_dir, plan_of):
    assert not re.search(
        "Exchange|Join|Python|Arrow|UDF",
        plan_of(preparing.prepare_patients(spark, small_dir)),
    )


def test_preview_pushes_id_filter_down_to_parquet(spark, small_dir, plan_of):
    assert re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(id,",
        plan_of(preparing.view_preview(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [sites.adjusted_site_rates, exploration.outcome_rate_by_factor]
)
def test_reused_aggregates_scan_source_once(spark, small_dir, plan_of, job):
    assert plan_of(job(spark, small_dir)).count("FileScan") == 1


def test_top_ten_per_site_uses_partial_window_group_limit(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(sites.top_cholesterol_by_site(spark, small_dir)),
    )


def test_patients_are_broadcast_only_if_measured_size_is_below_threshold(
    spark, small_dir, plan_of, configure
):
    assert "BroadcastHashJoin" in plan_of(screening.confusion_matrix(spark, small_dir))
    # The compressed file is below this threshold, so Spark's size estimate would still allow a broadcast.
    configure({"spark.sql.autoBroadcastJoinThreshold": "60k"})
    assert "Broadcast" not in plan_of(screening.confusion_matrix(spark, small_dir))


def test_codegen_method_size_stays_below_jit_limit(
    spark, small_dir, plan_of, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines = read_registry_table(spark, small_dir, "upload_lines")
    for df in (
        uploads.classify_lines(lines),
        preparing.prepare_patients(spark, small_dir),
    ):
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert sizes and max(map(int, sizes)) < JIT_LIMIT


def test_stream_deduplicates_resent_records_before_shuffle(spark, tmp_path):
    write_table(tmp_path, "admissions", [{"record_id": min(i, 9)} for i in range(5000)])
    records = admissions.deduplicate_records(
        read_registry_stream(spark, str(tmp_path), "admissions")
    )
    writer = records.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert (
        state["numRowsUpdated"],
        state["customMetrics"]["numDroppedDuplicateRows"],
    ) == (10, 0)


def test_csv_files_are_parsed_in_scan_stage(spark, tmp_path, plan_of, as_if_large):
    (tmp_path / "a.csv").write_text("header\nline\n")
    plan = plan_of(uploads.classify_lines(read_lines(spark, str(tmp_path))))
    assert re.findall(r"FileScan \w+", plan) == ["FileScan text"] and not re.search(
        "Exchange|Join|Sort", plan
    )


def test_scan_count_does_not_grow_with_fold_count(spark, small_dir, tmp_path):
    patients = read_patients(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scan_counts = []
    for num_folds in (2, 7):
        rows_read.value = 0
        validation.validate_across_sites(
            patients.mapInArrow(count_rows, patients.schema), str(tmp_path), num_folds
        )
        scan_counts.append(rows_read.value / patients.count())
    assert scan_counts == [5, 5]


def test_broadcast_check_avoids_full_scan_of_large_lookup(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert not fits_broadcast(
        spark.range(0, 10**12, 1, 1_000).filter(
            "IF(id < 10000, true, raise_error('too far'))"
        )
    )


def test_keyed_table_prunes_buckets_and_does_not_shuffle_compacted_rows(
    spark, tmp_path, plan_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    keyed = KeyedTable.of_latest(
        spark, f"{tmp_path}/it's 100% kept", ["id"], ["version"]
    )
    keyed.replace(spark.range(50_000).selectExpr("id", "0 AS version"))
    keyed.merge(
        spark.range(0, 60_000, 100).selectExpr("nullif(id, 0) AS id", "1 AS version")
    )

    def count_bucketed_joins(df):
        left_sides = re.findall(
            r"SortMergeJoin(.*?FileScan[^\n]*)", plan_of(df), re.DOTALL
        )
        bucketed_sides = [side for side in left_sides if "Bucketed: true" in side]
        assert bucketed_sides and not any("Exchange" in side for side in bucketed_sides)
        return len(bucketed_sides)

    assert count_bucketed_joins(keyed.read()) == 2
    assert count_bucketed_joins(keyed.rows_for(spark.range(20_000).distinct())) == 1
    assert "SelectedBucketsCount: 1 out of 8" in plan_of(
        keyed.rows_for(spark.range(7, 8))
    )
    merged = sorted(keyed.read().collect(), key=str)
    keyed.settle()
    assert (
        "Join" not in plan_of(keyed.read())
        and sorted(keyed.read().collect(), key=str) == merged
    )
    assert (len(merged), sum(row.version for row in merged)) == (50_101, 600)
    assert sorted(keyed.rows_for(spark.range(99, 101)).collect()) == [(99, 0), (100, 1)]
    assert all(entry.isTemporary for entry in spark.catalog.listTables())
