import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cohortkit.operators.records import KeyedTable
from cohortkit.plans import admissions, admissions_sql
from cohortkit.runtime import (
    run_concurrently,
    new_scratch_path,
    scratch_space,
    shared_folder,
    staged,
)
from cohortkit.sources.store import StoredTable, VersionedFolder
from cohortkit.sources.tables import read_admissions, read_patients
from tests.support import assert_matches_sql, assert_same_rows, column, table


def fake_session(master, conf_value):
    sc = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    return SimpleNamespace(
        sparkContext=sc, conf=SimpleNamespace(get=lambda key, default: conf_value)
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert new_scratch_path(fake_session("yarn", "hdfs:///shared/"), "job").startswith(
        "hdfs:///shared/app/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_session("yarn", None))


def staged_file(spark):
    return Path(urlparse(staged(spark.range(1)).inputFiles()[0]).path)


def test_scratch_space_cleans_up_only_its_own_staged_files(spark):
    retained_files = [staged_file(spark)]
    with pytest.raises(InterruptedError), scratch_space(spark), ThreadPoolExecutor(
        1
    ) as other_job_pool:
        scoped_files = run_concurrently(spark, [lambda: staged_file(spark)])
        with scratch_space(spark):
            nested_file = staged_file(spark)
        scoped_files.append(staged_file(spark))
        retained_files.append(other_job_pool.submit(staged_file, spark).result())
        assert not nested_file.exists() and all(map(Path.exists, scoped_files))
        raise InterruptedError
    retained_files.append(staged_file(spark))
    assert all(map(Path.exists, retained_files)) and not any(
        map(Path.exists, scoped_files)
    )


def test_rejects_table_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="must not have"):
        StoredTable(spark, f"{tmp_path}/results [1]")


def test_latest_version_is_found_after_each_commit(spark, tmp_path):
    folder = VersionedFolder(spark, f"{tmp_path}/new")
    assert folder.latest() is None and folder.parts() == []
    for version in range(18):
        folder.commit({"number": version})
        assert VersionedFolder(spark, folder.path).latest() == {"number": version}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    stored_table = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        stored_table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert sorted(column(stored_table.read(), "id")) == [0, 1, 2]
    assert column(stored_table.replace(spark.range(1)).read(), "id") == [0]
    assert len(stored_table.unused_parts()) == 2 and (tmp_path / "notes.txt").exists()


def test_retires_only_superseded_parts_written_by_current_process(spark, tmp_path):
    other_run_part = tmp_path / f"data-{'0' * 32}"
    other_run_part.mkdir()
    stored_table = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    (superseded_part,) = stored_table.parts()
    (current_part,) = stored_table.replace(spark.range(1)).parts()
    assert stored_table.retire_unused() == [
        superseded_part.path
    ] and stored_table.unused_parts() == [str(other_run_part)]
    assert column(spark.read.parquet(current_part.path), "id") == [0]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    for batch_id in (0, 1, 1):
        stored_table.append(spark.range(2), batch_id)
    stored_table.replace(stored_table.read()).append(spark.range(2), 1)
    assert stored_table.read().count() == 4
    with pytest.raises(ValueError, match="do not fit"):
        stored_table.append(spark.range(1).toDF("other"))


def test_merging_small_batch_does_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortkit.sources.store.MANY_PARTS", 4)
    keyed_table = KeyedTable.of_sums(spark, str(tmp_path), ["k"], ["n"])
    keyed_table.merge(spark.range(20_000).selectExpr("nullif(id, 0) AS k", "1L AS n"))
    base_files = set(keyed_table.read().inputFiles())
    batch_df = table(spark, "k bigint, n bigint", [(None, 1), (1, 1), (-1, 1)])
    for num_merges in (1, 2, 3):
        keyed_table.merge(batch_df)
        assert dict(keyed_table.rows_for(batch_df).collect()) == {
            None: 1 + num_merges,
            1: 1 + num_merges,
            -1: num_merges,
        }
        assert tuple(keyed_table.read().selectExpr("count(*)", "sum(n)").first()) == (
            20_001,
            20_000 + 3 * num_merges,
        )
        assert base_files <= set(keyed_table.read().inputFiles())
    assert len(keyed_table.stored.read_parts()) == 2
    keyed_table.compact()
    assert (
        len(keyed_table.stored.read_parts()) == 1
        and keyed_table.read().count() == 20_001
    )


def test_patient_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    patients_df = read_patients(spark, awkward_dir)
    admissions_df = read_admissions(spark, awkward_dir)
    batches = [
        admissions_df.filter(f"pmod(hash(record_id), 4) = {bucket}")
        for bucket in random.Random(0).sample(range(4), 4)
    ]
    admissions.merge_into_patients(patients_df, batches[:2], str(tmp_path))
    merged_df = admissions.merge_into_patients(
        patients_df, batches[::-1], str(tmp_path)
    )
    assert_matches_sql(
        merged_df.drop("recorded_at"), awkward_dir, admissions_sql.UPSERT_PATIENTS
    )


def test_records_are_stored_once_unchanged_and_partitioned_by_validity(
    spark, awkward_dir, tmp_path
):
    admissions_df = read_admissions(spark, awkward_dir)
    stored_df = admissions.validate_and_store_records(admissions_df, str(tmp_path))
    assert_same_rows(
        stored_df.select(*admissions_df.columns).collect(),
        admissions_df.distinct().collect(),
    )
    assert {path.split("/")[-2] for path in stored_df.inputFiles()} == {
        "accepted=true",
        "accepted=false",
    }


def test_bucket_count_scales_with_row_count_for_compressible_data(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("cohortkit.operators.records.BUCKET_ROWS", 100)
    keyed_table = KeyedTable.of_sums(spark, str(tmp_path), ["k"], ["n"])
    keyed_table.replace(spark.range(1_000).selectExpr("id AS k", "1L AS n"))
    assert [part.buckets.count for part in keyed_table.stored.parts()] == [10]
    keyed_table.merge(spark.range(500, 2_000).selectExpr("id AS k", "1L AS n"))
    keyed_table.settle()
    assert [part.buckets.count for part in keyed_table.stored.parts()] == [25]
    assert dict(keyed_table.read().collect()) == {
        key: 1 + (500 <= key < 1_000) for key in range(2_000)
    }
