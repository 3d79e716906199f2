"""Tests for streaming jobs with multiple micro-batches, out-of-order input and failure recovery."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cohortkit.plans import uploads_sql
from cohortkit.plans.uploads import Load, load_folder
from cohortkit.sources.store import VersionedFolder
from cohortkit.sources.tables import read_registry_stream
from cohortkit.streaming import (
    current_patients,
    current_patients_sql,
    intake,
    intake_sql,
    monitors,
    monitors_sql,
)
from cohortkit.streaming.job import default_state_partitions
from tests.awkward_tables import BUILDERS, write_table
from tests.support import assert_matches_sql, assert_same_rows, read_csv_files

STREAMS = [
    (intake.stream_file_ingest, "upload_lines", intake_sql.STREAM_FILE_INGEST),
    (
        monitors.stream_daily_outcome_rate,
        "admissions",
        monitors_sql.STREAM_DAILY_OUTCOME_RATE,
    ),
    (
        monitors.stream_missing_monitor,
        "admissions",
        monitors_sql.STREAM_MISSING_MONITOR,
    ),
    (monitors.stream_measure_drift, "admissions", monitors_sql.STREAM_MEASURE_DRIFT),
    (
        current_patients.stream_latest_admissions,
        "admissions",
        current_patients_sql.STREAM_LATEST_ADMISSIONS,
    ),
    (
        current_patients.stream_risk_combinations,
        "admissions",
        current_patients_sql.STREAM_RISK_COMBINATIONS,
    ),
]


def rows_of(table_name, seed=0):
    return BUILDERS[table_name](random.Random(seed))


def delete_last_commit(job_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        (job_dir / "progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "feed", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_batching_and_replays_do_not_change_result(spark, tmp_path, job, feed, sql):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    rows = rows_of(feed)
    write_table(data_dir, "patients", rows_of("patients"))
    for batch_index in range(3):
        write_table(data_dir, feed, rows[batch_index::3])
        assert_matches_sql(job(spark, str(data_dir), str(job_dir)), data_dir, sql)
        delete_last_commit(job_dir)


def test_new_csv_files_are_ingested_exactly_once(spark, small_dir, tmp_path):
    uploads_dir = tmp_path / "uploads"
    job_dir = tmp_path / "job"
    uploads_dir.mkdir()

    def ingest_available_files():
        return Load(
            intake.ingest_folder(spark, str(uploads_dir), str(job_dir)).catch_up()
        )

    assert ingest_available_files().patients.isEmpty()
    files = read_csv_files(small_dir)
    for names in (list(files)[:1], list(files)[1:-1], list(files)[-1:]):
        for name in names:
            (uploads_dir / name).write_text(files[name], encoding="utf-8")
        stream_result = ingest_available_files()
        delete_last_commit(job_dir)
    assert_matches_sql(stream_result.patients, small_dir, uploads_sql.LOADED_PATIENTS)
    batch_result = load_folder(spark, str(uploads_dir), f"{tmp_path}/at once")
    assert_same_rows(
        stream_result.quarantine.collect(), batch_result.quarantine.collect()
    )


def test_failure_between_table_commits_does_not_apply_updates_twice(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    job_dir = f"{tmp_path}/job"
    rows = rows_of("admissions")
    write_table(tmp_path, "admissions", rows[::2])
    current_patients.stream_risk_combinations(spark, data_dir, job_dir)
    write_table(tmp_path, "admissions", rows[1::2])
    original_commit = VersionedFolder.commit

    def fail_patients_commit(self, manifest):
        if self.path.endswith("/patients"):
            raise OSError("stopped")
        original_commit(self, manifest)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedFolder, "commit", fail_patients_commit)
        current_patients.stream_risk_combinations(spark, data_dir, job_dir)
    resumed_df = current_patients.stream_risk_combinations(spark, data_dir, job_dir)
    assert_matches_sql(
        resumed_df, data_dir, current_patients_sql.STREAM_RISK_COMBINATIONS
    )


def test_small_batch_writes_one_file_despite_many_shuffle_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "200"})
    write_table(tmp_path, "admissions", rows_of("admissions"))
    current_patients.stream_risk_combinations(spark, str(tmp_path), f"{tmp_path}/job")
    assert len(list((tmp_path / "job" / "patients").rglob("*.parquet"))) == 1


def test_resumed_stream_scores_with_original_model(spark, tmp_path, as_if_large):
    rows = rows_of("admissions")
    for name, initial_rows in [("whole", rows), ("resumed", rows[:300])]:
        write_table(tmp_path / name, "patients", rows_of("patients"))
        write_table(tmp_path / name, "admissions", initial_rows)
    intake.stream_risk_scoring(spark, f"{tmp_path}/resumed", f"{tmp_path}/job")
    delete_last_commit(tmp_path / "job")
    write_table(
        tmp_path / "resumed",
        "patients",
        [{**row, "id": -row["id"], "num": 0} for row in rows_of("patients", 1)],
    )
    write_table(tmp_path / "resumed", "admissions", rows[300:])
    resumed_df = intake.stream_risk_scoring(
        spark, f"{tmp_path}/resumed", f"{tmp_path}/job"
    )
    assert_same_rows(
        resumed_df.collect(),
        intake.stream_risk_scoring(spark, f"{tmp_path}/whole").collect(),
    )


def test_missing_source_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_registry_stream(spark, str(tmp_path), "admissions")


def test_running_stream_processes_new_files_without_leaking_session_config(
    spark, tmp_path
):
    rows = rows_of("admissions")
    (tmp_path / "admissions.parquet").mkdir()
    job = monitors.track_daily_rate(
        read_registry_stream(spark, str(tmp_path), "admissions"), f"{tmp_path}/job"
    )
    query = job.start(interval="100 milliseconds")
    try:
        assert job.result().isEmpty()
        for batch_rows in (rows[:100], rows[100:]):
            write_table(tmp_path, "admissions", batch_rows)
            query.processAllAvailable()
        assert_matches_sql(
            job.result(), tmp_path, monitors_sql.STREAM_DAILY_OUTCOME_RATE
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("master", "cores", "setting", "partitions"),
    [
        ("yarn", 2, None, 200),
        ("yarn", 900, None, 900),
        ("yarn", 2, "30", 30),
        ("local[2]", 2, None, 2),
    ],
)
def test_cluster_state_partitions_are_not_limited_by_initial_cores(
    master, cores, setting, partitions
):
    sc = SimpleNamespace(master=master, defaultParallelism=cores)
    session = SimpleNamespace(
        sparkContext=sc, conf=SimpleNamespace(get=lambda key, default: setting)
    )
    assert default_state_partitions(session) == partitions


def test_state_partition_count_is_configurable(spark, small_dir, tmp_path):
    monitors.track_daily_rate(
        read_registry_stream(spark, small_dir, "admissions"), str(tmp_path)
    ).catch_up(state_partitions=3)
    assert sorted(
        path.name for path in (tmp_path / "progress" / "state" / "0").glob("[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
