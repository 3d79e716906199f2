"""Tests for ingesting files from disk. All lines are synthetic, and some are intentionally malformed."""

import pytest

from cohortkit import cli
from cohortkit.plans import (
    exploration_sql,
    preparing_sql,
    reports_sql,
    study,
    uploads,
    uploads_sql,
)
from cohortkit.sources.delimited import with_line_numbers, parse_lines, read_lines
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import read_table, read_registry_table
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, column, read_csv_files, run_sql, table


@pytest.fixture(scope="module")
def csv_folder(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("uploads")
    for name, text in read_csv_files(small_dir).items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's defaults for file open cost and concurrent output writers."""
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


@pytest.fixture(scope="module")
def small_uploads(tmp_path_factory):
    folder = tmp_path_factory.mktemp("small_uploads")
    for i in range(300):
        (folder / f"site {i}").mkdir()
        (folder / f"site {i}" / "upload.csv").write_text(f"header\n{i}{',' * 15}")
    return str(folder)


def test_listing_many_directories_uses_bounded_task_count(plain_session, small_uploads):
    sc = plain_session.sparkContext
    tracker = plain_session.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", small_uploads)
    try:
        assert len(read_lines(plain_session, small_uploads).collect()) == 600
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(small_uploads))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks <= 4 * sc.defaultParallelism


def test_small_uploads_are_coalesced_into_few_output_files(
    plain_session, small_uploads, tmp_path
):
    result = uploads.load_folder(plain_session, small_uploads, str(tmp_path))
    assert sorted(column(result.patients, "id")) == list(range(300))
    assert (
        0
        < len(list(tmp_path.glob("*/verdict=loaded/part-*")))
        <= plain_session.sparkContext.defaultParallelism + 1
    )


def test_load_respects_and_preserves_session_config(
    plain_session, small_uploads, tmp_path
):
    plain_session.conf.set("spark.sql.files.openCostInBytes", "4m")
    original_conf = plain_session.conf.getAll
    uploads.load_folder(plain_session, small_uploads, str(tmp_path))
    assert (
        len(list(tmp_path.glob("*/verdict=loaded/part-*"))) == 10
        and plain_session.conf.getAll == original_conf
    )


@pytest.mark.parametrize("line_end", [None, "\r\n"])
def test_lines_are_numbered_per_file_across_partitions(
    spark, tmp_path, as_if_large, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "499",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    (tmp_path / "site b").mkdir()
    (tmp_path / "long.csv").write_bytes(
        (line_end or "\n").join(map(str, range(1, 3001))).encode()
    )
    (tmp_path / "site b" / "short.csv").write_bytes(b"1\r\n2\r\n3")
    (tmp_path / "empty.csv").touch()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    lines_df = read_lines(spark, str(tmp_path), line_end)
    numbered_lines = with_line_numbers(lines_df, lines_df).collect()
    assert len(numbered_lines) == 3003 and all(
        row.line == str(row.line_no) for row in numbered_lines
    )


def test_skips_one_header_per_file_and_preserves_line_numbers_across_splits(
    spark, tmp_path, as_if_large, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    (tmp_path / "in").mkdir()
    for name, num_lines in [("long.csv", 1_000), ("short.csv", 3), ("shorter.csv", 2)]:
        lines = [
            "damaged" if line_no % 400 == 0 else f"{line_no}{',' * 15}"
            for line_no in range(1, num_lines + 1)
        ]
        (tmp_path / "in" / name).write_text("\n".join(lines))
    result = uploads.load_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(column(result.patients, "id")) == sorted(
        [2, 2, 3, *set(range(2, 1_001)) - {400, 800}]
    )
    rejected = sorted(
        (row.file_id.split("/")[-1], row.line_no) for row in result.quarantine.collect()
    )
    assert rejected == [("long.csv", 400), ("long.csv", 800)]


def test_parse_lines_assigns_first_matching_verdict(spark):
    expected_verdicts = {
        "n,text,x": "skipped",
        "": "skipped",
        '+1,"a, b",.5e1': "loaded",
        '"",,"2"': "loaded",
        "1,a": "bad_shape",
        '1,a"b,2': "bad_shape",
        " 1,a,2": "bad_value",
        "2147483648,a,2": "bad_value",
        "1,a,NaN": "bad_value",
    }
    parsed_df = parse_lines(
        table(spark, "line_no int, line string", list(enumerate(expected_verdicts, 1))),
        "n int, text string, x double",
    )
    assert dict(parsed_df.select("line", "verdict").collect()) == expected_verdicts
    loaded_rows = (
        parsed_df.filter("verdict = 'loaded'").select("n", "text", "x").collect()
    )
    assert list(map(tuple, loaded_rows)) == [(1, "a, b", 5.0), (None, None, 2.0)]


def test_loading_edge_case_lines_matches_reference_sql(spark, awkward_dir, tmp_path):
    result = uploads.load_lines(
        read_registry_table(spark, awkward_dir, "upload_lines"), str(tmp_path)
    )
    assert_matches_sql(result.patients, awkward_dir, uploads_sql.LOADED_PATIENTS)


def test_load_folder_quarantines_invalid_lines_with_file_and_line_number(
    spark, small_dir, csv_folder, tmp_path
):
    result = uploads.load_folder(spark, csv_folder, str(tmp_path))
    assert_matches_sql(result.patients, small_dir, uploads_sql.LOADED_PATIENTS)
    lines = {
        (f"{file_id}.csv", line_no): line
        for file_id, line_no, line in read_registry_table(
            spark, small_dir, "upload_lines"
        ).collect()
    }
    rejected = result.quarantine.collect()
    assert all(
        row.line == lines[row.file_id.split("/")[-1], row.line_no] for row in rejected
    )
    num_skipped = sum(column(uploads.audit_folder(spark, csv_folder), "skipped"))
    assert rejected and result.patients.count() + len(rejected) + num_skipped == len(
        lines
    )


def test_reads_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age;fbs;oldpeak\n63;TRUE;2.3\n;FALSE;0\n")
    assert read_table(spark, str(tmp_path), sep=";").dtypes == [
        ("age", "int"),
        ("fbs", "boolean"),
        ("oldpeak", "double"),
    ]
    explicit_schema_df = read_table(
        spark, str(tmp_path), sep=";", schema="age string, fbs string, oldpeak string"
    )
    assert column(explicit_schema_df, "age") == ["63", None]


def test_study_outputs_match_individual_jobs(spark, small_dir, csv_folder, tmp_path):
    output_dir = f"{tmp_path}/study"
    summary_rows = study.run_study(spark, csv_folder, output_dir).collect()
    loaded_rows = run_sql(small_dir, uploads_sql.LOADED_PATIENTS).to_pylist()
    write_table(tmp_path, "patients", loaded_rows)
    reports_by_module = {
        preparing_sql: ["missing_value_profile"],
        exploration_sql: [
            "measure_histograms",
            "measure_densities",
            "correlation_matrix",
        ],
        reports_sql: study.COHORT_REPORTS,
    }
    for module, names in reports_by_module.items():
        for name in names:
            assert_matches_sql(
                StoredTable(spark, f"{output_dir}/{name}").read(),
                tmp_path,
                getattr(module, name.upper()),
            )

    def get_section(name):
        return {
            row.item: row.score if row.figure is None else row.figure
            for row in summary_rows
            if row.section == name
        }

    assert (
        get_section("load")["loaded"]
        == len(loaded_rows)
        == spark.table("prepared_patients").count()
    )
    assert [
        len(get_section(name))
        for name in ["load", "missing", "correlation", "age", "cholesterol", "model"]
    ] == [
        2,
        14,
        12,
        5,
        5,
        6,
    ]
    assert get_section("correlation")["num"] == 1 and sum(
        get_section("importance").values()
    ) == pytest.approx(1)
    assert all(
        score >= 0.65
        for name, score in get_section("model").items()
        if "multiclass" not in name
    )
    assert StoredTable(
        spark, f"{output_dir}/predictions"
    ).read().count() == pytest.approx(6 * len(loaded_rows) / 5, rel=0.3)


def test_study_without_valid_lines_raises_and_quarantines_input(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;age\n1;50\n")
    with pytest.raises(ValueError, match="No line in .* fits the schema"):
        study.run_study(spark, f"{tmp_path}/a.csv", f"{tmp_path}/study")
    assert column(
        uploads.Load(StoredTable(spark, f"{tmp_path}/study/uploads").read()).quarantine,
        "line",
    ) == ["1;50"]


def test_cli_lists_runs_and_shows_jobs(spark, small_dir, csv_folder, tmp_path, capsys):
    cli.main(["jobs"])
    assert (
        "prevalence_by_sex: How many patients of each sex have the disease."
        in capsys.readouterr().out
    )
    cli.main(["run", "prevalence_by_sex", small_dir, "--output", f"{tmp_path}/result"])
    run_stdout = capsys.readouterr().out
    cli.main(["show", f"{tmp_path}/result"])
    assert "Female" in run_stdout and capsys.readouterr().out == run_stdout
    cli.main(["load", csv_folder, f"{tmp_path}/loaded"])
    assert "asymptomatic" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "prevalence_by_sex", small_dir, "--folder", str(tmp_path)])
