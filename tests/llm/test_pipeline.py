"""Per-stage tests using injected synthetic documents, plus end-to-end pipeline tests."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cohortkit.llm.jobs import read_documents
from cohortkit.llm.token_files import read_token_files
from cohortkit.runtime import staged
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose
from tests.support import column, table

CONFLICTING_COLUMNS = [
    "score",
    "row",
    "document",
    "repeat",
    "hits",
    "contaminated",
    "copies",
    "size",
    "start",
    "_key",
]


@pytest.fixture(scope="module")
def results(spark, small_dir):
    clean_text = generate_prose(300, seed=1)
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    injected_rows = [
        (-9, clean_text),
        (-9, clean_text),
        (-8, clean_text.replace(".", "!", 1)),
        (-7, "SALE!! $$$ " * 80),
        (-6, f"{generate_prose(40, seed=2)} {benchmark_text}"),
        (-5, generate_prose(30_000, seed=3)),
        (None, generate_prose(100, seed=4)),
        *enumerate(EDGE_CASE_TEXTS, 10**12),
    ]
    docs = read_documents(spark, small_dir).unionByName(
        table(spark, "doc_id long, text string", injected_rows), True
    )
    stage_outputs = {
        "input": docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    }
    for (name, stage), previous_name in zip(
        corpus_pipeline.STAGES, ["input", *dict(corpus_pipeline.STAGES)]
    ):
        stage_outputs[name] = staged(
            stage(spark, stage_outputs[previous_name], small_dir)
        )
    return stage_outputs


def test_each_filter_drops_targeted_rows_and_keeps_clean_rows(results):
    def get_injected_ids(stage):
        return column(
            results[stage].filter("doc_id < 0 OR doc_id IS NULL").orderBy("doc_id"),
            "doc_id",
        )

    assert get_injected_ids("quality") == [None, -9, -9, -8, -6, -5]
    assert get_injected_ids("near_duplicates") == [None, -9, -6, -5]
    assert get_injected_ids("decontamination") == [None, -9, -5]


def test_all_stages_except_last_return_subset_of_input_rows(results):
    *dfs, _ = results.values()
    for input_df, output_df in zip(dfs, dfs[1:]):
        assert output_df.dtypes == input_df.dtypes
        assert set(output_df.collect()) < set(input_df.collect())


def test_token_files_contain_every_sampled_copy(results):
    manifest = results["token_files"].orderBy("start").collect()
    doc_ids = [row.doc_id for row in manifest]
    assert doc_ids == column(results["mixing"].orderBy("doc_id"), "doc_id") and len(
        set(doc_ids)
    ) < len(doc_ids)
    assert [row.start for row in manifest] == list(
        accumulate((row.n_tokens for row in manifest[:-1]), initial=0)
    )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    calls = []

    def keep_long_documents(spark, docs, data_dir):
        calls.append("long")
        return docs.filter("n_chars > 500")

    def fail_once(spark, docs, data_dir):
        calls.append("stop")
        if calls.count("stop") == 1:
            raise InterruptedError
        return docs

    stages = [
        ("long", keep_long_documents),
        ("stop", fail_once),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, small_dir, str(tmp_path))
    report = corpus_pipeline.run_with_checkpoints(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert (
        corpus_pipeline.run_with_checkpoints(spark, small_dir, str(tmp_path)).collect()
        == report
    )
    assert calls == ["long", "stop", "stop"]

    lengths = column(read_documents(spark, small_dir), "n_chars")
    n_long = sum(length > 500 for length in lengths)
    assert [row[1:3] for row in report] == [
        (len(lengths), n_long),
        (n_long, n_long),
        (n_long, n_long),
    ]
    assert read_token_files(spark, report[-1].path).count() == n_long
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run_with_checkpoints(spark, medium_dir, str(tmp_path))


def test_handles_empty_input_and_cleans_up_intermediate_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "cohortkit.runtime.shared_folder", lambda spark: f"{tmp_path}/shared"
    )
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    remaining_folders = {
        folder.name.partition("-")[0] for folder in tmp_path.glob("shared/*/*")
    }
    assert remaining_folders == {*dict(corpus_pipeline.STAGES), "tokens"}
