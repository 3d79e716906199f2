"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last returns rows from its input with all columns unchanged, regardless of column names.
Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import jobs
from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.jaccard_join import JaccardJoin
from cohortkit.llm.mixing import document_sizes, word_count
from cohortkit.runtime import (
    qualify_path,
    new_scratch_path,
    scratch_space,
    create_small_dataframe,
)
from cohortkit.session import build_session
from cohortkit.sources.store import VersionedFolder
from cohortkit.sources.tables import read_registry_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by a classifier trained on ``labels``. Null, empty and blank texts are dropped."""
    return jobs.fit_quality_model(
        docs, read_registry_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping exactly one row with the lowest ``doc_id`` per cluster."""
    return JaccardJoin().deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more comes from ``benchmark``. Texts without words stay."""
    return drop_contaminated(docs, read_registry_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Copies keep the original ID."""
    return jobs.plan_mix(document_sizes(docs, word_count("text"))).take(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token files (in the shared folder by default) and return a per-row manifest."""
    return jobs.export_tokens(docs, folder)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        _write_stage(stage, docs, sf_dir, path, token_folder)
        docs = spark.read.parquet(path)
    return docs


def run_with_checkpoints(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``folder`` and resume after the last completed stage.

    Returns one row per ``stage`` with ``rows_in``, ``rows_out`` and ``path``. Each stage's output is
    stored as Parquet in ``<path>/rows``, and the last stage's path also contains the token files.
    A checkpoint folder is tied to one input, which must not change between attempts; a different
    ``data_dir`` raises ``ValueError``.
    """
    store = VersionedFolder(spark, folder)
    source = qualify_path(spark, data_dir)
    checkpoint = store.latest() or {"source": source, "parts": {}}
    if checkpoint.get("source") != source:
        raise ValueError(f"{folder} holds the results of another input than {source}.")

    docs = jobs.read_documents(spark, data_dir)
    report = []
    for name, stage in STAGES:
        part = checkpoint["parts"].get(name) or store.new_part()
        path = store.path_of(part)
        if name not in checkpoint["parts"]:
            _write_stage(stage, docs, data_dir, f"{path}/rows", token_folder=path)
            checkpoint["parts"][name] = part
            store.commit(checkpoint)
        output_df = spark.read.parquet(f"{path}/rows")
        report.append((name, docs.count(), output_df.count(), path))
        docs = output_df
    return create_small_dataframe(
        spark, report, "stage string, rows_in long, rows_out long, path string"
    )


def _write_stage(
    stage: Callable[..., DataFrame],
    docs: DataFrame,
    data_dir: str,
    path: str,
    token_folder: str | None,
) -> None:
    """Write a stage's output to ``path``, then delete its intermediate tables to free space for the next stage."""
    stage_kwargs = {"folder": token_folder} if stage is write_tokens else {}
    with scratch_space(docs.sparkSession):
        stage(docs.sparkSession, docs, data_dir, **stage_kwargs).write.parquet(path)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files. Run it again to resume."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_folder")
    args = parser.parse_args(arguments)
    run_with_checkpoints(
        build_session(args.master), args.data_dir, args.output_folder
    ).show(truncate=False)


if __name__ == "__main__":
    main()
