"""Run one corpus job on a folder of Parquet tables, and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cohortkit.llm import jobs
from cohortkit.runtime import scratch_space
from cohortkit.session import build_session
from cohortkit.sources.store import output_path, store

JOBS = {
    "main-text": jobs.page_main_texts,
    "quality": jobs.document_quality,
    "secrets": jobs.document_secrets,
    "near-duplicates": jobs.near_duplicate_classes,
    "fingerprints": jobs.document_fingerprints,
    "contamination": jobs.document_contamination,
    "chats": jobs.conversation_chats,
    "mix": jobs.source_mix,
    "token-counts": jobs.document_token_counts,
    "token-files": jobs.document_token_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortkit.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument("data_dir")
        subparser.add_argument("output_folder", type=output_path)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    job_kwargs = (
        {"folder": f"{args.output_folder}/tokens"}
        if job is jobs.document_token_files
        else {}
    )
    with scratch_space(spark):
        result_df = store(job(spark, args.data_dir, **job_kwargs), args.output_folder)
    print(f"{result_df.count()} rows are in {args.output_folder}")


if __name__ == "__main__":
    main()
