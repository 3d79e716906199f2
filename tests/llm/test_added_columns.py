"""Edge-case contract tests for all operators that add columns."""

import pytest
from pyspark.sql.functions import col, lit

from cohortkit.llm import jobs
from cohortkit.llm.decontamination import find_contamination
from cohortkit.llm.fingerprints import fingerprint
from cohortkit.llm.main_text import extract_main_text
from cohortkit.llm.quality import QualityModel
from cohortkit.llm.secret_scan import scan_secrets
from cohortkit.llm.token_counts import count_tokens
from tests.llm.samples import get_physical_plan
from tests.support import table

TEXT_COLUMN = "the.text"


def contamination(docs):
    return find_contamination(
        docs,
        table(docs.sparkSession, "item_id long, text string", [(1, "a b")]),
        text=TEXT_COLUMN,
    )


def quality(docs):
    labels = table(docs.sparkSession, "doc_id long, quality int", [(1, 1)])
    return QualityModel.fit(docs, labels, text=TEXT_COLUMN).transform(docs, TEXT_COLUMN)


OPERATORS = {
    "fingerprint": lambda docs: fingerprint(docs, TEXT_COLUMN),
    "secrets": lambda docs: scan_secrets(
        docs, jobs.SECRET_SCAN_RANKS_FILE, text=TEXT_COLUMN
    ),
    "n_tokens": lambda docs: count_tokens(docs, jobs.COUNTING_TOKENIZER, TEXT_COLUMN),
    "score": quality,
    "n_hit": contamination,
    "text": lambda docs: extract_main_text(docs, html=TEXT_COLUMN),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_handles_edge_case_rows_and_column_name_conflicts(spark, added):
    rows = [
        (1, b"a b c"),
        (1, b"a b c"),
        (None, None),
        (2, b""),
        (3, b"not \xff UTF-8"),
    ]
    docs = table(spark, "doc_id long, bytes binary", rows).select(
        "doc_id", col("bytes").cast("string").alias(TEXT_COLUMN)
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in (added.upper(), "fields", "_fields", "hits")}
    )

    result = OPERATORS[added](docs)
    actual = result.collect()
    assert [row.doc_id for row in actual] == [1, 1, None, 2, 3]
    assert [name.lower() for name in result.columns].count(added) == 1
    assert {(row.fields, row._fields, row.hits) for row in actual} == {("mine",) * 3}
    values = [row[0] for row in result.select(added).collect()]
    assert values[0] == values[1] and values[2] == values[3]
    assert None not in values and "mine" not in values
    assert "Exchange" not in get_physical_plan(result)

    empty_result = OPERATORS[added](docs.limit(0))
    assert (empty_result.count(), empty_result.columns) == (0, result.columns)


def test_filter_on_result_does_not_evaluate_udf_twice(spark, small_dir):
    token_counts_df = count_tokens(
        jobs.read_documents(spark, small_dir), jobs.COUNTING_TOKENIZER
    )
    assert (
        get_physical_plan(token_counts_df.filter("n_tokens > 10")).count(
            "ArrowEvalPython"
        )
        == 1
    )
