"""Jobs that run each corpus operator with production settings, given a Spark session and a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from cohortkit.llm.columns import whole_text
from cohortkit.llm.decontamination import find_contamination
from cohortkit.llm.fingerprints import fingerprint
from cohortkit.llm.jaccard_join import JaccardJoin
from cohortkit.llm.main_text import extract_main_text
from cohortkit.llm.mixing import (
    Mix,
    document_sizes,
    assign_round_robin_weights,
    word_count,
)
from cohortkit.llm.quality import QUALITY_THRESHOLD, QualityModel
from cohortkit.llm.quotations import build_chats
from cohortkit.llm.secret_scan import PATTERN_KINDS, scan_secrets
from cohortkit.llm.token_counts import count_tokens
from cohortkit.llm.token_files import read_token_files, write_token_files
from cohortkit.runtime import new_scratch_path
from cohortkit.sources.tables import read_registry_table

logger = logging.getLogger(__name__)

SECRET_SCAN_RANKS_FILE = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry_table(spark, data_dir, "documents")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicates, returning each document's class and link count."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Merkle tree per document, so later versions can be compared without storing the text."""
    return fingerprint(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation in reply order with quotes removed, both as messages and as a single text."""
    return build_chats(read_registry_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored = fit_quality_model(
        docs, read_registry_table(spark, data_dir, "labels")
    ).transform(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model, excluding the labels of the held-out third of the documents."""
    return QualityModel.fit(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes = document_sizes(read_documents(spark, data_dir), word_count("text"))
    assigned = plan_mix(sizes).assign(sizes, key="key")
    return assigned.selectExpr(
        "document.key AS doc_id",
        "document.size",
        "source_size",
        "target",
        "copies * document.size AS taken",
        "copies",
    )


def plan_mix(sizes: DataFrame) -> Mix:
    """Plan a mix the size of the corpus, assigning the weights 5, 2 and 1 to sources round-robin."""
    return Mix.plan(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and a digest of the pattern-matched spans, never the secret values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir), SECRET_SCAN_RANKS_FILE).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(read_documents(spark, data_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        octet_length(whole_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token files and return a per-document summary of their contents."""
    return export_tokens(read_documents(spark, data_dir), folder)


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, then read back each document's offset, token count and token ID checksum."""
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, TRAINING_TOKENIZER, EOS_TOKEN_ID)
    logger.info("The token files are in %s", folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark: matched words, items and spans."""
    contamination = find_contamination(
        read_documents(spark, data_dir),
        read_registry_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(
            transform("spans", lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_registry_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
