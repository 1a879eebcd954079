"""Queries that run the corpus operators with production settings on the full tables of an input directory.

The directory holds `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text) and `pages`
(page_id, url, html) as `<name>.parquet`. SQL next to a query is the DuckDB reference for all or part of its result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import bpe, quality
from slotcast.llm.corpus import in_fold, read_table
from slotcast.llm.decontamination import find_contaminated
from slotcast.llm.exact_dedup import find_exact_duplicates
from slotcast.llm.html_extraction import extract_main_text
from slotcast.llm.language_model import LanguageModel
from slotcast.llm.licences import scan_licences
from slotcast.llm.line_dedup import deduplicate_lines
from slotcast.llm.simhash import find_near_duplicates
from slotcast.llm.url_filter import RULES_SCHEMA, filter_urls
from slotcast.sources.storage import create_local_dataframe

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER_FILE = "word_bpe_49k.json"
# URL filter rules as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the largest id and size of its exact-duplicate group, and its text's SHA-256."""
    dedup_results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and word-count models, trained with 20% held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = LanguageModel.fit(docs.filter(~held_out))
    count_columns = [
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
    ]
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences whose text or notice appears in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier lines removed."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it shares a passage with."""
    return find_contaminated(
        *(read_table(spark, data_dir, name) for name in ["documents", "benchmark"])
    ).drop("row")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    dedup_results = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return dedup_results.select("doc_id", fingerprint_hex, "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with 25% of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_quality_classifier(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule if there is one."""
    return filter_urls(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, RULES_SCHEMA),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.load_codec(spark, tokenizer_path or default_tokenizer())
    return bpe.digest_round_trip(
        bpe.encode(read_table(spark, data_dir, "documents"), codec), codec
    )


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityClassifier:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    return quality.QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    )


def default_tokenizer() -> str:
    """Return the production tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def _label_is_held_out() -> Column:
    return in_fold(2, 4)
