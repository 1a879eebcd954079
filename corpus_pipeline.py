"""Pipeline that turns raw documents into a tokenized training corpus.

Each stage reads the full output of the previous stage and is materialized as Parquet on shared storage, so losing
an executor recomputes only part of one stage. All stages except the last filter rows and preserve the input schema,
regardless of column names. Every stage treats null text as empty, processes text without truncation, evaluates rows
with null ids by their text like any other row, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from slotcast.llm import bpe, decontamination, exact_dedup, queries, simhash
from slotcast.llm.corpus import read_table
from slotcast.llm.joins import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the `labels` table. Duplicate rows are kept or dropped together."""
    return queries.fit_quality_classifier(spark, docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping a single row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the `benchmark` table. Duplicate rows are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, token count, and digests of the ids and the decoded text."""
    codec = bpe.load_codec(spark, queries.default_tokenizer())
    return bpe.digest_round_trip(bpe.encode(docs, codec), codec, keep_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
