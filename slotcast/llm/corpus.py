"""Corpus table loading and helpers shared by all text operators.

Operators select only the columns they need, so extra input columns never collide with internal ones. Null text is
treated as empty. IDs may be null or duplicated, so results are joined back to the input on `row`, a composite key
of the ID and a hash of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import set_if_unset

# Python workers use several times the batch size in memory, and document lengths vary widely.
_TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1024**2)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the input directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size in bytes of Arrow batches sent to Python workers, unless a limit is already configured."""
    set_if_unset(spark, _TEXT_BATCH_CONF)


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build the composite key of a document row. It is never null and sorts by `doc_id`, null IDs first."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("row")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `row, doc_id, text` from the documents and apply the Arrow batch size limit."""
    use_small_batches(docs.sparkSession)
    return docs.select(row_key(), "doc_id", null_to_empty("text").alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, ignoring whitespace, punctuation and markup characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so the optimizer cannot inline or collapse its expression."""
    return df.withColumn(name, F.explode(F.array(value)))
