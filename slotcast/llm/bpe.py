"""BPE encoding and decoding, with deduplication of content-defined chunks during encoding.

The first scan emits only chunk digests. Chunks shared by multiple documents are encoded once, from a representative
document, and their token ids are joined back to all of them. The final scan encodes the remaining chunks locally and
repairs the chunk boundaries, so the ids exactly match those from encoding each text without chunking.
"""

import hashlib
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.chunking import chunk_texts
from slotcast.llm.codec import Codec
from slotcast.llm.corpus import select_texts, use_small_batches
from slotcast.llm.joins import attach, split_by_key_membership, salted_join, materialize

_DIGEST_BYTES = 16


def load_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast[Codec]:
    """Load a `tokenizers` JSON file from local or shared storage and broadcast it as a `Codec`."""
    path = Path(tokenizer_path)
    tokenizer_json = (
        path.read_text("utf-8")
        if path.is_file()
        else spark.read.text(tokenizer_path, True).first().value
    )
    return spark.sparkContext.broadcast(Codec(tokenizer_json))


def encode(docs: DataFrame, codec: Broadcast[Codec]) -> DataFrame:
    """Tokenize each full text into `doc_id, ids`, without added special tokens, truncation or padding.

    Returns one row per input row, including null and duplicate document ids, and no rows for empty input. Null and
    empty texts produce no tokens. Other columns are ignored.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batch: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        entries = shared_chunks.flatten()
        shared_ids = dict(
            zip(entries.field("digest").to_pylist(), entries.field("ids").to_pylist())
        )
        chunked = chunk_texts(batch)
        ids = {
            chunk: shared_ids.get(_digest(chunk)) if shared_ids else None
            for chunks in chunked
            for chunk in chunks
        }
        unshared_chunks = [
            chunk for chunk, token_ids in ids.items() if token_ids is None
        ]
        ids.update(zip(unshared_chunks, codec.value.encode(unshared_chunks)))
        encoded = [[ids[chunk] for chunk in chunks] for chunks in chunked]
        return codec.value.unpack(codec.value.join(chunked, encoded))

    documents = select_texts(docs)
    uses = materialize(
        documents.select("row", F.explode(_distinct_chunks(_digest)).alias("digest"))
    )
    uses_with_ids = salted_join(
        uses, encode_shared_chunks(documents, uses, codec), ["digest"], "uses", "row"
    )
    by_row = materialize(
        uses_with_ids.groupBy("row").agg(
            F.collect_set(F.struct("digest", "ids")).alias("shared")
        )
    )
    return attach(documents, by_row, "row").select(
        "doc_id", encode_texts("text", "shared").alias("ids")
    )


def encode_shared_chunks(
    documents: DataFrame, uses: DataFrame, codec: Broadcast[Codec]
) -> DataFrame:
    """Encode each chunk that occurs in more than one row, returning `digest, uses, ids`."""

    @F.arrow_udf("binary")
    def encode_chunks(batch: pa.Array) -> pa.Array:
        return pa.array(codec.value.encode(batch.to_pylist()), pa.binary())

    shared = materialize(
        uses.groupBy("digest")
        .agg(F.count("*").alias("uses"), F.min("row").alias("row"))
        .filter("uses > 1")
    )
    source_docs, _ = split_by_key_membership(documents, shared, "row")
    digest = F.substring(F.unhex(F.sha2("chunk", 256)), 1, _DIGEST_BYTES)
    chunks = source_docs.select(
        "row", F.explode(_distinct_chunks(bytes)).alias("chunk")
    ).withColumn("digest", digest)
    unique_chunks = chunks.join(shared, ["digest", "row"]).dropDuplicates(
        ["digest", "row"]
    )
    return materialize(
        unique_chunks.select("digest", "uses", encode_chunks("chunk").alias("ids"))
    )


def decode(encoded: DataFrame, codec: Broadcast[Codec]) -> DataFrame:
    """Decode each `doc_id, ids` row into `doc_id, text`, keeping special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def decode_ids(batch: pa.Array) -> pa.Array:
        return codec.value.decode(batch)

    use_small_batches(encoded.sparkSession)
    return encoded.select("doc_id", decode_ids("ids").alias("text"))


def digest_round_trip(
    encoded: DataFrame, codec: Broadcast[Codec], keep_ids: bool = False
) -> DataFrame:
    """Return `doc_id, n_tokens, ids_sha256, decoded_sha256` for the output of `encode`, plus `ids` if `keep_ids`.

    Use these columns to compare tokenized corpora. Ids are hashed as little-endian unsigned 32-bit integers, and
    the decoded text as UTF-8. Spark runs this in the same Python worker as the encoding UDF.
    """
    fields = (
        "n_tokens: long, ids_sha256: string, decoded_sha256: string"
        + ", ids: array<int>" * keep_ids
    )

    @F.arrow_udf(f"struct<{fields}>")
    def compute_digests(batch: pa.Array) -> pa.Array:
        columns = {
            "n_tokens": batch.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest()
                for text in codec.value.decode(batch)
            ],
        }
        return pa.record_batch(
            columns | {"ids": batch} if keep_ids else columns
        ).to_struct_array()

    return encoded.select("doc_id", compute_digests("ids").alias("digests")).select(
        "doc_id", "digests.*"
    )


def _digest(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()[:_DIGEST_BYTES]


def _distinct_chunks(func: Callable[[bytes], bytes]) -> Column:
    @F.arrow_udf("array<binary>")
    def extract_chunks(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(map(func, dict.fromkeys(chunks))) for chunks in chunk_texts(batch)],
            pa.list_(pa.binary()),
        )

    return extract_chunks("text")
