"""Text quality classifier: a byte-level CNN trained on labelled texts and applied without a shuffle."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.byte_cnn import ByteCNN
from slotcast.llm.corpus import null_to_empty, select_texts, use_small_batches
from slotcast.llm.joins import materialize
from slotcast.sources.storage import read_json_record, write_json_record

# Minimum score for a text to be classified as high quality.
THRESHOLD = 0.7
# Score given to every text when there is no training data, and so no basis for rejecting any.
UNTRAINED_SCORE = 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The seeded sample of whole texts is capped at `max_rows` rows and `max_bytes` total bytes."""

    max_rows: int = 4096
    max_bytes: int = 32 * 1024**2
    steps: int = 400
    batch_size: int = 24
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    network: ByteCNN

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train a classifier to predict `labels.quality` from text alone.

        Labels with a null id, no matching document or a value other than 0 or 1 are ignored. Labels sharing an id
        are averaged. If no valid labels remain, every text gets `UNTRAINED_SCORE`.
        """
        sample = _sample_training_data(docs, labels, config)
        if not len(sample):
            return cls(ByteCNN.untrained(UNTRAINED_SCORE))
        examples = sample["text"].combine_chunks()
        targets = sample["quality"].to_numpy()
        network = ByteCNN.untrained(
            (targets.sum() + 1) / (len(targets) + 2), config.seed
        )
        network.train(
            examples,
            targets,
            config.steps,
            config.batch_size,
            config.learning_rate,
            config.seed,
        )
        return cls(network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, score`, where the score is the probability of label 1 given only the full text.

        There is one row per input row, including null and duplicate ids, so empty input gives empty output. A null
        text is scored as an empty string. Other columns are ignored.
        """
        return select_texts(docs).select(
            "doc_id", self._probability(F.col("text")).alias("score")
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving all columns. Does not shuffle."""
        use_small_batches(docs.sparkSession)
        return docs.filter(self._probability(null_to_empty("text")) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json_record(
            spark,
            {name: array.tolist() for name, array in self.network.weights.items()},
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            ByteCNN(
                {
                    name: np.array(values, np.float32)
                    for name, values in read_json_record(spark, path).items()
                }
            )
        )

    def _probability(self, text: Column) -> Column:
        network = self.network

        @F.arrow_udf("double")
        def predict_quality(batch: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(batch))

        return predict_quality(text)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample the labelled texts with the lowest id hashes, within the size limits and independent of partitioning."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    doc_labels = materialize(
        doc_labels.withColumn(
            "draw", F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), 2**52) / 2**52
        )
    )
    # Pre-filter at twice the expected cutoff to drop nearly all rows before the top-k step.
    candidates = doc_labels.filter(
        F.col("draw") < (2 * config.max_rows + 100) / max(doc_labels.count(), 1)
    )
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(config.max_rows))
    eligible_docs = select_texts(docs).filter(
        F.octet_length("text") <= config.max_bytes
    )
    sample = materialize(
        eligible_docs.join(sampled_labels, "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
    )
    sizes = sorted(sample.select("draw", F.octet_length("text")).collect())
    cutoff_idx = np.searchsorted(
        np.cumsum([size for _, size in sizes]), config.max_bytes, side="right"
    )
    return (
        sample.filter(
            F.col("draw") < (sizes[cutoff_idx].draw if cutoff_idx < len(sizes) else 1)
        )
        .toArrow()
        .sort_by("draw")
    )
