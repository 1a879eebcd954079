"""Document scoring with a GRU language model trained on the corpus itself.

Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The most frequent tokens get
their own network symbols. Any other word is predicted in two steps: first its suffix bucket, then the word within that
bucket by its smoothed count. Every text therefore has a probability that is comparable to the unigram baseline.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.adam import Adam
from slotcast.llm.arrays import flatten_bytes, lengths_to_offsets
from slotcast.llm.corpus import select_texts
from slotcast.llm.gru import END, GRU, SYMBOLS
from slotcast.llm.joins import top_by_count, materialize
from slotcast.sources.storage import read_json_record, store, write_json_record

# Additive smoothing constant, applied to every word count, including unseen words.
SMOOTHING_ALPHA = 0.5
# Maximum number and byte length of words broadcast with their counts. Other words are looked up with a join.
COMMON_WORDS, COMMON_WORD_BYTES = 500_000, 64
# Rare words are hashed into this many buckets by their last two bytes. The buckets are the network's last symbols.
SUFFIX_BUCKETS = 251

_FIRST_SUFFIX_SYMBOL = SYMBOLS - SUFFIX_BUCKETS
# Each task buffers this much text before running the network, which needs large batches of texts.
_TOKENIZE_BUFFER_BYTES = 16 * 1024**2
_WEIGHTS_PER_ROW = 32
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, count_logs double, score double, others array<string>"
)


@dataclass(frozen=True)
class TrainingSchedule:
    """Schedule for one training epoch, split into phases. `shares` gives each phase's fraction of the corpus.

    In each phase, every task trains on its own partition starting from the shared weights, and the results are
    averaged (McMahan et al. 2017). The learning rate decays from `learning_rate` to 0 over the epoch.
    """

    shares: Sequence[float] = (0.15, 0.35, 0.5)
    learning_rate: float = 0.02


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts, stored as `word, ending, count`, plus a bounded subset that is broadcast to tasks.

    The end token is the empty string. It comes first in `common_words`, followed by words in descending count order.
    """

    counts: DataFrame
    common_words: pa.Array
    common_counts: np.ndarray
    symbol_mass: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of_counts(cls, counts: DataFrame, common_words: int = COMMON_WORDS) -> Self:
        short_words = counts.filter(
            F.octet_length("word").between(1, COMMON_WORD_BYTES)
        )
        top_words = top_by_count(short_words, "count", common_words).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        symbol = F.when(F.col("word") == "", END).otherwise(
            F.col("ending") + _FIRST_SUFFIX_SYMBOL
        )
        token_counts, distinct_counts = np.zeros((2, SYMBOLS), np.int64)
        for symbol_id, *totals in (
            counts.groupBy(symbol).agg(F.sum("count"), F.count("*")).collect()
        ):
            token_counts[symbol_id], distinct_counts[symbol_id] = totals
        shortlist = top_words[: _FIRST_SUFFIX_SYMBOL - 1]
        mass = token_counts + SMOOTHING_ALPHA * distinct_counts
        mass[END] = token_counts[END] + SMOOTHING_ALPHA
        mass[1 : len(shortlist) + 1] = shortlist["count"].to_numpy() + SMOOTHING_ALPHA
        mass[_FIRST_SUFFIX_SYMBOL:] += SMOOTHING_ALPHA - np.bincount(
            shortlist["ending"].to_numpy(), mass[1 : len(shortlist) + 1], SUFFIX_BUCKETS
        )
        words = pa.concat_arrays(
            [pa.array([""]), *top_words["word"].cast(pa.string()).chunks]
        )
        word_counts = np.concatenate(
            [[token_counts[END]], top_words["count"].to_numpy()]
        )
        return cls(
            counts,
            words,
            word_counts,
            mass,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
        )


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: GRU

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        schedule: TrainingSchedule = TrainingSchedule(),
        common_words: int = COMMON_WORDS,
    ) -> Self:
        """Fit the vocabulary and network on all tokens, including duplicate rows. Empty input gives no known words."""
        train_df = select_texts(docs)
        partial_counts = train_df.select("text").mapInArrow(
            _count_tokens, "word string, ending int, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary.of_counts(counts, common_words)
        network = GRU.untrained(vocabulary.symbol_mass)
        hash_fraction = F.pmod(F.xxhash64("doc_id"), 2**20) / 2**20
        bounds = list(accumulate(schedule.shares, initial=0))
        for lower, upper in pairwise(bound / bounds[-1] for bound in bounds):
            phase_df = train_df.filter(
                (hash_fraction >= lower) & (hash_fraction < upper)
            ).select("text")
            learning_rates = [
                schedule.learning_rate * (1 - progress) for progress in (lower, upper)
            ]
            network = _train_phase(
                network,
                phase_df,
                vocabulary.common_words[:_FIRST_SUFFIX_SYMBOL].to_pylist(),
                learning_rates,
            )
        return cls(vocabulary, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each text's log10 probability under the network (`score`) and the unigram baseline (`base_score`).

        Returns `doc_id, n_tokens, n_known, base_score, score`, where known tokens are those seen in training. There
        is one row per input row, including null and duplicate ids, and empty input gives an empty result. A null,
        empty or blank text contains only the end token. Other columns are ignored.
        """
        vocabulary = self.vocabulary
        network = self.network
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            (vocabulary.common_words, vocabulary.common_counts, vocabulary.symbol_mass)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _compute_partial_scores(tokens, network, *broadcast_vocab.value)
                for tokens in _tokenize_batches(batches)
            )

        id_type = docs.schema["doc_id"].dataType.simpleString()
        partial_scores = (
            select_texts(docs)
            .select("doc_id", "text")
            .mapInArrow(score_partition, f"doc_id {id_type}, {_PARTIAL_SCORES_SCHEMA}")
        )
        partial_scores = materialize(
            partial_scores.withColumn("number", F.monotonically_increasing_id())
        )
        rare_words = partial_scores.select(
            "number", F.explode("others").alias("word")
        ).join(vocabulary.counts, "word")
        score_delta = F.sum(F.log10(F.col("count") / SMOOTHING_ALPHA + 1))
        corrections = rare_words.groupBy("number").agg(
            F.count("*").alias("more_known"), score_delta.alias("gain")
        )
        log_normalizer = float(
            np.log10(vocabulary.tokens + SMOOTHING_ALPHA * (vocabulary.distinct + 1))
        )
        return (
            partial_scores.join(corrections, "number", "left")
            .fillna(0, ["more_known", "gain"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("more_known")).alias("n_known"),
                (
                    F.col("count_logs")
                    + F.col("gain")
                    - F.col("n_tokens") * log_normalizer
                ).alias("base_score"),
                (F.col("score") + F.col("gain")).alias("score"),
            )
        )

    def save(self, path: str) -> None:
        store(self.vocabulary.counts, f"{path}/counts")
        record = {
            "common_words": len(self.vocabulary.common_words) - 1,
            "weights": self.network.flat().tolist(),
        }
        write_json_record(
            self.vocabulary.counts.sparkSession, record, f"{path}/network"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        record = read_json_record(spark, f"{path}/network")
        vocabulary = Vocabulary.of_counts(
            spark.read.parquet(f"{path}/counts"), record["common_words"]
        )
        return cls(
            vocabulary,
            GRU.untrained(vocabulary.symbol_mass).with_flat(
                np.array(record["weights"])
            ),
        )


class _Tokens(NamedTuple):
    """Dictionary-encoded texts: the distinct `words`, plus per-batch token indices (`codes`) and text `offsets`."""

    words: pa.Array
    codes: list[np.ndarray]
    offsets: list[np.ndarray]
    keys: pa.Table

    @classmethod
    def of(cls, batches: Sequence[pa.RecordBatch]) -> Self:
        token_lists = []
        for batch in batches:
            text = pc.ascii_lower(
                pc.ascii_trim_whitespace(batch["text"].cast(pa.string()))
            )
            # A trailing space makes the split emit the end token (an empty string). Empty text already yields one.
            terminated = pc.if_else(
                pc.equal(text, ""), text, pc.binary_join_element_wise(text, "", " ")
            )
            token_lists.append(pc.ascii_split_whitespace(terminated))
        encoded = (
            pa.chunked_array([words.flatten() for words in token_lists])
            .dictionary_encode()
            .chunks
        )
        codes = [chunk.indices.to_numpy() for chunk in encoded]
        offsets = [words.offsets.to_numpy() for words in token_lists]
        return cls(
            encoded[-1].dictionary,
            codes,
            offsets,
            pa.Table.from_batches(batches).drop_columns("text"),
        )

    def per_token(self, word_values: np.ndarray) -> np.ndarray:
        return np.concatenate([word_values[codes] for codes in self.codes])

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(word_values[codes], offsets[:-1])
            for codes, offsets in zip(self.codes, self.offsets)
        ]
        return np.concatenate(sums)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(buffered_batch.nbytes for buffered_batch in buffer)
            >= _TOKENIZE_BUFFER_BYTES
        ):
            tokens, buffer = _Tokens.of(buffer), []
            yield tokens
    if buffer:
        yield _Tokens.of(buffer)


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    data = np.pad(data, (2, 0))
    lengths = np.diff(offsets)
    second_last = data[offsets[1:]] * (lengths > 1)
    last = data[offsets[1:] + 1] * (lengths > 0)
    return (second_last.astype(np.int32) * 256 + last) % SUFFIX_BUCKETS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches):
        counts = np.zeros(len(tokens.words), np.int64)
        for codes in tokens.codes:
            np.add.at(counts, codes, 1)
        yield pa.record_batch(
            {
                "word": tokens.words,
                "ending": _hash_suffixes(tokens.words),
                "count": counts,
            }
        )


def _ranks_and_symbols(
    words: pa.Array, common_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index in `common_words` (-1 if absent) and its network symbol."""
    ranks = pc.index_in(words, common_words).fill_null(-1).to_numpy()
    in_shortlist = (ranks >= 0) & (ranks < _FIRST_SUFFIX_SYMBOL)
    return ranks, np.where(
        in_shortlist, ranks, _FIRST_SUFFIX_SYMBOL + _hash_suffixes(words)
    ).astype(np.int16)


def _train_phase(
    initial_network: GRU,
    phase_df: DataFrame,
    shortlist: list[str],
    learning_rates: Sequence[float],
) -> GRU:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = initial_network.with_flat(initial_network.flat())
        num_tokens = 0
        optimizer = Adam(network.weights)
        for tokens in _tokenize_batches(batches):
            symbols = tokens.per_token(
                _ranks_and_symbols(tokens.words, pa.array(shortlist))[1]
            )
            network.train(symbols, optimizer, *learning_rates)
            num_tokens += len(symbols)
        if num_tokens:
            weights = network.flat()
            rows = pa.array(
                list(
                    np.pad(weights, (0, -len(weights) % _WEIGHTS_PER_ROW)).reshape(
                        -1, _WEIGHTS_PER_ROW
                    )
                )
            )
            yield pa.record_batch(
                {
                    "part": np.arange(len(rows)),
                    "tokens": np.full(len(rows), num_tokens),
                    "weights": rows,
                }
            )

    weighted_means = ", ".join(
        f"sum(double(weights[{k}]) * tokens) / sum(tokens)"
        for k in range(_WEIGHTS_PER_ROW)
    )
    partition_weights = phase_df.mapInArrow(
        train_partition, "part long, tokens long, weights array<float>"
    )
    averaged = (
        partition_weights.groupBy("part")
        .agg(F.expr(f"array({weighted_means})").alias("weights"))
        .toArrow()
        .sort_by("part")
    )
    return (
        initial_network.with_flat(pc.list_flatten(averaged["weights"]).to_numpy())
        if len(averaged)
        else initial_network
    )


def _compute_partial_scores(
    tokens: _Tokens,
    network: GRU,
    common_words: pa.Array,
    common_counts: np.ndarray,
    symbol_mass: np.ndarray,
) -> pa.RecordBatch:
    """Score each text, treating words outside `common_words` as unseen and listing them in `others` for a later join."""
    ranks, symbols = _ranks_and_symbols(tokens.words, common_words)
    counts = np.where(ranks >= 0, common_counts[ranks], 0)
    is_rare = ranks < 0
    lengths = np.concatenate(
        [np.diff(offsets) for offsets in tokens.offsets], dtype=np.int64
    )
    log_count_sums = tokens.per_text(np.log10(counts + SMOOTHING_ALPHA))
    # P(word | symbol) is the word's smoothed count divided by the symbol's mass, or 1 if the word has its own symbol.
    conditional_log_probs = log_count_sums - tokens.per_text(
        np.log10(symbol_mass[symbols])
    )
    log_probs_by_text = np.split(
        network.log_probabilities(tokens.per_token(symbols)), np.cumsum(lengths[:-1])
    )
    rare_words = tokens.words.take(
        np.concatenate([codes[is_rare[codes]] for codes in tokens.codes])
    )
    partial_scores = {
        "doc_id": tokens.keys["doc_id"].combine_chunks(),
        "n_tokens": lengths,
        "n_known": tokens.per_text(np.sign(counts)),
        "count_logs": log_count_sums,
        "score": np.array(
            [log_probs.sum(dtype=np.float64) for log_probs in log_probs_by_text]
        )
        / np.log(10)
        + conditional_log_probs,
        "others": pa.ListArray.from_arrays(
            lengths_to_offsets(tokens.per_text(is_rare * 1)).astype(np.int32),
            rare_words,
        ),
    }
    return pa.record_batch(partial_scores)
