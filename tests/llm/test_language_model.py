"""Test the language model against reference unigram counts, a step-by-step GRU and held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from slotcast.llm import queries
from slotcast.llm.gru import CLASS_SIZE, END, GRU, HIDDEN, SYMBOLS
from slotcast.llm.language_model import LanguageModel
from tests.llm.made_up import make_edge_case_documents, generate_text, read_sample_rows
from tests.support import assert_same_rows


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "the end",
    ]


def reference_scores(train_docs: list[tuple], docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_docs for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    doc_token_counts = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in docs
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )
        for doc_id, token_counts in doc_token_counts
    ]


def reference_log_probs(weights: dict, stream: np.ndarray) -> np.ndarray:
    state = np.zeros(HIDDEN)
    prev_symbol = END
    probs = []
    for symbol in stream:
        state = state * (prev_symbol != END)
        input_proj = (
            weights["input"] @ weights["embedding"][prev_symbol] + weights["bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        prev_symbol = symbol
        class_exp, member_exp = np.exp(
            np.append(state, 1) @ weights["output"][[-1, symbol // CLASS_SIZE]]
        )
        probs.append(
            class_exp[symbol // CLASS_SIZE]
            / class_exp.sum()
            * member_exp[symbol % CLASS_SIZE]
            / member_exp.sum()
        )
    return np.log(probs)


@pytest.fixture(scope="module")
def weights() -> dict:
    rng = np.random.default_rng(1)
    return {
        name: array + rng.normal(0, 0.3, array.shape)
        for name, array in GRU.untrained(np.ones(SYMBOLS)).weights.items()
    }


def test_hidden_state_carries_across_windows_and_resets_between_texts(weights):
    rng = np.random.default_rng(2)
    lengths = [0, 1, 12_000, *rng.integers(0, 60, 700), 0]
    stream = np.concatenate(
        [[*rng.integers(1, SYMBOLS, length), END] for length in lengths]
    ).astype(np.int16)
    assert GRU(weights).log_probabilities(stream) == pytest.approx(
        reference_log_probs(weights, stream), abs=1e-4
    )


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(3)
    sequences = rng.integers(1, SYMBOLS, (9, 4)) * (rng.random((9, 4)) > 0.15)
    sequences[0], valid_mask = END, np.arange(8)[:, None] < [8, 8, 6, 3]

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed_weights = weights | {name: weights[name] + delta}
        return -sum(
            reference_log_probs(perturbed_weights, sequence[1:][mask]).sum()
            for sequence, mask in zip(sequences.T, valid_mask.T)
        )

    for name, gradient in (
        GRU(weights)
        .gradients(sequences[:-1], sequences[1:], valid_mask, np.zeros((HIDDEN, 4)))[0]
        .items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-4
        ), name


def test_sample_counts_are_exact_and_gru_beats_unigram_baseline_on_held_out_texts(
    spark, folders
):
    docs = read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    actual = queries.language_model_scores(spark, folders["sample"]).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        reference_scores(train_docs, docs),
    )
    assert {row.doc_id for row in actual if not row.held_out} == {
        doc_id for doc_id, _ in train_docs
    }
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens(text)) for _, text in train_docs)
    }
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9


def test_edge_case_scores_match_for_broadcast_and_joined_counts(table):
    train_docs = make_edge_case_documents() + [(10, "x" * 500 + " y")]
    docs = train_docs + [(11, generate_text(50, 77) + " unseen")]
    join_model, broadcast_model = (
        LanguageModel.fit(table(train_docs), common_words=limit)
        for limit in (4500, 10**6)
    )
    assert len(join_model.vocabulary.common_words) < len(
        broadcast_model.vocabulary.common_words
    )
    join_scores = join_model.score(table(docs)).collect()
    assert_same_rows(
        [row[:4] for row in join_scores], reference_scores(train_docs, docs)
    )
    broadcast_scores = broadcast_model.score(table(docs)).collect()
    assert sorted(row.score for row in join_scores) == pytest.approx(
        sorted(row.score for row in broadcast_scores), rel=1e-4
    )


def test_learned_word_order_survives_save_and_load(cluster, table, tmp_path):
    cycle = [f"step{k}" for k in range(12)] * 5
    LanguageModel.fit(table((n, " ".join(cycle[n % 12 :])) for n in range(3000))).save(
        str(tmp_path)
    )
    docs_df = table(
        [
            (1, " ".join(cycle)),
            (2, " ".join(random.Random(1).sample(cycle, len(cycle)))),
        ]
    )
    ordered, shuffled = (
        LanguageModel.load(cluster, str(tmp_path))
        .score(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < 4 * ordered.score < 0


def test_empty_table(table):
    model = LanguageModel.fit(table([]))
    assert model.score(table([])).collect() == []
    (scored_row,) = model.score(table([(1, "new words")])).collect()
    assert scored_row[:4] == (1, 3, 0, pytest.approx(0))
    assert math.isfinite(scored_row.score)
