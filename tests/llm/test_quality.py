"""Test the quality classifier's gradients and its accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm import quality, queries
from slotcast.llm.byte_cnn import FILTER_BYTES, ByteCNN, split_into_chunks
from slotcast.llm.quality import QualityClassifier, TrainingConfig
from tests.llm.made_up import make_edge_case_documents, generate_text, read_sample_rows
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic, deliberately corrupted text.
LOW_QUALITY_TEXT = " ### $$$ %%% ### $$$"


@pytest.fixture(scope="module")
def classifier(table) -> QualityClassifier:
    docs = [
        (n, generate_text(20 + n % 90, n) + LOW_QUALITY_TEXT * (n % 2))
        for n in range(100, 300)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in docs] + [
        (None, 0),
        (100, 1),
        (101, None),
        (102, 7),
        (999, 0),
    ]
    return QualityClassifier.fit(
        table(docs + make_edge_case_documents()),
        table(labels, LABELS_SCHEMA),
        TrainingConfig(steps=150),
    )


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 508, 509, 3000])
def test_chunks_cover_every_window_of_a_text(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, offsets = split_into_chunks(pa.array([b"before", text, b"after"])[1:])

    def get_sliding_windows(symbols) -> set[tuple]:
        return {
            tuple(symbols[start : start + FILTER_BYTES])
            for start in range(len(symbols) - FILTER_BYTES + 1)
        }

    covered = {
        window
        for chunk in chunks[: offsets[1]].tolist()
        for window in get_sliding_windows(chunk)
        if max(window) < 256
    }
    assert offsets[1] >= 1
    assert covered == get_sliding_windows(text)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: array + rng.normal(0, 0.2, array.shape)
        for name, array in ByteCNN.untrained(0.5).weights.items()
    }
    texts = pa.array([rng.bytes(size) for size in (0, 30, 504, 1008)])
    labels = np.array([0, 1, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = ByteCNN(weights | {name: weights[name] + delta}).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in ByteCNN(weights).gradients(texts, labels).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-4
        ), name


def test_predicts_held_out_sample_labels(spark, folders):
    labels = dict(read_sample_rows(folders["sample"], "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, folders["sample"]).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_low_quality_suffix_lowers_score(table, classifier):
    docs = [
        (1, generate_text(80, 1)),
        (2, generate_text(80, 1) + LOW_QUALITY_TEXT),
        (3, generate_text(20_000, 2)),
        (4, generate_text(20_000, 2) + LOW_QUALITY_TEXT),
    ]
    scores = dict(classifier.score(table(docs)).collect())
    assert scores[2] < 0.3 < 0.7 < scores[1]
    assert 1 - scores[4] > 2 * (1 - scores[3])


def test_reloaded_classifier_matches_original_on_edge_case_rows(
    cluster, table, classifier, tmp_path
):
    classifier.save(cluster, str(tmp_path / "model"))
    actual = (
        QualityClassifier.load(cluster, str(tmp_path / "model"))
        .score(table(make_edge_case_documents()))
        .collect()
    )
    expected = [
        (doc_id, classifier.network.probabilities(pa.array([text or ""]))[0])
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        *(
            [(doc_id, round(float(score), 4)) for doc_id, score in rows]
            for rows in (actual, expected)
        )
    )
    assert classifier.score(table([])).collect() == []


def test_sampling_respects_row_and_byte_limits_regardless_of_row_order(table):
    docs = [(n, f"{n:0100}") for n in range(500)]
    labels_df = table([(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    row_limited = quality._sample_training_data(
        table(docs), labels_df, TrainingConfig(max_rows=40)
    )
    byte_limited = quality._sample_training_data(
        table(reversed(docs)), labels_df, TrainingConfig(max_bytes=1050)
    )
    assert len(row_limited) == 40
    assert byte_limited == row_limited[:10]


def test_keeps_all_documents_when_trained_without_labels(table):
    docs_df = table(make_edge_case_documents())
    assert QualityClassifier.fit(docs_df, table([], LABELS_SCHEMA)).keep_good(
        docs_df
    ).count() == len(make_edge_case_documents())
