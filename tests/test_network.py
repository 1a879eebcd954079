"""Test the dense network against a reference forward pass and a linear regression baseline."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from slotcast.models.network import (
    DenseNetwork,
    TrainingSchedule,
    _adam_epochs,
    fit_network,
)
from slotcast.operators.trend import TREND_INPUTS
from slotcast.plans.shared_sql import TREND_CTE, z_scores
from slotcast.sources.schemas import NETWORK_WEIGHTS
from slotcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows


def load_examples(db, cte_name: str) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the keys, network inputs and amounts of the history or horizon rows."""
    rows = db.sql(
        f"""WITH {TREND_CTE} SELECT work_date, post_id, periods, amount,
            {z_scores(TREND_INPUTS, cte_name)} || [(post_id = 'A')::DOUBLE, (post_id = 'B')::DOUBLE] FROM {cte_name}"""
    ).fetchall()
    return (
        [row[:3] for row in rows],
        np.array([row[4] for row in rows]),
        np.array([row[3] for row in rows]),
    )


def reference_forward_pass(weights: list[tuple], inputs: np.ndarray) -> np.ndarray:
    activations = dict(enumerate(inputs.T, 1))
    for layer in (1, 2, 3):
        weighted_sums = defaultdict(float)
        for layer_no, unit_no, input_no, weight in weights:
            if layer_no == layer:
                weighted_sums[unit_no] += weight * (
                    activations.get(input_no, 0.0) if input_no else 1.0
                )
        activations = {
            unit_no: np.maximum(value, 0) for unit_no, value in weighted_sums.items()
        }
    return weighted_sums[1]


@pytest.mark.job("score_dense_network")
def test_scores_match_reference_forward_pass(db):
    weights = db.table("network_weights").fetchall()
    expected = []
    for cte_name in ["history_rows", "horizon_rows"]:
        keys, inputs, _ = load_examples(db, cte_name)
        expected += [
            (*key, float(score))
            for key, score in zip(keys, reference_forward_pass(weights, inputs))
        ]
    assert_same_rows(db.table("result").fetchall(), expected)


@pytest.mark.job("train_dense_network")
def test_trained_network_outperforms_linear_regression(db):
    weights = db.table("result").fetchall()
    assert len({row[:3] for row in weights}) == len(weights) == 18_177
    _, inputs, amounts = load_examples(db, "history_rows")
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    linear_preds = design_matrix @ np.linalg.lstsq(design_matrix, amounts)[0]
    assert np.mean((reference_forward_pass(weights, inputs) - amounts) ** 2) < np.mean(
        (linear_preds - amounts) ** 2
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    widths = (3, 5, 4, 1)
    weights = rng.normal(size=len(DenseNetwork.zeros(widths).weights))
    inputs = rng.normal(size=(9, 3))
    targets = rng.normal(size=9)
    sample_weights = rng.uniform(size=9)

    def compute_loss(params: np.ndarray) -> float:
        return (
            sample_weights
            @ (DenseNetwork(widths, params).signals(inputs)[-1][:, 0] - targets) ** 2
        )

    expected = [
        (compute_loss(weights + dw) - compute_loss(weights - dw)) / 2e-6
        for dw in np.eye(len(weights)) * 1e-6
    ]
    assert DenseNetwork(widths, weights).gradient(
        inputs, targets, sample_weights
    ) == pytest.approx(expected, abs=1e-5)


def test_one_epoch_trains_on_every_example():
    """Each example has its own one-hot input, whose weight is updated only if that example is trained on."""
    examples_pdf = pd.DataFrame(
        {"features": list(np.eye(150)), "label": 1.0, "weight": 1.0}
    )
    assert (
        _adam_epochs(
            DenseNetwork.zeros((150, 1)), examples_pdf, TrainingSchedule(), range(1)
        )
        > 0
    ).all()


def test_arrow_batch_size_does_not_change_the_weights(spark):
    def fit_weights(batch_size: int) -> np.ndarray:
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        examples_df = session.range(300).selectExpr(
            "array(sin(id), cos(id)) AS features", "id / 9 AS label", "1D AS weight"
        )
        return fit_network(
            DenseNetwork.untrained((2, 8, 8, 1)),
            examples_df,
            TrainingSchedule(4, 2, shards=2),
        ).weights

    assert fit_weights(7) == pytest.approx(fit_weights(10_000), abs=1e-9)


def test_weights_round_trip_through_table(spark):
    network = DenseNetwork.untrained()
    assert np.array_equal(
        DenseNetwork.from_table(network.to_table(spark)).weights, network.weights
    )


def test_oversized_network_is_rejected_before_loading(spark):
    with pytest.raises(ValueError, match="more than"):
        DenseNetwork.from_table(
            create_local_dataframe(
                spark, [(1, 10**6, 0, 1.0), (2, 10**6, 0, 1.0)], NETWORK_WEIGHTS
            )
        )
