"""Dense ReLU networks. The default has eleven inputs: nine scaled trend features and a one-hot flag per named post.

MLlib has no neural network regressor, so tasks run the matrix multiplications in NumPy. Slots with identical inputs
have identical outputs, so inputs are deduplicated and weighted by their slot count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import NAMED_POSTS, SEED, SLOT_KEY
from slotcast.models.slot_model import SlotModelSettings, SlotModel
from slotcast.operators.scaling import Scaler
from slotcast.operators.training_sets import SUMMARY_KEY, TrendInputs, with_named_post
from slotcast.operators.trend import (
    LAGS,
    TREND_INPUTS,
    monthly_levels_from_cells,
    build_trend_table,
    with_trend,
)
from slotcast.sources.schemas import NETWORK_WEIGHTS
from slotcast.sources.storage import (
    broadcast_if_small,
    checkpoint,
    create_local_dataframe,
    stage,
)

INPUTS = len(TREND_INPUTS) + len(NAMED_POSTS)
WIDTHS = (INPUTS, 128, 128, 1)
# Weights are serialized with every task, so the network must stay small.
MAX_WEIGHTS = 2_000_000


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. An epoch is one seeded pass over the data; shards train locally between averages."""

    epochs: int = 160
    epochs_per_average: int = 20
    shards: int = 8
    batch_size: int = 64
    learning_rate: float = 0.005


@dataclass(frozen=True)
class DenseNetwork:
    """Multilayer perceptron with ReLU hidden layers and a linear output. Weights are flattened in layer order."""

    widths: Sequence[int]
    weights: np.ndarray

    @classmethod
    def zeros(cls, widths: Sequence[int]) -> Self:
        num_weights = sum(
            (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)
        )
        if num_weights > MAX_WEIGHTS:
            raise ValueError(
                f"A network of widths {widths} has more than {MAX_WEIGHTS} weights."
            )
        return cls(widths, np.zeros(num_weights))

    @classmethod
    def untrained(cls, widths: Sequence[int] = WIDTHS, seed: int = SEED) -> Self:
        """Initialize a network with zero biases and Glorot uniform weights (Glorot and Bengio 2010)."""
        network = cls.zeros(widths)
        rng = np.random.default_rng(seed)
        for layer in network.layers():
            layer[1:] = rng.uniform(-1, 1, layer[1:].shape) * math.sqrt(
                6 / sum(layer[1:].shape)
            )
        return network

    @classmethod
    def from_table(cls, weights: DataFrame) -> Self:
        """Load a network with two hidden layers, inferring widths from the table. Missing weights default to 0."""
        hidden_widths = dict(
            weights.where("layer_no IN (1, 2)")
            .groupBy("layer_no")
            .max("unit_no")
            .collect()
        )
        network = cls.zeros(
            (
                INPUTS,
                max(hidden_widths.get(1, 0), 0),
                max(hidden_widths.get(2, 0), 0),
                1,
            )
        )
        layers = network.layers()
        in_bounds = " OR ".join(
            f"(layer_no = {layer_no} AND input_no BETWEEN 0 AND {fan_in} AND unit_no BETWEEN 1 AND {fan_out})"
            for layer_no, (fan_in, fan_out) in enumerate(pairwise(network.widths), 1)
        )
        for layer_no, entries in (
            weights.where(in_bounds).toArrow().to_pandas().groupby("layer_no")
        ):
            layers[layer_no - 1][entries["input_no"], entries["unit_no"] - 1] = entries[
                "weight"
            ]
        return network

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight. Layers, units and inputs are 1-indexed, and input 0 is the bias."""
        rows = [
            (layer_no, unit_index + 1, input_no, float(weight))
            for layer_no, layer in enumerate(self.layers(), 1)
            for (input_no, unit_index), weight in np.ndenumerate(layer)
        ]
        return create_local_dataframe(spark, rows, NETWORK_WEIGHTS)

    def layers(self) -> list[np.ndarray]:
        """Return a matrix view of each layer, with one column per unit: the bias followed by the input weights."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.widths)]
        parts = np.split(
            self.weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def signals(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs and each layer's activations, with one row per example."""
        *hidden_layers, output_layer = self.layers()
        activations = [inputs]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[1:] + layer[0], 0))
        return [*activations, activations[-1] @ output_layer[1:] + output_layer[0]]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the weighted sum of squared errors by backpropagation."""
        *activations, output = self.signals(inputs)
        delta = 2 * (sample_weights * (output[:, 0] - targets))[:, None]
        gradients = []
        for layer, activation in zip(reversed(self.layers()), reversed(activations)):
            gradients += [(activation.T @ delta).ravel(), delta.sum(axis=0)]
            delta = (delta @ layer[1:].T) * (activation > 0)
        return np.concatenate(gradients[::-1])

    def output(self, inputs: Column) -> Column:
        """Apply the network to a column of input arrays."""

        @F.pandas_udf("double")
        def forward(batch: pd.Series) -> pd.Series:
            return pd.Series(self.signals(np.stack(batch))[-1][:, 0])

        return forward(inputs)


def network_inputs(scaler: Scaler) -> Column:
    """Assemble the eleven network inputs from the trend features and `named_post`."""
    post_flags = [
        F.col("named_post").eqNullSafe(code).cast("double")
        for code in range(len(NAMED_POSTS))
    ]
    return F.concat(scaler.features(), F.array(*post_flags)).alias("inputs")


def score_slots(
    network: DenseNetwork, slots: DataFrame, horizon: DataFrame, month: date
) -> DataFrame:
    """Return the `prediction` for complete history rows and horizon rows, scaling each set by its own statistics."""
    inputs = TrendInputs.of_slots(slots, month)
    horizon = with_trend(horizon, inputs.trend)
    history_inputs = inputs.summary.select(_cell_key(), network_inputs(inputs.scaler))
    horizon_inputs = _distinct_inputs(horizon, Scaler.fit(horizon, TREND_INPUTS))
    return _with_predictions(
        slots.unionByName(horizon.select(*slots.columns)),
        history_inputs.unionByName(horizon_inputs),
        network,
    )


def forecast_slots(
    cells: DataFrame,
    horizon: DataFrame,
    month: date,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train a network on the monthly cells before `month`, and add its `prediction` to the horizon rows.

    One-hot flags do not scale to many posts, so posts are mean-encoded as in the slot model. The network learns a
    correction to that baseline from slot, day type, lagged monthly levels and post size.
    """
    cells = stage(cells)
    settings = SlotModelSettings()
    trend = checkpoint(build_trend_table(monthly_levels_from_cells(cells), month))
    model, examples = SlotModel.fit_encoding(cells, trend, month, settings)
    initial_network = DenseNetwork.untrained((len(settings.inputs) + 1, *WIDTHS[1:]))
    initial_network.layers()[-1][:] = 0
    return model.predict_corrected(
        horizon, fit_network(initial_network, examples, schedule).output
    )


def _cell_key() -> Column:
    return F.struct(*SUMMARY_KEY).alias("cell")


def _distinct_inputs(df: DataFrame, scaler: Scaler) -> DataFrame:
    cells = with_named_post(df).select(*SUMMARY_KEY, "month_0", *LAGS).distinct()
    return cells.select(_cell_key(), network_inputs(scaler))


def _with_predictions(
    df: DataFrame, cells: DataFrame, network: DenseNetwork
) -> DataFrame:
    predictions = broadcast_if_small(
        cells.select("cell", network.output(F.col("inputs")).alias("prediction"))
    )
    return (
        with_named_post(df)
        .select(*SLOT_KEY, _cell_key())
        .join(predictions, "cell")
        .drop("cell")
    )


def train_network(
    inputs: TrendInputs, schedule: TrainingSchedule = TrainingSchedule()
) -> DenseNetwork:
    """Train the eleven-input network to minimize squared error over all complete history rows."""
    label = (F.col("amount") / F.col("slots")).alias("label")
    weight = F.col("slots").cast("double").alias("weight")
    examples = inputs.summary.select(
        network_inputs(inputs.scaler).alias("features"), label, weight
    )
    return fit_network(DenseNetwork.untrained(), examples, schedule)


def fit_network(
    network: DenseNetwork, examples: DataFrame, schedule: TrainingSchedule
) -> DenseNetwork:
    """Fit the network to examples (`features, label, weight`) with federated averaging (McMahan et al. 2017).

    Runs one Spark job per averaging round, since scheduling overhead would dominate a job per gradient step. Shards
    are checkpointed and shuffled with a fixed seed, so task retries are deterministic.
    """
    # Cast to single precision to remove rounding noise caused by the summation order of the feature statistics.
    partition_key = F.col("features").cast("array<float>")
    shards = checkpoint(
        examples.repartition(schedule.shards, partition_key).sortWithinPartitions(
            partition_key, "label"
        )
    )
    label_scale = (
        shards.selectExpr("sqrt(sum(weight * label * label) / sum(weight))").first()[0]
        or 0.0
    )
    for start_epoch in range(
        0, schedule.epochs if label_scale else 0, schedule.epochs_per_average
    ):
        epochs = range(
            start_epoch, min(start_epoch + schedule.epochs_per_average, schedule.epochs)
        )
        network = _train_shards(
            network,
            shards.withColumn("label", F.col("label") / label_scale),
            schedule,
            epochs,
        )
    network.layers()[-1] *= label_scale
    return network


def _train_shards(
    network: DenseNetwork, shards: DataFrame, schedule: TrainingSchedule, epochs: range
) -> DenseNetwork:
    def train_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The number of distinct inputs does not grow with the number of posts, so a shard fits in task memory.
        if shard_batches := list(batches):
            examples = pd.concat(shard_batches)
            weights = _adam_epochs(network, examples, schedule, epochs)
            yield pd.DataFrame(
                {"weights": [weights], "share": [examples["weight"].sum()]}
            )

    shard_models = shards.mapInPandas(
        train_shard, "weights array<double>, share double"
    )
    mean_weights = shard_models.select(
        Summarizer.mean(array_to_vector(F.col("weights")), F.col("share"))
    ).first()[0]
    return DenseNetwork(network.widths, np.array(mean_weights.toArray()))


def _adam_epochs(
    initial_network: DenseNetwork,
    examples: pd.DataFrame,
    schedule: TrainingSchedule,
    epochs: range,
) -> np.ndarray:
    """Run Adam (Kingma and Ba 2015) with default constants, decaying the learning rate to 0 over the full schedule."""
    network = DenseNetwork(initial_network.widths, initial_network.weights.copy())
    inputs = np.stack(examples["features"])
    targets = examples["label"].to_numpy()
    sample_weights = (
        examples["weight"].to_numpy() / examples["weight"].mean() / schedule.batch_size
    )
    first_moment = np.zeros_like(initial_network.weights)
    second_moment = np.zeros_like(initial_network.weights)
    step = 0
    for epoch in epochs:
        indices = np.random.default_rng([SEED, epoch]).permutation(len(examples))
        learning_rate = schedule.learning_rate * (1 - epoch / schedule.epochs)
        for batch in np.array_split(
            indices, math.ceil(len(indices) / schedule.batch_size)
        ):
            gradient = network.gradient(
                inputs[batch], targets[batch], sample_weights[batch]
            )
            step = step + 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            network.weights[:] -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network.weights
