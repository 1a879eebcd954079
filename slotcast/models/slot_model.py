"""The slot model: a nonlinear squared-error regression of slot volume on post, slot, day type and trend.

    prediction = usual + (|usual| + 1) * trees(scaled inputs, post size class)

`usual` is the post's mean-encoded baseline. Gradient-boosted trees learn a relative correction to it from slot, day
type and monthly levels. Size class is their only post-level feature, so rows from all posts can be aggregated into
weighted cells with the same least-squares solution. The number of data scans is therefore independent of the
number of trees, and boosting costs no more for a million posts than for a thousand.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import SEED
from slotcast.models.trees import Tree, extract_trees, tree_to_sql
from slotcast.models.usual_volume import UsualVolume, stable, with_recency_weight
from slotcast.operators.scaling import Scaler
from slotcast.operators.splitting import VALIDATION_FRACTION
from slotcast.operators.trend import CALENDAR_INPUTS, LAG_COUNT, lag_names, with_trend
from slotcast.sources.storage import (
    checkpoint,
    glob_paths,
    read_json_record,
    stage,
    store,
    write_json_record,
)

# Grouping key that determines a row's tree features. The month determines the trend columns.
_TREE_CELL = ["size_class", "month_start", "periods", "wkd"]
# There are few tree cells at any data volume. Lag features often tie on split gain, so rounding breaks the tie.
# Adding two partial sums is order-independent, so using two tasks keeps the splits deterministic across refits.
_BOOSTING_TASKS = 2
# Scale factor that converts a relative correction to a volume.
_UNIT = "(abs(usual) + 1)"


@dataclass(frozen=True)
class SlotModelSettings:
    """Slot model features and hyperparameters. Setting a half-life gives recent months more weight."""

    lags: int = LAG_COUNT
    knows_own_month: bool = False
    series: Sequence[str] = ("post_id",)
    half_life_months: float | None = 2.0
    trees: int = 3
    depth: int = 3
    step_size: float = 0.25
    validation_share: float = VALIDATION_FRACTION
    seed: int = SEED

    def __post_init__(self):
        if min(self.lags, self.trees) < 0 or not 0 <= self.validation_share < 1:
            raise ValueError(
                "Lags and trees cannot be negative, and the validation share must be from 0 to below 1."
            )

    @property
    def inputs(self) -> list[str]:
        return [
            *CALENDAR_INPUTS,
            *["month_0"] * self.knows_own_month,
            *lag_names(self.lags),
        ]


CALENDAR_ONLY = SlotModelSettings(lags=0)
# For retrospective analysis: equal month weights, each month's own level as a feature, and a low learning rate.
HINDSIGHT = SlotModelSettings(
    knows_own_month=True, half_life_months=None, trees=50, depth=1, step_size=0.1
)


@dataclass(frozen=True)
class SlotModel:
    """A fitted slot model with all the state required for scoring."""

    settings: SlotModelSettings
    trend: DataFrame
    encoding: UsualVolume
    scaler: Scaler
    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        trend: DataFrame,
        month: date,
        settings: SlotModelSettings,
    ) -> Self:
        """Fit on materialized monthly cells from before `month`, using the lag features in `trend`."""
        model, examples = cls.fit_encoding(cells, trend, month, settings)
        can_boost = settings.trees and any(
            moments.row_count for moments in model.scaler.moments.values()
        )
        return (
            replace(model, trees=_fit_boosted_trees(examples, settings))
            if can_boost
            else model
        )

    @classmethod
    def fit_encoding(
        cls,
        cells: DataFrame,
        trend: DataFrame,
        month: date,
        settings: SlotModelSettings,
    ) -> tuple[Self, DataFrame]:
        """Return a baseline model without trees, and examples (`features, label, weight`) to train its correction."""
        cells = with_recency_weight(cells, month, settings.half_life_months)
        encoding = UsualVolume.fit(cells, settings.series)
        examples = _build_tree_examples(_encode(cells, encoding), trend)
        scaler = Scaler.fit(examples, settings.inputs)
        examples = _scale(examples, scaler).select(
            _feature_array(settings), "label", "weight"
        )
        return cls(settings, trend, encoding, scaler, []), examples

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite `prediction` to dated batch or streaming rows, including new posts and unknown day types."""
        return self.predict_from_inputs(with_trend(df, self.trend)).select(
            *df.columns, "prediction"
        )

    def predict_from_inputs(self, df: DataFrame) -> DataFrame:
        """Like `predict`, for rows that already have the trend columns."""
        return self.predict_attached(self.encoding.attach(df)).select(
            *df.columns, "prediction"
        )

    def predict_attached(self, df: DataFrame) -> DataFrame:
        """Like `predict_from_inputs`, for the output of `encoding.attach`. Requires no shuffle."""
        correction = " + ".join(self._tree_expressions()) or "0"
        scaled = _scale(_with_size_class(self.encoding.look_up(df)), self.scaler)
        return scaled.selectExpr("*", f"usual + {_UNIT} * ({correction}) AS prediction")

    def predict_corrected(
        self, df: DataFrame, correction_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Like `predict`, but compute the correction from the features with `correction_fn` instead of the trees."""
        corrected = self._per_tree_cell(
            df, correction_fn(_feature_array(self.settings))
        )
        return corrected.selectExpr(
            *df.columns, f"usual + {_UNIT} * correction AS prediction"
        )

    def predict_step_by_step(self, df: DataFrame) -> DataFrame:
        """Return a cumulative `prediction` for each input row and boosting iteration (`checkpoint`)."""
        tree_outputs = (
            f"cast(array({', '.join(self._tree_expressions())}) AS array<double>)"
        )
        merge_expr = "(sums, tree) -> sums || array(element_at(sums, -1) + tree)"
        cumulative_corrections = F.slice(
            F.expr(f"aggregate({tree_outputs}, array(0D), {merge_expr})"),
            2,
            len(self.trees),
        )
        return (
            self._per_tree_cell(df, cumulative_corrections)
            .select("*", F.posexplode("correction").alias("step", "so_far"))
            .selectExpr(
                *df.columns,
                "step + 1 AS checkpoint",
                f"usual + {_UNIT} * so_far AS prediction",
            )
        )

    def save(self, path: str) -> None:
        """Save the trees, fitted scaler, encoding and trend as a new numbered version.

        The parameters are written last, so an interrupted save leaves the previous version active.
        """
        spark = self.trend.sparkSession
        version_path = f"{path}/version={_get_latest_version(spark, path) + 1}"
        store(self.trend, f"{version_path}/trend")
        self.encoding.save(f"{version_path}/encoding")
        record = {
            "settings": asdict(self.settings),
            "scaler": self.scaler.moments,
            "trees": self.trees,
        }
        write_json_record(spark, record, f"{version_path}/parameters")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a complete model version."""
        return _get_latest_version(spark, path) > 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest complete version. Later saves do not affect the loaded model."""
        version_path = f"{path}/version={_get_latest_version(spark, path)}"
        record = read_json_record(spark, f"{version_path}/parameters")
        return cls(
            SlotModelSettings(**record["settings"]),
            spark.read.parquet(f"{version_path}/trend"),
            UsualVolume.load(spark, f"{version_path}/encoding"),
            Scaler.from_record(record["scaler"]),
            record["trees"],
        )

    def _per_tree_cell(self, df: DataFrame, correction: Column) -> DataFrame:
        """Add `usual` and `correction`, evaluating the correction once per tree cell rather than per row."""
        encoded = _encode(df, self.encoding).withColumn("cell", F.struct(*_TREE_CELL))
        cells = _scale(
            with_trend(encoded.select("cell", "cell.*").distinct(), self.trend),
            self.scaler,
        )
        return encoded.join(
            stage(cells.select("cell", correction.alias("correction"))), "cell", "left"
        )

    def _tree_expressions(self) -> list[str]:
        return [tree_to_sql(tree, _features(self.settings)) for tree in self.trees]


def _features(settings: SlotModelSettings) -> list[str]:
    return [*(f"{name}_z" for name in settings.inputs), "size_class"]


def _feature_array(settings: SlotModelSettings) -> Column:
    return F.array(*_features(settings)).cast("array<double>").alias("features")


def _get_latest_version(spark: SparkSession, path: str) -> int:
    success_markers = glob_paths(spark, f"{path}/version=*/parameters/_SUCCESS")
    return max(
        (
            int(marker.split("/")[-3].removeprefix("version="))
            for marker in success_markers
        ),
        default=0,
    )


def _encode(df: DataFrame, encoding: UsualVolume) -> DataFrame:
    return _with_size_class(encoding.encode(df))


def _with_size_class(encoded: DataFrame) -> DataFrame:
    """Add `size_class`, the log2 bucket of the series level."""
    return encoded.selectExpr("*", "floor(log2(abs(level) + 1)) AS size_class")


def _scale(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add z-score columns, in single precision so that rounding noise cannot move a value across a split threshold."""
    return df.withColumns(
        {f"{name}_z": scaler.z_score(name).cast("float") for name in scaler.moments}
    )


def _build_tree_examples(encoded_cells: DataFrame, trend: DataFrame) -> DataFrame:
    """Compute each tree cell's target correction. Weighting by `_UNIT` squared keeps the loss on the volume scale."""
    total_weight = f"sum(weight * slots * {_UNIT} * {_UNIT})"
    examples = encoded_cells.groupBy(*_TREE_CELL).agg(
        stable(
            f"sum(weight * {_UNIT} * (amount - slots * usual)) / {total_weight}"
        ).alias("label"),
        F.exp(stable(f"ln({total_weight})")).alias("weight"),
    )
    # The sort must come last, because the optimizer drops a sort that feeds a join.
    partitioned = with_trend(examples, trend).repartition(_BOOSTING_TASKS, *_TREE_CELL)
    return checkpoint(partitioned.sortWithinPartitions(*_TREE_CELL))


def _fit_boosted_trees(examples: DataFrame, settings: SlotModelSettings) -> list[Tree]:
    regressor = GBTRegressor(
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        maxBins=64,
        weightCol="weight",
        seed=settings.seed,
    )
    return extract_trees(
        regressor.fit(
            examples.withColumn("features", array_to_vector(F.col("features")))
        )
    )
