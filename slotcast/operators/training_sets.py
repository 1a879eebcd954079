"""Scaled, encoded and split datasets for the calendar-only model and the trend model."""

import math
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.domain import SLOT_KEY
from slotcast.functions.codes import named_post_code
from slotcast.operators.encoding import post_vocabulary, with_post_index
from slotcast.operators.scaling import Scaler
from slotcast.operators.splitting import with_split
from slotcast.operators.trend import (
    CALENDAR_INPUTS,
    FORECAST_INPUTS,
    TREND_INPUTS,
    join_trend_and_drop_incomplete,
    monthly_levels_from_cells,
    build_trend_table,
    with_trend,
)
from slotcast.sources.storage import checkpoint, create_local_dataframe

# Slot rows that share this key have the same trend features and post flags.
SUMMARY_KEY = ["month_start", "wkd", "periods", "named_post"]


def build_calendar_train_set(slots: DataFrame) -> DataFrame:
    """Build a split training set of scaled slot, scaled day type, post index and label from dated slot totals."""
    scaled_cols = Scaler.fit(slots, CALENDAR_INPUTS).z_scores()
    split_slots = with_split(slots, per_post=post_vocabulary(slots))
    return split_slots.select(
        *SLOT_KEY, "split", *scaled_cols, "post_index", F.col("amount").alias("label")
    )


def build_calendar_horizon_set(horizon: DataFrame) -> DataFrame:
    """Build calendar-only features for the horizon, fitting the scaler and post index on the horizon itself."""
    scaled_cols = Scaler.fit(horizon, CALENDAR_INPUTS).z_scores()
    return with_post_index(horizon, post_vocabulary(horizon)).select(
        *SLOT_KEY, *scaled_cols, "post_index"
    )


class TrendInputs:
    """Trend table and scaler for the nine trend features, built from the monthly cells before `month`.

    The features depend only on month, day type and slot, so one pass aggregates the history into a summary whose
    size is independent of the number of posts. Everything else is derived from it. `summary` holds the rows that
    have all nine features, with named posts grouped separately and any `extra_aggs` included.
    """

    def __init__(self, cells: DataFrame, month: date, *extra_aggs: Column):
        summary = checkpoint(
            with_named_post(cells)
            .groupBy(*SUMMARY_KEY)
            .agg(
                F.sum("slots").alias("slots"),
                F.sum("amount").alias("amount"),
                *extra_aggs,
            )
        )
        self.trend = checkpoint(
            build_trend_table(monthly_levels_from_cells(summary), month)
        )
        self.summary = join_trend_and_drop_incomplete(summary, self.trend)
        self.scaler = Scaler.fit_cells(self.summary, TREND_INPUTS)

    @classmethod
    def of_slots(cls, slots: DataFrame, month: date, *extra_aggs: Column) -> Self:
        """Create an instance from dated slot totals instead of monthly cells."""
        return cls(slots.withColumn("slots", F.lit(1)), month, *extra_aggs)


def scale_horizon(horizon: DataFrame, trend: DataFrame, scaler: Scaler) -> DataFrame:
    """Scale horizon rows with the history's scaler. Fitting on the horizon would scale its constant lags to 0."""
    forecast_scaler = Scaler({name: scaler.moments[name] for name in FORECAST_INPUTS})
    return with_trend(horizon, trend).select(*SLOT_KEY, forecast_scaler.features())


def with_named_post(df: DataFrame) -> DataFrame:
    """Add `named_post`, the remaining `SUMMARY_KEY` column, to dated rows."""
    return df.withColumn("named_post", named_post_code())


def trend_train_set(slots: DataFrame, horizon: DataFrame, month: date) -> DataFrame:
    """Build the trend model's train, validation and horizon rows. History and horizon are scaled independently."""
    inputs = TrendInputs.of_slots(slots, month)
    # Drop the trend columns so that the split does not shuffle them.
    complete_slots = join_trend_and_drop_incomplete(slots, inputs.trend).select(
        *slots.columns
    )
    vocabulary = post_vocabulary(complete_slots)
    history_set = with_trend(
        with_split(complete_slots, per_post=vocabulary), inputs.trend
    )
    horizon = with_trend(horizon, inputs.trend)
    horizon_set = with_post_index(horizon, vocabulary).withColumn(
        "split", F.lit("horizon")
    )
    history_set = history_set.select(
        *SLOT_KEY,
        "split",
        inputs.scaler.features(),
        "post_index",
        F.col("amount").alias("label"),
    )
    horizon_set = horizon_set.select(
        *SLOT_KEY, "split", Scaler.fit(horizon, TREND_INPUTS).features(), "post_index"
    )
    return history_set.unionByName(horizon_set, allowMissingColumns=True)


def compute_input_statistics(slots: DataFrame, month: date) -> DataFrame:
    """Compute each trend feature's row count, mean, standard deviation and correlation with the slot total."""
    dispersion_aggs = (
        F.var_pop("amount").alias("variance"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )
    inputs = TrendInputs.of_slots(slots, month, *dispersion_aggs)
    correlations = _compute_correlations(inputs.summary, inputs.scaler)
    return create_local_dataframe(
        slots.sparkSession,
        [
            (name, *moments, correlations.get(name))
            for name, moments in inputs.scaler.moments.items()
        ],
        "feature string, row_count bigint, mean double, deviation double, correlation double",
    )


def _compute_correlations(summary: DataFrame, scaler: Scaler) -> dict[str, float]:
    """Return each non-constant feature's Pearson correlation, or an empty dict if the slot totals are constant."""
    global_stats = summary.selectExpr(
        "sum(slots)", "sum(double(amount))", "min(lowest) < max(highest)"
    )
    count, total_amount, has_variance = global_stats.first()
    if not has_variance:
        return {}
    feature_names = [
        name for name, moments in scaler.moments.items() if moments.deviation
    ]
    slot_count = F.col("slots")
    centered_mean = F.col("amount") / slot_count - total_amount / count
    sum_of_squares, *cross_products = summary.select(
        F.sum(slot_count * (F.col("variance") + centered_mean * centered_mean)),
        *[
            F.sum(slot_count * centered_mean * scaler.z_score(name))
            for name in feature_names
        ],
    ).first()
    return {
        name: product / math.sqrt(sum_of_squares * (count - 1))
        for name, product in zip(feature_names, cross_products)
    }
