"""Slot forecast variants: multi-month, per business type, quantile and historical-mean forecasts."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import SLOT_KEY, VOLUME_KEY
from slotcast.functions.amounts import integer_divide, whole_amount
from slotcast.functions.dates import before_month, in_month, shift_month
from slotcast.models.slot_model import SlotModelSettings, SlotModel
from slotcast.models.training import fit_on_all
from slotcast.models.usual_volume import UsualVolume, with_recency_weight
from slotcast.operators.calendar import with_day_type
from slotcast.operators.totals import drop_null_keys, monthly_slot_sums
from slotcast.operators.trend import (
    aggregate_history_to_cells,
    aggregate_slots_to_cells,
    monthly_levels_from_slots,
    build_trend_table,
    with_trend,
)
from slotcast.sources.storage import broadcast_if_small, checkpoint, stage

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
PROFILE_MONTHS = 6

# Relative errors are binned on a log scale with a bin width of 1/64, or about 1.6%.
_ERROR_STEPS = 64


def integer_forecast(model: SlotModel, horizon: DataFrame) -> DataFrame:
    """Set `amount` on the dated horizon rows to the model's prediction as a non-negative integer."""
    return (
        model.predict(horizon)
        .withColumn("amount", whole_amount(F.col("prediction")))
        .drop("prediction")
    )


def recursive_forecast(
    model: SlotModel, horizon: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Forecast one month at a time, using each month's predicted level as the next month's first lag."""
    forecasts = []
    for month in (shift_month(first_month, offset) for offset in range(num_months)):
        if forecasts:
            prior_levels = model.trend.filter(
                F.col("month_start") < shift_month(month, -1)
            ).select("month_start", "month_0")
            levels = prior_levels.unionByName(monthly_levels_from_slots(forecasts[-1]))
            model = replace(
                model,
                trend=checkpoint(build_trend_table(levels, month, model.settings.lags)),
            )
        forecast = with_trend(
            integer_forecast(model, horizon.filter(in_month(month))), model.trend
        )
        forecasts.append(
            stage(forecast.select(*SLOT_KEY, "month_start", "month_1", "amount"))
        )
    return reduce(DataFrame.unionByName, forecasts).drop("month_start")


def forecast_biz_types(
    history: DataFrame, calendar: DataFrame, horizon: DataFrame, month: date
) -> DataFrame:
    """Forecast each business type seen for a post and slot last month, with the slot total in `slot_amount`."""
    cells = aggregate_history_to_cells(
        history.filter(before_month(month)), calendar, "biz_type"
    )
    model = fit_on_all(cells, month, SlotModelSettings(series=("post_id", "biz_type")))
    last_month = drop_null_keys(
        history.filter(in_month(shift_month(month, -1))), VOLUME_KEY
    )
    active_types = last_month.select("post_id", "periods", "biz_type").distinct()
    # Each join key has at most 31 horizon rows, so AQE can split a skewed post's business types across tasks.
    # Force sort-merge joins: both staged tables compress so well that Spark would broadcast millions of rows.
    forecast = integer_forecast(
        model, horizon.join(stage(active_types).hint("merge"), ["post_id", "periods"])
    )
    type_forecasts = stage(forecast.select(*SLOT_KEY, "biz_type", "amount"))
    # The number of types per slot is unbounded, so use map-side aggregation and a join instead of a window.
    return type_forecasts.hint("merge").join(
        type_forecasts.groupBy(*SLOT_KEY).agg(F.sum("amount").alias("slot_amount")),
        SLOT_KEY,
    )


def forecast_quantiles(
    slots: DataFrame, horizon: DataFrame, month: date, half_life_months: float = 1.5
) -> DataFrame:
    """Forecast quantiles by scaling the post's baseline volume by quantiles of historical relative errors.

    Small counts have much higher relative variance, so errors are pooled across slots of similar volume.
    For best performance, partition `slots` by post so that each task holds the cells of only a few posts.
    """
    slots = stage(slots)
    encoding = UsualVolume.fit(
        with_recency_weight(aggregate_slots_to_cells(slots), month, half_life_months),
        ["post_id"],
    )
    shifted_baseline = F.greatest("usual", F.lit(0.0)) + 1
    band = F.floor(2 * F.log2(shifted_baseline)).alias("band")
    error_bin = F.round(
        _ERROR_STEPS * F.log((F.greatest("amount", F.lit(0)) + 1.0) / shifted_baseline)
    ).alias("error")
    # The encoding has one row per post. A shuffle hash join streams the slot totals; sort-merge would sort them all.
    hinted_encoding = replace(encoding, table=encoding.table.hint("shuffle_hash"))
    error_counts = (
        hinted_encoding.encode(slots).groupBy("month_start", band, error_bin).count()
    )
    histogram = (
        with_recency_weight(error_counts, month, half_life_months)
        .groupBy("band", "error")
        .agg(F.sum(F.col("weight") * F.col("count")).alias("weight"))
    )
    # Safe to broadcast: the bigint range spans at most 127 bands.
    error_quantiles = F.broadcast(_weighted_quantiles(histogram))

    def predict_quantile(name: str) -> Column:
        return F.greatest(
            shifted_baseline * F.exp(F.coalesce(name, F.lit(0.0)) / _ERROR_STEPS) - 1,
            F.lit(0.0),
        ).alias(name)

    joined = (
        encoding.encode(horizon).select("*", band).join(error_quantiles, "band", "left")
    )
    return joined.select(*SLOT_KEY, *map(predict_quantile, QUANTILES))


def _weighted_quantiles(histogram: DataFrame) -> DataFrame:
    band_window = Window.partitionBy("band")
    cdf = histogram.withColumn(
        "share",
        F.sum("weight").over(band_window.orderBy("error"))
        / F.sum("weight").over(band_window),
    )
    return cdf.groupBy("band").agg(
        *[
            F.min(F.when(F.col("share") >= probability, F.col("error"))).alias(name)
            for name, probability in QUANTILES.items()
        ]
    )


def forecast_profile_means(
    history: DataFrame, calendar: DataFrame, slot_template: DataFrame, month: date
) -> DataFrame:
    """Forecast without a model, using the trailing six-month mean of the most specific matching group.

    `basis` records the group used. The fallback order is post, slot and day type; post and slot; then slot alone.
    """
    recent_history = history.filter(
        in_month(shift_month(month, -PROFILE_MONTHS), PROFILE_MONTHS)
    )
    cells = stage(
        monthly_slot_sums(with_day_type(recent_history, calendar, "left"), "day_type")
    )
    keys_by_basis = {
        "day_type": ["post_id", "periods", "day_type"],
        "post_slot": ["post_id", "periods"],
        "slot": ["periods"],
    }
    horizon = with_day_type(slot_template.filter(in_month(month)), calendar, "left")
    for basis, join_key in keys_by_basis.items():
        basis_mean = F.struct(
            F.lit(basis).alias("basis"),
            integer_divide(F.sum("amount"), F.sum("slots")).alias("mean"),
        )
        means = cells.groupBy(*join_key).agg(basis_mean.alias(f"by_{basis}"))
        horizon = horizon.join(
            means if "post_id" in join_key else broadcast_if_small(means),
            join_key,
            "left",
        )
    best_match = F.coalesce(*[f"by_{basis}" for basis in keys_by_basis])
    return horizon.select(
        *SLOT_KEY,
        F.coalesce(best_match["basis"], F.lit("none")).alias("basis"),
        F.greatest(best_match["mean"], F.lit(0)).alias("amount"),
    )
