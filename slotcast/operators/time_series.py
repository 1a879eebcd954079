"""Time series analysis of each post's daily volume. A series has at most one total per date."""

from datetime import date
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.amounts import ratio_if_positive
from slotcast.functions.dates import month_start
from slotcast.operators.totals import repartition_by_post

MAX_LAG_DAYS = 31
# Smoothing factors: the fraction of each forecast error applied to the level and to the slope.
LEVEL_SMOOTHING = 0.3
SLOPE_SMOOTHING = 0.03
MIN_SEGMENT_DAYS = 20
# A split must reduce the segment's squared error to less than this percentage of its original value.
SPLIT_THRESHOLD_PERCENT = 70
IPF_ITERATIONS = 10

# Split gains within this relative tolerance may be misordered by floating-point error.
_TIE_TOLERANCE = 1e-9


def weekly_decomposition(daily_totals: DataFrame) -> DataFrame:
    """Decompose daily volume into centred 7-day trend x weekday factor x remainder. Missing days are filled with 0."""
    post_window = Window.partitionBy("post_id").orderBy("work_date")
    range_end = F.coalesce(
        F.date_sub(F.lead("work_date").over(post_window), 1), "work_date"
    )
    date_ranges = repartition_by_post(daily_totals).withColumn("through", range_end)
    # Fill gaps one year at a time so that an outlier date far in the future does not create a huge array.
    yearly_chunks = date_ranges.withColumn(
        "start", F.expr("explode(sequence(work_date, through, INTERVAL 365 DAYS))")
    )
    filled = yearly_chunks.withColumn(
        "day", F.expr("explode(sequence(start, least(through, start + 364)))")
    ).select(
        "post_id",
        F.col("day").alias("work_date"),
        F.when(F.col("day") == F.col("work_date"), F.col("amount"))
        .otherwise(0)
        .alias("amount"),
    )
    week_window = post_window.rowsBetween(-3, 3)
    detrended = ratio_if_positive(F.col("amount"), F.col("trend"))
    return (
        filled.withColumn(
            "trend",
            F.when(
                F.count("*").over(week_window) == 7,
                F.sum("amount").over(week_window) / 7,
            ),
        )
        .withColumn(
            "weekday_factor",
            F.avg(detrended).over(
                Window.partitionBy("post_id", F.weekday("work_date"))
            ),
        )
        .withColumn("remainder", ratio_if_positive(detrended, F.col("weekday_factor")))
    )


def autocorrelation(daily_totals: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Compute the Pearson autocorrelation of each post's totals at lags of 1 to `max_lag` calendar days.

    Lagged values come from a lookback window, so the pairs are built and aggregated without being shuffled.
    """
    lookback_window = (
        Window.partitionBy("post_id")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(-max_lag, -1)
    )
    pairs = (
        repartition_by_post(daily_totals)
        .withColumn(
            "recent",
            F.collect_list(F.struct("work_date", "amount")).over(lookback_window),
        )
        .withColumn("earlier", F.explode("recent"))
        .select(
            "post_id",
            F.datediff("work_date", "earlier.work_date").alias("lag_days"),
            "amount",
            F.col("earlier.amount").alias("lagged"),
        )
    )
    is_defined = (
        (F.count("*") >= 3) & _is_non_constant("amount") & _is_non_constant("lagged")
    )
    correlation = F.try_divide(
        F.covar_pop("amount", "lagged"), F.stddev_pop("amount") * F.stddev_pop("lagged")
    )
    return pairs.groupBy("post_id", "lag_days").agg(
        F.count("*").alias("pairs"),
        F.when(is_defined, correlation).alias("correlation"),
    )


def fit_linear_trend(daily_totals: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares line to each post's totals, returning the slope per day and the intercept at `origin`."""
    day_no = F.datediff("work_date", F.lit(origin))
    return (
        daily_totals.groupBy("post_id")
        .agg(
            F.count("*").alias("days"),
            F.when(_is_non_constant("amount"), F.regr_slope("amount", day_no))
            .otherwise(0.0)
            .alias("slope"),
            F.regr_intercept("amount", day_no).alias("intercept"),
            F.when(_is_non_constant("amount"), F.regr_r2("amount", day_no)).alias(
                "r_squared"
            ),
        )
        .where("days >= 3")
    )


def exponential_smoothing(daily_totals: DataFrame) -> DataFrame:
    """Apply Holt's linear smoothing per post and day type, adding the one-step forecast `expected` and new `level`."""
    forecast_expr = f"""aggregate(
        days,
        named_struct('next', double(NULL), 'slope', 0D, 'steps', cast(array() AS array<double>)),
        (state, day) -> named_struct(
            'next', nvl(state.next + {LEVEL_SMOOTHING}D * (day.amount - state.next), day.amount)
                    + (state.slope + {SLOPE_SMOOTHING}D * nvl(day.amount - state.next, 0)),
            'slope', state.slope + {SLOPE_SMOOTHING}D * nvl(day.amount - state.next, 0),
            'steps', state.steps || array(state.next)),
        state -> state.steps)"""
    series = _collect_series(daily_totals, "day_type").withColumn(
        "expected", F.expr(forecast_expr)
    )
    forecasts = series.select(
        "post_id", "day_type", F.inline(F.arrays_zip("days", "expected"))
    )
    level_expr = f"nvl(expected + {LEVEL_SMOOTHING}D * (days.amount - expected), days.amount) AS level"
    return forecasts.selectExpr(
        "post_id", "days.work_date", "day_type", "days.amount", "expected", level_expr
    )


def segment_by_level(daily_totals: DataFrame) -> DataFrame:
    """Split each post's totals at change points in the mean, using binary segmentation."""

    @F.pandas_udf("array<struct<start: int, days: int, mean_amount: double>>")
    def segment(amounts: pd.Series) -> pd.Series:
        return amounts.map(_run_binary_segmentation)

    series = _collect_series(daily_totals).withColumns(
        {"dates": F.col("days.work_date"), "cut": segment("days.amount")}
    )
    return series.select("post_id", "dates", F.inline_outer("cut")).select(
        "post_id",
        F.get("dates", F.col("start")).alias("start_date"),
        F.get("dates", F.col("start") + F.col("days") - 1).alias("end_date"),
        F.col("days").cast("long"),
        "mean_amount",
    )


def _run_binary_segmentation(amounts: np.ndarray) -> list[dict]:
    boundaries = [0, len(amounts)]
    pending = [(0, len(amounts))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(amounts[start:end]):
            boundaries.append(start + split)
            pending += [(start, start + split), (start + split, end)]
    segments = pairwise(sorted(boundaries))
    return [
        {"start": start, "days": end - start, "mean_amount": amounts[start:end].mean()}
        for start, end in segments
    ]


def _find_best_split(amounts: np.ndarray) -> int | None:
    """Return the earliest split with the largest gain (reduction in squared error), if it exceeds the threshold.

    Prefix sums give the gains of all splits at once. Exact rational arithmetic is used only to resolve near ties.
    """
    num_days = len(amounts)
    splits = np.arange(MIN_SEGMENT_DAYS, num_days - MIN_SEGMENT_DAYS + 1)
    # Offsets from the minimum always fit in uint64 and preserve small differences between very large amounts.
    offsets = (amounts - amounts.min()).astype(np.uint64)
    if not len(splits) or not offsets.any():
        return None
    deviations = offsets - offsets.mean()
    gains = (
        np.cumsum(deviations)[splits - 1] ** 2
        * num_days
        / (splits * (num_days - splits))
    )
    min_gain = (100 - SPLIT_THRESHOLD_PERCENT) * (deviations @ deviations) / 100
    candidate_mask = gains > max(gains.max(), min_gain) * (1 - _TIE_TOLERANCE)
    if candidate_mask.sum() + (gains.max() < min_gain * (1 + _TIE_TOLERANCE)) > 1:
        splits, scaled_deviations = splits[candidate_mask], offsets.astype(
            object
        ) * num_days - sum(offsets.tolist())
        gains = np.array(
            [
                Fraction(
                    scaled_deviations[:split].sum() ** 2 * num_days,
                    split * (num_days - split),
                )
                for split in splits.tolist()
            ]
        )
        min_gain = Fraction(
            (100 - SPLIT_THRESHOLD_PERCENT) * (scaled_deviations @ scaled_deviations),
            100,
        )
    return int(splits[gains.argmax()]) if gains.max() > min_gain else None


def fit_seasonal_factors(slots: DataFrame) -> DataFrame:
    """Fit each post's mean slot volume as month factor x day type factor x slot factor.

    Iterative proportional fitting needs only the post's sums per month, day type and slot, so all iterations run
    in one task per post. The sums are computed there too, since a map-side task has few rows per cell to combine.
    """
    repartitioned = repartition_by_post(slots)
    cells = repartitioned.groupBy("post_id", month_start(), "day_type", "periods").agg(
        F.count("*").alias("days"),
        F.sum(F.greatest("amount", F.lit(0))).alias("amount"),
    )
    schema = f"{cells.schema.toDDL()}, fitted double"
    return cells.groupBy("post_id").applyInPandas(_fit_factors, schema)


def _fit_factors(cells: pd.DataFrame) -> pd.DataFrame:
    day_counts = cells["days"].to_numpy()
    fitted = np.ones(len(cells))
    groupings = [
        pd.factorize(cells[name])[0] for name in ["month_start", "day_type", "periods"]
    ]
    marginals = [np.bincount(group_ids, cells["amount"]) for group_ids in groupings]
    for _ in range(IPF_ITERATIONS):
        for group_ids, actual in zip(groupings, marginals):
            modelled = np.bincount(group_ids, day_counts * fitted)
            fitted *= np.divide(
                actual, modelled, out=np.zeros_like(modelled), where=modelled != 0
            )[group_ids]
    return cells.assign(fitted=fitted)


def _collect_series(daily_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each series into one row, with a `days` array sorted by date."""
    sorted_days = F.sort_array(F.collect_list(F.struct("work_date", "amount")))
    return (
        repartition_by_post(daily_totals)
        .groupBy("post_id", *group_cols)
        .agg(sorted_days.alias("days"))
    )


def _is_non_constant(column: str) -> Column:
    """Check whether a column varies. Compares min and max because rounding error can make a zero variance nonzero."""
    return F.min(column) < F.max(column)
