"""Evaluate forecasts against actual volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, SLOT_KEY
from slotcast.functions.amounts import is_finite, integer_divide, truncate
from slotcast.functions.dates import month_number, month_start
from slotcast.functions.metrics import error_scores, mse, round_score, smoothed_mape
from slotcast.operators.finalize import daily_forecasts, fill_day_template
from slotcast.operators.totals import daily_totals, drop_null_keys, slot_totals

BACKTEST_MONTHS = 6


def filter_to_date_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter `df` to the date range of `reference_df`. Literal bounds let the scan prune other months."""
    min_date, max_date = reference_df.agg(
        F.min("work_date"), F.max("work_date")
    ).first()
    return df.filter(F.col("work_date").between(F.lit(min_date), F.lit(max_date)))


def join_slot_actuals(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each finite raw `prediction` to the `actual` total for its slot."""
    actuals = slot_totals(filter_to_date_range(history, predictions)).withColumnRenamed(
        "amount", "actual"
    )
    finite_predictions = predictions.filter(is_finite(F.col("amount")))
    return finite_predictions.withColumnRenamed("amount", "prediction").join(
        actuals, SLOT_KEY
    )


def run_scores(pairs: DataFrame) -> DataFrame:
    """Compute each run's mean squared error and smoothed MAPE, rounded to four decimals."""
    return pairs.groupBy("run_id").agg(
        F.count("*").alias("pairs"), *error_scores("actual", "prediction", rounded=True)
    )


def daily_scores(
    predictions: DataFrame, history: DataFrame, day_template: DataFrame
) -> DataFrame:
    """Compute error metrics for the finalized daily forecasts, per run and post."""
    forecasts = fill_day_template(
        daily_forecasts(predictions), day_template
    ).withColumnRenamed("amount", "forecast")
    actuals = daily_totals(
        filter_to_date_range(history, predictions)
    ).withColumnRenamed("amount", "actual")
    return (
        forecasts.join(actuals, DAY_KEY)
        .groupBy("run_id", "post_id")
        .agg(
            F.count("*").alias("days"),
            F.sum("actual").alias("actual"),
            F.sum("forecast").alias("forecast"),
            *error_scores("actual", "forecast"),
        )
    )


def error_breakdown(pairs: DataFrame) -> DataFrame:
    """Compute errors by run, day type and slot, before and after truncating predictions to non-negative integers."""
    actual = F.col("actual")
    prediction = F.col("prediction")
    return pairs.groupBy("run_id", "day_type", "periods").agg(
        F.count("*").alias("pairs"),
        F.avg(actual).alias("mean_actual"),
        F.avg(prediction).alias("mean_prediction"),
        F.count_if(prediction < 0).alias("negatives"),
        mse(actual, prediction).alias("raw_mse"),
        mse(actual, F.greatest(truncate(prediction), F.lit(0.0))).alias("final_mse"),
    )


def rank_runs(pairs: DataFrame) -> DataFrame:
    """Rank each post's runs by smoothed MAPE on their common slots, so omitting hard slots gives no advantage."""
    post_window = Window.partitionBy("post_id")
    scores = (
        pairs.filter("actual != -1")
        .withColumn("predicted_by", F.count("*").over(Window.partitionBy(*SLOT_KEY)))
        .groupBy("post_id", "run_id", "predicted_by")
        .agg(
            F.count("*").alias("slots"),
            smoothed_mape(F.col("actual"), F.col("prediction")).alias("smoothed_mape"),
        )
        .withColumn("candidates", F.size(F.collect_set("run_id").over(post_window)))
        .filter("predicted_by = candidates")
        .drop("predicted_by", "candidates")
    )
    rank_window = post_window.orderBy(round_score(F.col("smoothed_mape")), "run_id")
    return scores.withColumn("position", F.row_number().over(rank_window))


def error_bands(pairs: DataFrame) -> DataFrame:
    """Compute exact 10th, 50th and 90th error percentiles per run and post, from one error per date and slot."""
    errors = pairs.groupBy("run_id", "post_id").agg(
        F.count("*").alias("pairs"),
        F.sort_array(F.collect_list(F.expr("actual - prediction"))).alias("errors"),
    )

    def get_decile(decile: int) -> Column:
        return F.element_at(
            "errors", integer_divide(F.col("pairs") * decile + 9, F.lit(10)).cast("int")
        )

    bands = {
        "low_error": get_decile(1),
        "median_error": get_decile(5),
        "high_error": get_decile(9),
    }
    return errors.withColumns(bands).drop("errors")


def backtest_profile_means(
    slots: DataFrame, lookback_months: int = BACKTEST_MONTHS
) -> DataFrame:
    """Backtest predicting each slot by its mean for the same day type in prior months, scored per post and month.

    A single window evaluates all forecast origins at once.
    """
    lookback_window = (
        Window.partitionBy("post_id", "periods", "wkd")
        .orderBy("month_no")
        .rangeBetween(-lookback_months, -1)
    )
    indexed_df = slots.withColumn("month_no", month_number("work_date"))
    predictions = indexed_df.withColumn("mean", F.avg("amount").over(lookback_window))
    return (
        drop_null_keys(predictions, ["mean"])
        .groupBy("post_id", month_start())
        .agg(F.count("*").alias("pairs"), *error_scores("amount", "mean"))
    )


def split_scores(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count and `prediction` error metrics for each split, rounded to four decimals."""
    scores = error_scores("amount", "prediction", rounded=True)
    return predictions.groupBy(*group_cols, "split").agg(
        F.count("*").alias("row_count"), *scores
    )
