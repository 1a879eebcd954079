"""Pipeline steps from trend features to model predictions, in execution order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, FORECAST_MONTH, NAMED_POSTS, SLOT_KEY
from slotcast.functions.codes import named_post_code
from slotcast.models import training
from slotcast.models.slot_model import SlotModelSettings
from slotcast.operators import encoding
from slotcast.operators.preprocessing import Preprocessor
from slotcast.operators.scaling import Scaler, numeric_columns
from slotcast.operators.trend import CALENDAR_INPUTS, TREND_INPUTS
from slotcast.plans.months import (
    cells_before,
    get_horizon,
    slots_before,
    get_slot_totals,
)
from slotcast.plans.shared_sql import SLOTS_CTE, TREND_CTE, z_score, z_scores
from slotcast.plans.steps.trend import drop_incomplete_rows
from slotcast.sources.storage import stage
from slotcast.sources.tables import Tables

_INPUTS = ", ".join(TREND_INPUTS)
_Z_SCORES = ", ".join(
    f"{z_score(name, 'history_rows')} AS {name}_z" for name in TREND_INPUTS
)


def _post_one_hot_sql(offset: int) -> str:
    return f"""[(dense_rank() OVER (ORDER BY post_id) - 1 + {offset})::INT] AS hot_positions,
               (count(DISTINCT post_id) OVER () + {offset})::INT AS width"""


def select_columns(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Select the history columns used by the calendar-only model: post, slot, day type and amount."""
    return slots_before(Tables(spark, data_dir), month).select(
        "post_id", *CALENDAR_INPUTS, "amount"
    )


SELECT_COLUMNS_SQL = f"WITH {TREND_CTE} SELECT post_id, periods, wkd, amount FROM past"


def split_features_label(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return the trend model's unscaled features and label."""
    return drop_incomplete_rows(spark, data_dir, month).select(
        *DAY_KEY, *TREND_INPUTS, F.col("amount").alias("label")
    )


SPLIT_FEATURES_LABEL_SQL = f"WITH {TREND_CTE} SELECT work_date, post_id, {_INPUTS}, amount AS label FROM history_rows"


def select_numeric(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Select all numeric features for scaling, including the slot and encoded day type."""
    features_df = split_features_label(spark, data_dir, month).drop("label")
    return features_df.select(*numeric_columns(features_df))


SELECT_NUMERIC_SQL = f"WITH {TREND_CTE} SELECT {_INPUTS} FROM history_rows"


def standardize(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Standardize the numeric features of the history rows to z-scores."""
    df = split_features_label(spark, data_dir, month)
    return df.select(
        *SLOT_KEY,
        *Scaler.fit(df, numeric_columns(df.drop("label"))).z_scores(),
        "label",
    )


STANDARDIZE_SQL = f"WITH {TREND_CTE} SELECT work_date, post_id, periods, {_Z_SCORES}, amount AS label FROM history_rows"


def encode_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fixed post code to slot totals. The code is null for all but the named posts."""
    return get_slot_totals(Tables(spark, data_dir)).withColumn(
        "post", named_post_code()
    )


ENCODE_POST_SQL = f"""
WITH {SLOTS_CTE} SELECT work_date, post_id, periods, amount, CASE post_id WHEN 'A' THEN 0 WHEN 'B' THEN 1 END AS post
FROM slots
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each slot total's post across all posts, as an active index and a vector size."""
    slots_df = stage(get_slot_totals(Tables(spark, data_dir)))
    return (
        Preprocessor.fit(slots_df.select("post_id")).transform(slots_df).drop("scaled")
    )


ONE_HOT_SQL = f"WITH {SLOTS_CTE} SELECT work_date, post_id, periods, amount, {_post_one_hot_sql(0)} FROM slots"


def preprocess_features(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Scale the numeric features of the history rows and one-hot encode posts without dropping a category."""
    df = split_features_label(spark, data_dir, month)
    encoded_df = Preprocessor.fit(df.drop("label")).transform(df)
    return encoded_df.select(*SLOT_KEY, "scaled", "hot_positions", "width", "label")


PREPROCESS_FEATURES_SQL = f"""
WITH {TREND_CTE}
SELECT work_date, post_id, periods, {z_scores(TREND_INPUTS, "history_rows")} AS scaled,
       {_post_one_hot_sql(len(TREND_INPUTS))}, amount AS label
FROM history_rows
"""


def assemble_features(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Assemble the dense network's eleven features into an array column and cast the label to double."""
    df = standardize(spark, data_dir, month).withColumns(
        encoding.one_hot("post_id", NAMED_POSTS)
    )
    features = F.array(*df.drop(*SLOT_KEY, "label").columns).cast("array<double>")
    return df.select(
        *SLOT_KEY, features.alias("features"), F.col("label").cast("double")
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {TREND_CTE}
SELECT work_date, post_id, periods,
       {z_scores(TREND_INPUTS, "history_rows")} || [(post_id = 'A')::DOUBLE, (post_id = 'B')::DOUBLE] AS features,
       amount::DOUBLE AS label
FROM history_rows
"""


def fit_regressor(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Fit the forecasting model with a 20% holdout and return its training and validation errors."""
    return training.fit_with_holdout(
        slots_before(Tables(spark, data_dir), month), month, SlotModelSettings()
    ).scores()


def predict_horizon(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Fit the forecasting model with no holdout and return its raw predictions without writing files."""
    tables = Tables(spark, data_dir)
    model = training.fit_on_all(cells_before(tables, month), month, SlotModelSettings())
    return model.predict(get_horizon(tables, month)).select(*SLOT_KEY, "prediction")
