"""Per-post daily volume models: the post's recent level multiplied by a factor for the day category (`kind`).

Normal workdays and weekends are categorized by weekday; holidays and swapped days have their own categories. All
posts are fitted independently and in parallel, with a single shuffle of their daily totals.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, NORMAL_WEEKEND, NORMAL_WORKDAY, WORKING_DAY_TYPES
from slotcast.functions.amounts import ratio_if_positive, whole_amount
from slotcast.operators.calendar import with_day_type
from slotcast.operators.totals import repartition_by_post

LEVEL_HALF_LIFE_DAYS = 14
_SATURDAY = 5


def fit_daily_models(
    daily_totals: DataFrame,
    calendar: DataFrame,
    half_life_days: float = LEVEL_HALF_LIFE_DAYS,
) -> DataFrame:
    """Fit one row per post: `level`, `factors` by day category, and `rest_factor` for unseen non-working categories."""

    def post_window(*columns: Column | str) -> WindowSpec:
        return Window.partitionBy("post_id", *columns)

    def ratio_to_baseline(*columns: str) -> Column:
        return ratio_if_positive(
            F.sum("amount").over(post_window(*columns)),
            F.sum("base").over(post_window(*columns)),
        )

    # Normalize each day by its month's workday mean to keep growth and level shifts out of the factors.
    month_window = post_window(F.trunc("work_date", "month"))
    baseline = F.coalesce(
        F.avg(F.when(F.col("is_workday"), F.col("amount"))).over(month_window),
        F.avg("amount").over(month_window),
    )
    age_days = F.datediff(F.max("work_date").over(post_window()), "work_date")
    days_with_factors = (
        repartition_by_post(_with_day_kind(daily_totals, calendar))
        .withColumn("base", baseline)
        .withColumns(
            {
                "factor": F.coalesce(ratio_to_baseline("kind"), F.lit(1.0)),
                "broad_factor": ratio_to_baseline("is_workday"),
                "weight": F.pow(F.lit(0.5), age_days / half_life_days),
            }
        )
    )
    level = ratio_if_positive(
        F.sum(F.expr("weight * amount")), F.sum(F.expr("weight * factor"))
    )
    return days_with_factors.groupBy("post_id").agg(
        F.count("*").alias("days"),
        F.coalesce(level, F.lit(0.0)).alias("level"),
        F.map_from_entries(
            F.sort_array(F.collect_set(F.struct("kind", "factor")))
        ).alias("factors"),
        F.coalesce(
            F.max(F.when(~F.col("is_workday"), F.col("broad_factor"))), F.lit(0.0)
        ).alias("rest_factor"),
    )


def forecast_days(
    parameters: DataFrame, day_template: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Forecast an integer amount for each template row; null for posts without a fitted model."""
    fallback_factor = F.when(F.col("is_workday"), 1.0).otherwise(F.col("rest_factor"))
    factor = F.coalesce(F.col("factors")[F.col("kind")], fallback_factor)
    joined = _with_day_kind(day_template, calendar).join(parameters, "post_id", "left")
    return joined.select(
        *DAY_KEY, whole_amount(F.round(F.col("level") * factor)).alias("amount")
    )


def _with_day_kind(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `kind` and `is_workday`. Missing or unknown day types default to a normal workday or weekend by weekday."""
    weekday = F.weekday("work_date")
    default_day_type = F.when(weekday < _SATURDAY, NORMAL_WORKDAY).otherwise(
        NORMAL_WEEKEND
    )
    day_type = F.when(F.col("wkd").isNotNull(), F.col("day_type")).otherwise(
        default_day_type
    )
    kind = F.when(
        day_type.isin(NORMAL_WORKDAY, NORMAL_WEEKEND), F.concat(day_type, weekday)
    ).otherwise(day_type)
    return with_day_type(df, calendar, "left").select(
        *df.columns,
        kind.alias("kind"),
        day_type.isin(WORKING_DAY_TYPES).alias("is_workday")
    )
