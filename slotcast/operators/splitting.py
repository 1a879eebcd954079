"""Deterministic, stratified train/validation splitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import SEED, SLOT_KEY
from slotcast.operators.totals import POST_MONTH_KEY, drop_null_keys, with_month_no

VALIDATION_FRACTION = 0.2


def validation_size(row_count: Column, fraction: float = VALIDATION_FRACTION) -> Column:
    """Return the number of rows to hold out: `fraction` of `row_count`, rounded to the nearest integer."""
    return F.floor(row_count * fraction + 0.5)


def with_split(
    slots: DataFrame,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
    per_post: DataFrame | None = None,
) -> DataFrame:
    """Add a `split` column: 'validation' for exactly `fraction` of each post's slot rows, otherwise 'train'.

    Each of a post's months is sampled separately, with quotas rounded cumulatively so that they sum to the post's
    validation size. No window partition therefore holds more than one month of a post's rows. Months and rows are
    ordered by a seeded hash, so the split is deterministic across reruns, task retries and partitionings.

    The columns of `per_post` are also added. They are joined to the quotas to avoid another join on the slot rows.
    """
    slots_with_month = with_month_no(slots)
    month_window = Window.partitionBy("post_id").orderBy(
        F.xxhash64(F.lit(seed), *POST_MONTH_KEY), "month_no"
    )
    cumulative_count = F.sum("count").over(month_window)
    quota = validation_size(cumulative_count, fraction) - validation_size(
        cumulative_count - F.col("count"), fraction
    )
    quotas = (
        slots_with_month.groupBy(*POST_MONTH_KEY)
        .count()
        .select(*POST_MONTH_KEY, quota.alias("quota"))
    )
    quotas = quotas.join(per_post, "post_id", "left") if per_post else quotas
    sampling_window = Window.partitionBy(*POST_MONTH_KEY).orderBy(
        F.xxhash64(F.lit(seed), *SLOT_KEY), "work_date", "periods"
    )
    # Repartition explicitly: the window's own shuffle would include every row's hash, which does not compress.
    ranked = (
        slots_with_month.repartition(*POST_MONTH_KEY)
        .withColumn("place", F.row_number().over(sampling_window))
        .join(quotas, POST_MONTH_KEY)
    )
    per_post_cols = quotas.drop(*POST_MONTH_KEY, "quota").columns
    return ranked.selectExpr(
        *slots.columns,
        *per_post_cols,
        "if(place <= quota, 'validation', 'train') AS split"
    )


def with_split_by_post(
    slots: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add the same split as `with_split`, for per-post processing. Input partitioned by post is not reshuffled.

    Each window partition holds an entire post, which has at most one row per date and slot.
    """
    hashes = {
        "month_hash": F.xxhash64(F.lit(seed), *POST_MONTH_KEY),
        "row_hash": F.xxhash64(F.lit(seed), *SLOT_KEY),
    }
    hashed = with_month_no(
        drop_null_keys(slots, ["post_id"]).repartition("post_id")
    ).withColumns(hashes)
    month_window = Window.partitionBy("post_id").orderBy("month_hash", "month_no")
    sampling_window = month_window.orderBy(
        "month_hash", "month_no", "row_hash", "work_date", "periods"
    )
    ranked = hashed.withColumn("place", F.row_number().over(sampling_window))
    with_counts = ranked.withColumns(
        {
            "before": F.rank().over(month_window) - 1,
            "through": F.count("*").over(month_window),
        }
    )
    quota = validation_size(F.col("through"), fraction) - validation_size(
        F.col("before"), fraction
    )
    split = F.when(F.col("place") - F.col("before") <= quota, "validation").otherwise(
        "train"
    )
    return with_counts.select(*slots.columns, split.alias("split"))


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter(F.col("split") == "train")


def validation_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the validation set."""
    return df.filter(F.col("split") == "validation")
