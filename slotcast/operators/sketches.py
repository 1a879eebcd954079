"""Approximate aggregations using fixed-size, mergeable sketches where exact results would need a large shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY
from slotcast.functions.amounts import total
from slotcast.functions.dates import month_start
from slotcast.operators.totals import drop_null_keys
from slotcast.sources.storage import checkpoint

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13
# Quantile estimates have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With this many counters, the error in a frequent value's count is less than 0.2% of the total row count.
_NUM_COUNTERS = 2000
# Sketches are first merged across this many tasks, so that no task receives one from every input split.
_MERGE_TASKS = 256


def amount_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of amounts per post and month. Sketches ignore nulls, so `has_null` tracks them."""
    return (
        drop_null_keys(history, DAY_KEY)
        .groupBy("post_id", month_start())
        .agg(
            F.hll_sketch_agg("amount", _REGISTER_BITS).alias("sketch"),
            F.bool_or(F.col("amount").isNull()).alias("has_null"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct amounts for each post."""
    cumulative_window = Window.partitionBy("post_id").orderBy("month_start")

    def estimate(sketch: Column, has_null: Column) -> Column:
        return F.hll_sketch_estimate(sketch) + has_null.cast("long")

    return sketches.select(
        "post_id",
        "month_start",
        estimate(F.col("sketch"), F.col("has_null")).alias("month_distinct"),
        estimate(
            F.hll_union_agg("sketch").over(cumulative_window),
            F.bool_or("has_null").over(cumulative_window),
        ).alias("running_distinct"),
    )


def estimate_slot_quantiles(slots: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the totals per day type and slot, across all posts."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    slot_stats = slots.groupBy("day_type", "periods").agg(
        F.count("*").alias("slots"),
        F.percentile_approx(
            "amount", list(probabilities.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return slot_stats.select("day_type", "periods", "slots", *quantiles)


def find_frequent_biz_types(history: DataFrame) -> DataFrame:
    """Find all business types with at least 1% of the rows in a single pass. Types below 0.5% are never returned."""
    partial_counts = checkpoint(
        drop_null_keys(history, ["biz_type"])
        .select("biz_type", (F.spark_partition_id() % _MERGE_TASKS).alias("part"))
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k(biz_type, {_NUM_COUNTERS}, {_NUM_COUNTERS})").alias(
                "frequent"
            ),
            F.count("*").alias("rows"),
        )
    )
    # The threshold is midway between 0.5% and 1% to allow for estimation error in either direction.
    threshold = 0.0075 * partial_counts.agg(total("rows")).first()[0]
    return (
        partial_counts.select(F.inline("frequent").alias("biz_type", "estimate"))
        .groupBy("biz_type")
        .agg(F.sum("estimate").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= threshold)
    )
