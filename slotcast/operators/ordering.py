"""Distributed row numbers and running totals for data too large for a single task.

A plain window function moves a whole group, or the whole table, into one partition. These operators instead
range-partition the rows evenly and compute each partition's offset from small per-partition aggregates.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.sources.storage import checkpoint

# monotonically_increasing_id stores the row index within each partition in the lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by `order_by` and add `position`, the one-based global row number."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("range_no").count().collect())
    offsets = np.cumsum(
        [1]
        + [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    position = F.get(F.lit(offsets), F.col("range_no")) + F.col("row_in_range")
    return sorted_df.select(*df.columns, position.alias("position"))


def with_running_total(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add each row's `position` in its group, the inclusive `running_total` of `value_col`, and the `group_total`."""
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    segment_key = ["range_no", *group_cols]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sorted_df.groupBy(*segment_key)
        .agg(F.count("*").alias("piece_rows"), F.sum(value_col).alias("piece_total"))
        .select(
            *segment_key,
            F.coalesce(F.sum("piece_rows").over(preceding_window), F.lit(0)).alias(
                "rows_before"
            ),
            F.coalesce(F.sum("piece_total").over(preceding_window), F.lit(0)).alias(
                "total_before"
            ),
            F.sum("piece_total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*segment_key)
        .orderBy("row_in_range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(offsets, segment_key).select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(running_window)).alias("position"),
        (F.col("total_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "group_total",
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into range partitions. Bounds are sampled, so checkpoint to give every consumer the same partitioning."""
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                "row_in_range": F.monotonically_increasing_id().bitwiseAND(
                    _ROW_INDEX_MASK
                ),
            }
        )
    )
