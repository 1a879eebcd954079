"""Z-score scaling with separate fit and transform steps."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, which can be scaled."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


class FeatureStats(NamedTuple):
    """Statistics for one feature. `deviation` is the sample standard deviation; undefined values are None."""

    row_count: int
    mean: float | None
    deviation: float | None


@dataclass(frozen=True)
class Scaler:
    """A z-score scaler holding per-feature statistics. Applying it requires no join or shuffle."""

    moments: dict[str, FeatureStats]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str]) -> Self:
        """Fit in a single pass, ignoring nulls in each column independently."""
        stats = df.selectExpr(
            *[
                f"(count({col}), avg({col}), stddev_samp({col}) * int(min({col}) < max({col})))"
                for col in input_cols
            ]
        ).first()
        return cls(
            {name: FeatureStats(*values) for name, values in zip(input_cols, stats)}
        )

    @classmethod
    def fit_cells(cls, cells: DataFrame, input_cols: Sequence[str]) -> Self:
        """Fit on pre-aggregated data, using `slots` as each row's frequency weight."""
        first_pass_stats = cells.selectExpr(
            *[
                f"(sum(if({col} IS NULL, 0, slots)), sum(double({col}) * slots), min({col}) < max({col}))"
                for col in input_cols
            ]
        ).first()
        means = [
            total / count if count else None for count, total, _ in first_pass_stats
        ]
        sums_of_squares = cells.selectExpr(
            *[
                f"sum(slots * pow({col} - {mean or 0.0!r}D, 2))"
                for col, mean in zip(input_cols, means)
            ]
        ).first()
        return cls(
            {
                name: FeatureStats(
                    count or 0,
                    mean,
                    (
                        math.sqrt(sum_sq * is_non_constant / (count - 1))
                        if (count or 0) > 1
                        else None
                    ),
                )
                for name, (count, _, is_non_constant), mean, sum_sq in zip(
                    input_cols, first_pass_stats, means, sums_of_squares
                )
            }
        )

    @classmethod
    def from_record(cls, record: dict[str, Sequence]) -> Self:
        """Restore a scaler from its JSON-decoded `moments`."""
        return cls({name: FeatureStats(*values) for name, values in record.items()})

    @classmethod
    def from_table(cls, statistics: DataFrame, input_cols: Sequence[str]) -> Self:
        """Restore a scaler for `input_cols` from a statistics table with one row per `feature`."""
        stats_by_feature = {
            name: values
            for name, *values in statistics.select(
                "feature", *FeatureStats._fields
            ).collect()
        }
        return cls.from_record({name: stats_by_feature[name] for name in input_cols})

    def z_score(self, name: str) -> Column:
        """Return a feature's z-score, or 0 if the value is null or the standard deviation is zero or undefined."""
        _, mean, stddev = self.moments[name]
        return F.expr(
            f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0)" if stddev else "0D"
        )

    def z_scores(self) -> list[Column]:
        """Return all z-scores in order, aliased `<feature>_z` to avoid colliding with keys such as `periods`."""
        return [self.z_score(name).alias(f"{name}_z") for name in self.moments]

    def features(self) -> Column:
        """Return all z-scores as a single array column."""
        return F.array(*[self.z_score(name) for name in self.moments]).alias("features")
