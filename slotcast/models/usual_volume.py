"""Mean encoding: represent each post by its historical mean volume.

One-hot encoding would add a feature per post. Instead, each post is one row in a lookup table that is joined
by key, so the encoding stays distributed. The same applies to finer-grained series, such as a post's
business types.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import DAY_TYPES, SLOTS_PER_DAY
from slotcast.sources.storage import read_json_record, stage, store, write_json_record

# Each series stores its means in a map of at most 350 entries, keyed by slot and day type. Out-of-range slots
# map to 0 and unknown day types to 5; one extra code per dimension marks the rollup over all its values.
_ALL_SLOTS = SLOTS_PER_DAY + 1
_ALL_DAYS = len(DAY_TYPES) + 1
_SLOT = f"if(periods >= 1 AND periods <= {SLOTS_PER_DAY}, periods, 0)"
_DAY = f"coalesce(wkd, {len(DAY_TYPES)})"


def _key(slot: str | int = _ALL_SLOTS, day: str | int = _ALL_DAYS) -> str:
    return f"{slot} * 10 + {day}"


def with_recency_weight(
    df: DataFrame, month: date, half_life_months: float | None
) -> DataFrame:
    """Add `weight`, which halves with every half-life from `month_start` to `month`, or is 1 without a half-life.

    Weighted means depend only on weight ratios, so each series is effectively weighted relative to its own latest
    month, however old that is. Rows over about a thousand half-lives old underflow to zero weight and are dropped.
    """
    if half_life_months is None:
        return df.withColumn("weight", F.lit(1.0))
    half_lives = F.months_between(F.lit(month), "month_start") / half_life_months
    return df.withColumn("weight", F.pow(0.5, half_lives)).filter("weight > 0")


def stable(agg_expr: str) -> Column:
    """Round an aggregate to single precision to mask summation-order differences and keep refits reproducible."""
    return F.expr(f"double(float({agg_expr}))")


class AverageProfile(NamedTuple):
    """The average level across series, with multiplicative factors for each slot and day type."""

    level: float
    slot_factors: list[float]
    day_factors: list[float]


@dataclass(frozen=True)
class UsualVolume:
    """Mean encoder holding a table of each series' `level` and `means` by slot and day type, plus a fallback profile."""

    series: Sequence[str]
    table: DataFrame
    typical: AverageProfile

    @classmethod
    def fit(cls, monthly_aggregates: DataFrame, series: Sequence[str]) -> Self:
        """Fit on monthly aggregates that have a `weight` column."""
        keys = ", ".join([_key(_SLOT, _DAY), _key(slot=_SLOT), _key(day=_DAY), _key()])
        table = stage(
            monthly_aggregates.selectExpr("*", f"explode(array({keys})) AS key")
            .groupBy(*series, "key")
            .agg(stable("sum(weight * amount) / sum(weight * slots)").alias("mean"))
            .groupBy(*series)
            .agg(F.expr("map_from_entries(collect_list((key, mean)))").alias("means"))
            .selectExpr("*", f"means[{_key()}] AS level")
        )
        return cls(list(series), table, _compute_average_profile(table))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `level`, the series' overall mean, and `usual`, its mean for the row's slot and day type.

        Unseen combinations fall back to the series' level times a slot factor and a day type factor.
        Missing terms, such as those of a new post, come from the average profile, so neither column is ever null.
        """
        return self.look_up(self.attach(df)).select(*df.columns, "usual", "level")

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the encoding table on the series key. This is the step of `encode` that may shuffle."""
        return df.join(self.table, list(self.series), "left")

    def look_up(self, joined_df: DataFrame) -> DataFrame:
        """Derive `usual` and `level` from the columns added by `attach`."""

        def build_factor_expr(
            key: str, default_factors: Sequence[float], index: str
        ) -> str:
            fallback = ", ".join(f"{value!r}D" for value in default_factors)
            return f"coalesce(means[{key}] / if(level > 0, level, null), array({fallback})[{index}])"

        level = f"coalesce(level, {self.typical.level!r}D)"
        slot_factor = build_factor_expr(
            _key(slot=_SLOT), self.typical.slot_factors, _SLOT
        )
        day_factor = build_factor_expr(_key(day=_DAY), self.typical.day_factors, _DAY)
        mean = f"coalesce(means[{_key(_SLOT, _DAY)}], {level} * {slot_factor} * {day_factor})"
        return joined_df.selectExpr(
            *joined_df.drop("means", "level").columns,
            f"{mean} AS usual",
            f"{level} AS level",
        )

    def save(self, path: str) -> None:
        store(self.table, f"{path}/table")
        write_json_record(
            self.table.sparkSession,
            {"series": self.series, **self.typical._asdict()},
            f"{path}/typical",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        record = read_json_record(spark, f"{path}/typical")
        return cls(
            record.pop("series"),
            spark.read.parquet(f"{path}/table"),
            AverageProfile(**record),
        )


def _compute_average_profile(table: DataFrame) -> AverageProfile:
    pooled_stats = (
        table.selectExpr("level", "explode(means)")
        .groupBy("key")
        .agg(F.avg("value").alias("mean"), F.avg("level").alias("level"))
        .select("key", stable("mean"), stable("if(level > 0, mean / level, 1)"))
        .collect()
    )
    means = {divmod(key, 10): mean for key, mean, _ in pooled_stats}
    factors = {divmod(key, 10): factor for key, _, factor in pooled_stats}
    return AverageProfile(
        means.get((_ALL_SLOTS, _ALL_DAYS), 0.0),
        [factors.get((slot, _ALL_DAYS), 1.0) for slot in range(_ALL_SLOTS)],
        [factors.get((_ALL_SLOTS, day), 1.0) for day in range(_ALL_DAYS)],
    )
