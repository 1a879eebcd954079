"""Feature preprocessing for any table: standardize numeric columns and one-hot encode string columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slotcast.functions.names import column_named
from slotcast.operators.ordering import with_global_row_number
from slotcast.operators.scaling import Scaler, numeric_columns
from slotcast.sources.storage import read_json_record, stage, store, write_json_record


@dataclass(frozen=True)
class Preprocessor:
    """Builds feature vectors: the `numbers` columns first, then one position per fitted value of each `strings` column.

    `vocabulary` is a lookup table of `column, value, position, name` joined by value, and the one-hot part is stored
    sparsely. This supports columns of any cardinality without dropping categories.
    """

    numbers: Sequence[str]
    strings: Sequence[str]
    scaler: Scaler
    vocabulary: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit on all numeric and string columns, in schema order. Columns of other types are ignored."""
        numeric_cols = numeric_columns(df)
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        inputs = _numeric_inputs(numeric_cols)
        scaler = (
            Scaler.fit(df.withColumns(inputs), list(inputs)) if inputs else Scaler({})
        )
        values = F.posexplode(
            F.array(*map(column_named, string_cols)).cast("array<string>")
        ).alias("column_no", "value")
        ranked_df = with_global_row_number(
            df.select(values).filter("value IS NOT NULL").distinct(),
            ["column_no", "value"],
        )
        column = (
            F.lit(string_cols).cast("array<string>")[F.col("column_no")].alias("column")
        )
        position = (
            (F.col("position") - 1 + len(numeric_cols)).cast("int").alias("position")
        )
        vocabulary = stage(
            ranked_df.select(
                column,
                "value",
                position,
                F.concat_ws("_", column, "value").alias("name"),
            )
        )
        return cls(
            numeric_cols,
            string_cols,
            scaler,
            vocabulary,
            len(numeric_cols) + vocabulary.count(),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as `scaled` numeric values, ascending zero-based `hot_positions`, and its `width`.

        Null or NaN numbers and zero-variance columns scale to 0. Null or unseen strings produce no position.
        """
        encoded_df = df.withColumns(_numeric_inputs(self.numbers))
        position_cols = []
        for index, name in enumerate(self.strings):
            position_cols.append(f"_position_{index}")
            lookup = self.vocabulary.filter(F.col("column") == name).select(
                "value", "position"
            )
            encoded_df = encoded_df.join(
                lookup.toDF("_value", position_cols[-1]),
                column_named(name) == F.col("_value"),
                "left",
            )
            encoded_df = encoded_df.drop("_value")
        return encoded_df.select(
            *map(column_named, df.columns),
            self.scaler.features().cast("array<double>").alias("scaled"),
            F.array_compact(F.array(*position_cols).cast("array<int>")).alias(
                "hot_positions"
            ),
            F.lit(self.width).cast("int").alias("width"),
        )

    def save(self, path: str) -> None:
        store(self.vocabulary, f"{path}/vocabulary")
        statistics = dict(zip(self.numbers, self.scaler.moments.values()))
        record = {"numbers": statistics, "strings": self.strings, "width": self.width}
        write_json_record(self.vocabulary.sparkSession, record, f"{path}/statistics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        record = read_json_record(spark, f"{path}/statistics")
        numeric_cols = list(record["numbers"])
        scaler = Scaler.from_record(
            dict(zip(_numeric_inputs(numeric_cols), record["numbers"].values()))
        )
        return cls(
            numeric_cols,
            record["strings"],
            scaler,
            spark.read.parquet(f"{path}/vocabulary"),
            record["width"],
        )


def _numeric_inputs(numeric_cols: Sequence[str]) -> dict[str, Column]:
    """Return the numeric columns as doubles under safe internal names, with NaN replaced by null."""
    return {
        f"_number_{i}": F.nanvl(column_named(name).cast("double"), F.lit(None))
        for i, name in enumerate(numeric_cols)
    }
