"""Error metrics as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mse(actual: Column, predicted: Column) -> Column:
    """Compute the unweighted mean squared error."""
    error = actual.cast("double") - predicted
    return F.avg(error * error)


def smoothed_mape(actual: Column, predicted: Column) -> Column:
    """Compute 100 * mean(|(y - p) / (y + 1)|). Adding 1 includes zero-volume slots; rows with y = -1 are skipped."""
    actual = actual.cast("double")
    return 100 * F.avg(F.abs((actual - predicted) / F.when(actual != -1, actual + 1)))


def round_score(score: Column) -> Column:
    """Round to four decimals, half to even."""
    return F.rint(score * 1e4) / 1e4


def error_scores(
    actual_col: str, predicted_col: str, rounded: bool = False
) -> list[Column]:
    """Return both error metrics, aliased as `mse` and `smoothed_mape`."""
    columns = F.col(actual_col), F.col(predicted_col)
    scores = {"mse": mse(*columns), "smoothed_mape": smoothed_mape(*columns)}
    return [
        (round_score(score) if rounded else score).alias(name)
        for name, score in scores.items()
    ]
