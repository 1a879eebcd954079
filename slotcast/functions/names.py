"""Quoting for user-supplied column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
