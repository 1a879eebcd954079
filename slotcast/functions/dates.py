"""Date and month arithmetic, formatting and parsing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.domain import SLOT_MINUTES

_SLASH_DATE = r"\A[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2}\z"


def shift_month(month: date, num_months: int) -> date:
    """Return the first day of the month `num_months` months after `month`."""
    year, month_of_year = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_of_year + 1, 1)


def before_month(month: date) -> Column:
    """Check whether `work_date` is before the start of `month`."""
    return F.col("work_date") < F.lit(shift_month(month, 0))


def in_month(month: date, num_months: int = 1) -> Column:
    """Check whether `work_date` is in the `num_months` months from `month`, using a range for predicate pushdown."""
    return ~before_month(month) & before_month(shift_month(month, num_months))


def month_start(date_col: Column | str = "work_date") -> Column:
    """Return the first day of the date's month, aliased as `month_start`."""
    return F.trunc(date_col, "month").alias("month_start")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def slot_start() -> Column:
    """Return the slot's start time as a timestamp without time zone."""
    return F.col("work_date").cast("timestamp_ntz") + F.make_dt_interval(
        mins=(F.col("periods") - 1) * SLOT_MINUTES
    )


def format_slash_date(date_col: Column | str) -> Column:
    """Format a date as unpadded year/month/day, such as 2019/8/3."""
    return F.concat(
        F.year(date_col),
        F.lit("/"),
        F.month(date_col),
        F.lit("/"),
        F.dayofmonth(date_col),
    )


def parse_slash_date(text: Column) -> Column:
    """Parse year/month/day with a four-digit year. Return null for other formats and invalid dates."""
    return F.when(text.rlike(_SLASH_DATE), F.translate(text, "/", "-").try_cast("date"))


def format_month_key(date_col: Column | str) -> Column:
    """Format the first day of the date's month as an unpadded string, such as 2019-8-1."""
    return F.concat(F.year(date_col), F.lit("-"), F.month(date_col), F.lit("-1"))


def parse_month_key(month_key: Column) -> Column:
    """Parse a month key into a date."""
    return month_key.try_cast("date")
