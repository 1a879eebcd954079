"""Exploratory analysis of the raw history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.domain import NAMED_POSTS, SLOT_KEY
from slotcast.functions import codes, dates
from slotcast.functions.amounts import total
from slotcast.operators import deliveries, reports, totals, trend
from slotcast.operators.ordering import with_global_row_number
from slotcast.plans.intraday import PROFILE_DAY, PROFILE_POST
from slotcast.plans.months import get_slot_totals
from slotcast.plans.reports import DISTINCT_SUMS_CTE
from slotcast.plans.shared_sql import VALIDATED_LINES_CTE, SLOTS_CTE
from slotcast.sources.csv_files import HEADER_NAMES
from slotcast.sources.tables import Tables


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the history columns to match the CSV headers."""
    return Tables(spark, data_dir).history.withColumnsRenamed(HEADER_NAMES)


RENAME_COLUMNS_SQL = (
    "SELECT work_date AS date, post_id, biz_type, periods, amount FROM volume_history"
)


def filter_post(
    spark: SparkSession, data_dir: str, post_id: str = NAMED_POSTS[0]
) -> DataFrame:
    """Return all history rows for the given post."""
    return Tables(spark, data_dir).history.filter(F.col("post_id") == post_id)


FILTER_POST_SQL = "SELECT * FROM volume_history WHERE post_id = 'A'"


def filter_date_and_post(
    spark: SparkSession,
    data_dir: str,
    day: date = PROFILE_DAY,
    post_id: str = PROFILE_POST,
) -> DataFrame:
    """Return the source rows of the intraday profile for the given post and date."""
    return filter_post(spark, data_dir, post_id).filter(F.col("work_date") == day)


FILTER_DATE_AND_POST_SQL = (
    "SELECT * FROM volume_history WHERE post_id = 'B' AND work_date = DATE '2019-08-03'"
)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the history's slot and business type columns, which the daily trend does not use."""
    return Tables(spark, data_dir).history.drop("periods", "biz_type")


DROP_COLUMNS_SQL = "SELECT work_date, post_id, amount FROM volume_history"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct amounts per post and day."""
    return totals.distinct_daily_amounts(Tables(spark, data_dir).history)


DISTINCT_ROWS_SQL = """
SELECT DISTINCT work_date, post_id, amount FROM volume_history WHERE work_date IS NOT NULL AND post_id IS NOT NULL
"""


def daily_distinct_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distinct amounts per post and day."""
    return totals.daily_distinct_sums(Tables(spark, data_dir).history)


DAILY_DISTINCT_SUM_SQL = (
    f"WITH {DISTINCT_SUMS_CTE} SELECT work_date, post_id, amount FROM distinct_sums"
)


def monthly_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily sums of distinct amounts per post and month."""
    return trend.monthly_post_means(daily_distinct_sum(spark, data_dir))


MONTHLY_DAILY_MEAN_SQL = f"""
WITH {DISTINCT_SUMS_CTE} SELECT post_id, month_start, avg(amount) AS month_amount FROM distinct_sums GROUP BY ALL
"""


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each post in `NAMED_POSTS` before and after aggregating to slot totals."""
    count_exprs = []
    for post_id in NAMED_POSTS:
        matches_post = F.col("post_id") == post_id
        count_exprs.append(
            total(F.when(matches_post, F.col("source_rows"))).alias(
                f"raw_rows_{post_id.lower()}"
            )
        )
        count_exprs.append(
            F.count_if(matches_post).alias(f"slot_rows_{post_id.lower()}")
        )
    named_posts_df = Tables(spark, data_dir).history.filter(
        F.col("post_id").isin(NAMED_POSTS)
    )
    return totals.slot_totals_with_counts(named_posts_df).agg(*count_exprs)


CONDITIONAL_COUNTS_SQL = f"""
WITH {SLOTS_CTE}
SELECT coalesce(sum(source_rows) FILTER (post_id = 'A'), 0)::BIGINT AS raw_rows_a,
       count(*) FILTER (post_id = 'A') AS slot_rows_a,
       coalesce(sum(source_rows) FILTER (post_id = 'B'), 0)::BIGINT AS raw_rows_b,
       count(*) FILTER (post_id = 'B') AS slot_rows_b
FROM slots
"""


def value_counts(
    spark: SparkSession, data_dir: str, column: str = "post_id"
) -> DataFrame:
    """Count history rows per value of `column`, most frequent first, to find hot keys."""
    return reports.value_counts(Tables(spark, data_dir).history, column)


VALUE_COUNTS_SQL = """
SELECT post_id, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, post_id) AS position
FROM volume_history WHERE post_id IS NOT NULL GROUP BY post_id
"""


def count_distinct_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct amounts across the full history, treating null as a distinct value."""
    return reports.distinct_amounts(Tables(spark, data_dir).history)


COUNT_DISTINCT_AMOUNT_SQL = """
SELECT count(DISTINCT [amount]) AS distinct_amounts, count(*) AS row_count FROM volume_history
"""


def biz_type_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct business type with its numeric suffix, which is null for malformed types."""
    return (
        Tables(spark, data_dir)
        .history.select("biz_type")
        .distinct()
        .withColumn("type_no", codes.biz_type_number())
    )


BIZ_TYPE_NUMBER_SQL = r"""
SELECT DISTINCT biz_type, try_cast(regexp_extract(biz_type, '(?s)\A.([0-9]{1,9})\z', 1) AS INT) AS type_no
FROM volume_history
"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first field of each input line as a date. Invalid dates become null."""
    work_date = dates.parse_slash_date(
        F.substring_index(deliveries.line_content(), ",", 1)
    )
    return Tables(spark, data_dir).lines.select(
        "file_name", "line_no", work_date.alias("work_date")
    )


PARSE_DATE_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no,
       CASE WHEN f[1] SIMILAR TO '[1-9][0-9]{{3}}/[0-9]{{1,2}}/[0-9]{{1,2}}' THEN work_date END AS work_date
FROM judged_lines
"""


def sort_slot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row number to the slot totals, ordered by date, post and slot."""
    return with_global_row_number(get_slot_totals(Tables(spark, data_dir)), SLOT_KEY)


SORT_SLOT_KEYS_SQL = f"""
WITH {SLOTS_CTE}
SELECT work_date, post_id, periods, amount, row_number() OVER (ORDER BY work_date, post_id, periods) AS position
FROM slots
"""
