"""Jobs that analyze the intraday distribution of volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.models import day_shapes
from slotcast.operators import intraday, neighbours
from slotcast.operators.calendar import filter_by_day_types
from slotcast.plans.months import get_slot_totals
from slotcast.plans.shared_sql import SLOTS_CTE, TYPED_SLOTS_CTE
from slotcast.sources.storage import resolve_output_dir, store
from slotcast.sources.tables import Tables

# Default date and post for profile lookups.
PROFILE_DAY = date(2019, 8, 3)
PROFILE_POST = "B"


def intraday_profile(
    spark: SparkSession,
    data_dir: str,
    day: date = PROFILE_DAY,
    post_id: str = PROFILE_POST,
) -> DataFrame:
    """Return the volume per slot for the given post and date."""
    return intraday.day_profile(Tables(spark, data_dir).history, day, post_id)


INTRADAY_PROFILE_SQL = f"""
WITH {SLOTS_CTE} SELECT periods, amount FROM slots WHERE work_date = DATE '2019-08-03' AND post_id = 'B'
"""


def intraday_shape_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-slot volume statistics for each post and day type."""
    tables = Tables(spark, data_dir)
    return intraday.typical_day_profiles(
        filter_by_day_types(get_slot_totals(tables), tables.calendar)
    )


INTRADAY_SHAPE_BY_DAY_TYPE_SQL = f"""
WITH {TYPED_SLOTS_CTE}
SELECT post_id, day_type, periods, count(*) AS days, avg(amount) AS mean_amount, median(amount) AS median_amount,
       max(amount) AS max_amount,
       sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY post_id, day_type), 0) AS share
FROM typed_slots GROUP BY post_id, day_type, periods
"""


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour and its share of daily volume for each post and date."""
    return intraday.peak_hours(Tables(spark, data_dir).history)


DAILY_PEAK_HOUR_SQL = f"""
WITH {SLOTS_CTE},
starts AS (
    SELECT work_date, post_id, sum(amount)::BIGINT AS day_amount, unnest(generate_series(1, 47))::INT AS start_slot
    FROM slots WHERE periods BETWEEN 1 AND 48 GROUP BY work_date, post_id)
SELECT s.work_date, s.post_id, start_slot, coalesce(a.amount, 0) + coalesce(b.amount, 0) AS hour_amount, day_amount,
       CASE WHEN day_amount > 0 THEN hour_amount / day_amount END AS share
FROM starts s
LEFT JOIN slots a ON a.work_date = s.work_date AND a.post_id = s.post_id AND a.periods = start_slot
LEFT JOIN slots b ON b.work_date = s.work_date AND b.post_id = s.post_id AND b.periods = start_slot + 1
QUALIFY row_number() OVER (PARTITION BY s.work_date, s.post_id ORDER BY hour_amount DESC, start_slot) = 1
"""


def fill_daily_slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense 48-slot curve for each post and date, interpolating missing slots."""
    return intraday.interpolate_day_curves(Tables(spark, data_dir).history)


FILL_DAILY_SLOT_GRID_SQL = """
WITH reported AS (
    SELECT work_date, post_id, periods, periods AS x, sum(amount)::DOUBLE AS y FROM volume_history
    WHERE work_date IS NOT NULL AND post_id IS NOT NULL AND amount IS NOT NULL AND periods BETWEEN 1 AND 48
    GROUP BY ALL),
grid AS (
    SELECT work_date, post_id, unnest(generate_series(1, 48)) AS periods FROM reported GROUP BY work_date, post_id),
sides AS (
    SELECT *, max(x) OVER earlier AS x0, arg_max(y, x) OVER earlier AS y0,
              min(x) OVER later AS x1, arg_min(y, x) OVER later AS y1
    FROM grid LEFT JOIN reported USING (work_date, post_id, periods)
    WINDOW earlier AS (PARTITION BY work_date, post_id ORDER BY periods),
           later AS (PARTITION BY work_date, post_id ORDER BY periods DESC))
SELECT work_date, post_id,
       list(coalesce(y, y0 + (y1 - y0) * (periods - x0) / (x1 - x0), 0) ORDER BY periods) AS amounts,
       count(y)::INT AS reported_slots, (count(*) FILTER (x0 < x1))::INT AS interpolated_slots
FROM sides GROUP BY ALL
"""


def intraday_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each post's intraday volume distribution."""
    return intraday.shape_drift(Tables(spark, data_dir).history)


INTRADAY_SHAPE_DRIFT_SQL = f"""
WITH {SLOTS_CTE},
shares AS (
    SELECT post_id, month_start, periods, sum(amount) AS volume,
           sum(amount) / sum(sum(amount)) OVER (PARTITION BY post_id, month_start) AS share
    FROM slots WHERE amount > 0 AND periods BETWEEN 1 AND 48 GROUP BY post_id, month_start, periods)
SELECT a.post_id, a.month_start, coalesce(sum(least(a.share, b.share)) FILTER (a.periods = b.periods), 0) AS overlap,
       first(a.periods ORDER BY a.volume DESC, a.periods) AS peak_slot,
       first(b.periods ORDER BY b.volume DESC, b.periods) AS previous_peak_slot
FROM shares a JOIN shares b ON a.post_id = b.post_id AND b.month_start = a.month_start - INTERVAL 1 MONTH GROUP BY ALL
"""


def cluster_day_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = day_shapes.CLUSTERS,
) -> DataFrame:
    """Cluster days by intraday shape across all posts and write the cluster centres."""
    clustering = day_shapes.cluster_shapes(
        intraday.day_shapes(Tables(spark, data_dir).history), clusters
    )
    store(
        clustering.centres, f"{resolve_output_dir(spark, output_dir)}/day_shape_centres"
    )
    return clustering.days


def similar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's five nearest neighbours by intraday volume distribution."""
    return neighbours.find_nearest_posts(
        neighbours.build_post_profiles(Tables(spark, data_dir).history)
    )
