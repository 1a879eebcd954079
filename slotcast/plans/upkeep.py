"""Table maintenance jobs. Each is idempotent and safe to rerun after an interruption."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.domain import DAY_KEY, FORECAST_MONTH, VOLUME_KEY
from slotcast.functions.dates import in_month, month_start, shift_month
from slotcast.operators import revisions, totals, trend, updates
from slotcast.plans.months import cells_before
from slotcast.plans.shared_sql import (
    HAS_VOLUME_KEY,
    LAG_COLUMNS,
    SLOTS_CTE,
    TREND_CTE,
    LATEST_UPDATES_CTE,
)
from slotcast.sources.schemas import VOLUME_VERSIONS
from slotcast.sources.storage import (
    resolve_output_dir,
    read_parquet_or_empty,
    stage,
    store,
)
from slotcast.sources.tables import Tables
from slotcast.sources.upsert_table import UpsertTable


def slot_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Sum volume over business types into the slot table, partitioned by month.

    If `month` is set, only that partition is recomputed and overwritten, even if it is now empty.
    Other jobs read this table when its path is given as their `slot_totals` input.
    """
    history_df = Tables(spark, data_dir).history
    path = f"{resolve_output_dir(spark, output_dir)}/slot_totals"
    slots_df = totals.slot_totals_with_counts(history_df)
    if month is None:
        # Range-partition by date and post so each task writes to few months and each month's files stay sorted.
        partitioned_df = slots_df.repartitionByRange(*DAY_KEY).select(
            "*", month_start()
        )
        store(
            partitioned_df.sortWithinPartitions("month_start", *DAY_KEY),
            path,
            partition_by=["month_start"],
        )
    else:
        store(
            slots_df.filter(in_month(month)).orderBy(*DAY_KEY),
            f"{path}/month_start={shift_month(month, 0)}",
        )
    return read_parquet_or_empty(spark, path, slots_df.schema)


SLOT_TOTALS_SQL = f"WITH {SLOTS_CTE} SELECT work_date, post_id, periods, amount, source_rows FROM slots"


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FORECAST_MONTH,
) -> DataFrame:
    """Upsert the month before `month` into the stored trend table and append `month` as the new placeholder.

    The first run backfills the table as of the previous month. Later runs read only volume not yet in the table.
    """
    tables = Tables(spark, data_dir)
    previous_month = shift_month(month, -1)
    initial_df = trend.format_trend_table(
        trend.build_trend_table(
            trend.monthly_levels_from_cells(cells_before(tables, previous_month)),
            previous_month,
        )
    )
    table = UpsertTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/monthly_trend",
        initial_df.schema,
        ["month_start"],
    )
    if not table.exists():
        table.replace(initial_df)
    table.replace(
        trend.upsert_trend_month(
            table.read(), tables.volume, tables.calendar, previous_month
        )
    )
    return table.read()


MONTHLY_TREND_SQL = f"""
WITH {TREND_CTE}
SELECT month_start, strftime(month_start, '%Y-%-m-%-d') AS year_month,
       (row_number() OVER (ORDER BY month_start))::INT AS position, month_0 AS month_amount, {LAG_COLUMNS}
FROM trend
"""

_STORED_KEYS_CTE = f"""
stored_keys AS (
    SELECT work_date, post_id, biz_type, periods, coalesce(sum(amount), 0)::BIGINT AS old
    FROM volume_history WHERE {HAS_VOLUME_KEY} GROUP BY ALL)"""


def merge_volume_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections, late-arriving records and withdrawals into the stored history, creating it if needed.

    Withdrawn keys are kept as tombstones so that an older update arriving out of order cannot restore them.
    """
    tables = Tables(spark, data_dir)
    initial_df = updates.history_as_updates(tables.history)
    table = UpsertTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/merged_volume",
        initial_df.schema,
        VOLUME_KEY,
    )
    if not table.exists():
        table.replace(initial_df, balanced=True)
    table.upsert(updates.filter_newer_updates(tables.updates, table.read()))
    return (
        table.read().filter("NOT withdrawn").select(*VOLUME_KEY, "amount", "update_id")
    )


MERGE_VOLUME_UPDATES_SQL = f"""
WITH {LATEST_UPDATES_CTE}, {_STORED_KEYS_CTE}
SELECT work_date, post_id, biz_type, periods, coalesce(amount, old) AS amount, update_id
FROM stored_keys FULL JOIN winners USING (work_date, post_id, biz_type, periods) WHERE withdrawn IS NOT TRUE
"""


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily totals affected by updates and return how they differ from the history.

    Totals are recomputed from the history rather than the stored table, which makes the refresh idempotent.
    The feed must therefore contain all updates not yet applied to the history.
    """
    tables = Tables(spark, data_dir)
    initial_df = updates.updatable_daily_totals(tables.history)
    table = UpsertTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/daily_totals",
        initial_df.schema,
        DAY_KEY,
    )
    if not table.exists():
        table.replace(initial_df)
    changes_df = stage(
        updates.compute_daily_changes(
            tables.history, stage(updates.winners(tables.updates))
        )
    )
    table.upsert(changes_df.withColumnRenamed("new_amount", "amount"))
    return changes_df


REFRESH_DAILY_TOTALS_SQL = f"""
WITH {LATEST_UPDATES_CTE}, {_STORED_KEYS_CTE}
SELECT work_date, post_id, coalesce(sum(old), 0)::BIGINT AS old_amount,
       coalesce(sum(coalesce(amount, old)) FILTER (withdrawn IS NOT TRUE), 0)::BIGINT AS new_amount,
       count(*) FILTER (NOT withdrawn AND old IS NULL) AS inserted,
       count(*) FILTER (NOT withdrawn AND old IS NOT NULL) AS replaced,
       count(*) FILTER (withdrawn AND old IS NOT NULL) AS removed
FROM stored_keys FULL JOIN winners USING (work_date, post_id, biz_type, periods)
GROUP BY work_date, post_id HAVING count(update_id) > 0
"""


def volume_revision_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    known_at: datetime | None = None,
) -> DataFrame:
    """Merge updates into the SCD Type 2 table of volume record versions, creating it on the first run.

    The initial load writes the history and its updates together, to avoid writing rows only to read and supersede them.

    If `known_at` is set, return a point-in-time snapshot of the history instead of the version table, so that a
    past forecast's input can be reproduced.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/volume_versions"
    history_df = tables.history
    table = UpsertTable(spark, path, VOLUME_VERSIONS, revisions.VERSION_KEY)
    versions_df = revisions.rebuild_updated_versions(table.read(), tables.updates)
    if is_initial_load := not table.exists():
        versions_df = revisions.union_initial_versions(versions_df, history_df)
    table.upsert(versions_df, balanced=is_initial_load)
    return (
        revisions.get_history_as_of(table.read(), known_at)
        if known_at
        else table.read()
    )


VOLUME_REVISION_HISTORY_SQL = f"""
WITH {_STORED_KEYS_CTE},
versions AS (
    SELECT work_date, post_id, biz_type, periods, 0 AS version_no, NULL::BIGINT AS update_id, old AS amount,
           NULL::TIMESTAMP AS valid_from
    FROM stored_keys
    UNION ALL
    SELECT work_date, post_id, biz_type, periods,
           (row_number() OVER (PARTITION BY work_date, post_id, biz_type, periods
                               ORDER BY received_at, update_id))::INT,
           update_id, CASE WHEN withdrawn IS NOT TRUE THEN coalesce(amount, 0) END, received_at
    FROM (SELECT DISTINCT * FROM volume_updates WHERE {HAS_VOLUME_KEY}))
SELECT *, lead(valid_from) OVER (PARTITION BY work_date, post_id, biz_type, periods ORDER BY version_no) AS valid_to
FROM versions
"""
