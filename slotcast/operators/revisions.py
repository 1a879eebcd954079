"""Version history of volume records, with a validity interval for each version (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import VOLUME_KEY
from slotcast.functions.dates import month_start
from slotcast.operators.evaluation import filter_to_date_range
from slotcast.operators.ordering import with_running_total
from slotcast.operators.totals import key_totals, drop_null_keys
from slotcast.operators.updates import restated_amount
from slotcast.sources.key_filter import semi_join_keys, anti_join_keys
from slotcast.sources.storage import stage

VERSION_KEY = [*VOLUME_KEY, "version_no"]

# Keys with more versions than this are treated as hot keys and numbered across multiple tasks.
_VERSIONS_PER_TASK = 100_000


def build_initial_versions(history: DataFrame, later_versions: DataFrame) -> DataFrame:
    """Build version 0 of every key in the history, valid from an open start until its version 1 in `later_versions`."""
    totals = key_totals(
        history, later_versions.filter("version_no = 1"), valid_to="min(valid_from)"
    )
    validity_cols = ["cast(NULL AS timestamp_ntz) AS valid_from", "valid_to"]
    return totals.selectExpr(
        *VOLUME_KEY,
        "0 AS version_no",
        "bigint(NULL) AS update_id",
        "amount",
        *validity_cols,
    )


def union_initial_versions(later_versions: DataFrame, history: DataFrame) -> DataFrame:
    """Union the history's initial versions with `later_versions` into a full table, balanced by month for writing."""
    later_versions = stage(later_versions)
    rebalanced = (
        later_versions.select("*", month_start())
        .hint("rebalance", "month_start")
        .drop("month_start")
    )
    return build_initial_versions(history, later_versions).unionByName(rebalanced)


def rebuild_updated_versions(
    stored_versions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Rebuild all versions of the keys for which `updates` has a message that is not yet stored.

    A late-arriving message renumbers subsequent versions. The number of versions per key is unbounded.
    """
    messages = drop_null_keys(updates, VOLUME_KEY).select(
        *VOLUME_KEY,
        "update_id",
        restated_amount().alias("amount"),
        F.col("received_at").alias("valid_from"),
    )
    stored_versions = filter_to_date_range(stored_versions, messages)
    new_versions = stage(
        messages.distinct().join(
            drop_null_keys(stored_versions, ["update_id"]), "update_id", "left_anti"
        )
    )
    affected_versions = stage(
        semi_join_keys(stored_versions, new_versions.select(*VOLUME_KEY)).drop(
            "valid_to"
        )
    )
    versions = affected_versions.unionByName(new_versions, allowMissingColumns=True)
    hot_keys = stage(
        versions.groupBy(*VOLUME_KEY)
        .count()
        .filter(F.col("count") > _VERSIONS_PER_TASK)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return _sequence_versions_by_window(versions)
    return _sequence_versions_by_window(anti_join_keys(versions, hot_keys)).unionByName(
        _chained_by_ranges(semi_join_keys(versions, hot_keys))
    )


def _is_initial_version() -> Column:
    return F.col("version_no").eqNullSafe(0)


def _sequence_versions_by_window(versions: DataFrame) -> DataFrame:
    """Number each key's versions and add `valid_to` in a single shuffle."""
    is_update = ~_is_initial_version()
    key_window = Window.partitionBy(*VOLUME_KEY).orderBy(
        is_update, "valid_from", "update_id"
    )
    version_no = F.count_if(is_update).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return versions.withColumns(
        {
            "version_no": version_no.cast("int"),
            "valid_to": F.lead("valid_from").over(key_window),
        }
    )


def _chained_by_ranges(versions: DataFrame) -> DataFrame:
    """Number the versions of hot keys using range partitioning, and add `valid_to` with a self-join."""
    updates = versions.filter(~_is_initial_version()).withColumn("step", F.lit(1))
    numbered = with_running_total(
        updates, "step", VOLUME_KEY, ["valid_from", "update_id"]
    )
    numbered = numbered.withColumn("version_no", F.col("position").cast("int")).select(
        *versions.columns
    )
    versions = stage(versions.filter(_is_initial_version()).unionByName(numbered))
    next_versions = versions.selectExpr(
        *VOLUME_KEY, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(next_versions, VERSION_KEY, "left")


def get_history_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the history at `as_of` (in feed time), excluding records retracted by then."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    has_not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return drop_null_keys(
        versions.filter(has_started & has_not_ended), ["amount"]
    ).select(*VOLUME_KEY, "amount")
