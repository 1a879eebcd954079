"""Corrections, late-arriving reports and withdrawals. An update replaces the full amount for one key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.domain import DAY_KEY, VOLUME_KEY
from slotcast.functions.amounts import total
from slotcast.operators.evaluation import filter_to_date_range
from slotcast.operators.totals import (
    SLOTS_PER_PACK,
    BIZ_TYPE_DAY_KEY,
    daily_totals,
    key_totals,
    drop_null_keys,
    pack_start_and_offset,
    packed_totals,
)


def restated_amount() -> Column:
    """Return an update's effective amount: null for a withdrawal, otherwise `amount` with null treated as 0."""
    return F.when(~F.col("withdrawn").eqNullSafe(True), F.coalesce("amount", F.lit(0)))


def winners(updates: DataFrame) -> DataFrame:
    """Return the latest update per key, breaking ties by highest ID.

    Withdrawals have a null amount; other null amounts become 0. Deduplicating with `max` is insensitive to
    duplicates and row order, allows map-side partial aggregation, and also supports streaming.
    """
    withdrawn = F.coalesce("withdrawn", F.lit(False))
    update_struct = F.struct(
        "received_at",
        "update_id",
        withdrawn.alias("withdrawn"),
        restated_amount().alias("amount"),
    )
    latest_updates = (
        drop_null_keys(updates, VOLUME_KEY)
        .groupBy(*VOLUME_KEY)
        .agg(F.max(update_struct).alias("latest"))
    )
    return latest_updates.select(*VOLUME_KEY, "latest.*")


def history_as_updates(history: DataFrame) -> DataFrame:
    """Convert the history to the schema returned by `winners`, as records that have never been updated."""
    return key_totals(history).select(
        *VOLUME_KEY,
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit(False).alias("withdrawn"),
        "amount",
    )


def filter_newer_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each key's latest update if it is newer than the stored record, ignoring duplicate and stale updates."""
    stored_versions = drop_null_keys(stored, ["update_id"]).select(
        *VOLUME_KEY, _recency_key().alias("merged")
    )
    return (
        winners(updates)
        .join(stored_versions, VOLUME_KEY, "left")
        .filter(F.col("merged").isNull() | (_recency_key() > F.col("merged")))
        .drop("merged")
    )


def _recency_key() -> Column:
    return F.struct("received_at", "update_id")


def updatable_daily_totals(history: DataFrame) -> DataFrame:
    """Return daily totals of rows with no null key columns, since updates can only match those rows."""
    return daily_totals(drop_null_keys(history, VOLUME_KEY))


def compute_daily_changes(history: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the old and new totals and the inserted, replaced and removed key counts for each updated day.

    The history is scanned once, within the updates' date range. Updates are joined to its totals without unpacking.
    """
    first_slot, offset = pack_start_and_offset()
    stored = packed_totals(
        filter_to_date_range(history, latest_updates), BIZ_TYPE_DAY_KEY
    )
    updates_agg = F.collect_list(F.struct(offset, "withdrawn", "amount")).alias(
        "updates"
    )
    pack_total = F.expr(
        " + ".join(f"coalesce(amounts[{index}], 0)" for index in range(SLOTS_PER_PACK))
    )
    # The explode repeats a packed row once per update, so count its total only on the first.
    old_amount = total(F.when(F.coalesce("update_no", F.lit(0)) == 0, pack_total))
    superseded_amount = F.col("amounts")[F.col("update.place")]
    key_exists = superseded_amount.isNotNull()
    withdrawn = F.col("update.withdrawn")
    return (
        stored.join(
            latest_updates.groupBy(*BIZ_TYPE_DAY_KEY, first_slot).agg(updates_agg),
            [*BIZ_TYPE_DAY_KEY, "first_slot"],
            "full",
        )
        .select(
            *DAY_KEY,
            "amounts",
            F.posexplode_outer("updates").alias("update_no", "update"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            old_amount.alias("old_amount"),
            (old_amount - total(superseded_amount) + total("update.amount")).alias(
                "new_amount"
            ),
            F.count_if(~key_exists & ~withdrawn).alias("inserted"),
            F.count_if(key_exists & ~withdrawn).alias("replaced"),
            F.count_if(key_exists & withdrawn).alias("removed"),
            F.count("update_no").alias("updates"),
        )
        .filter("updates > 0")
        .drop("updates")
    )
