"""Canonicalize misspelled post codes and classify history rows as valid, duplicate, conflicting or invalid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.amounts import total
from slotcast.functions.codes import bitmap_position, is_valid_slot, normalize_post_code
from slotcast.operators.totals import BIZ_TYPE_DAY_KEY, drop_null_keys
from slotcast.session import shuffle_partitions
from slotcast.sources.key_filter import screen
from slotcast.sources.storage import stage

STATUSES = ["kept", "copy", "conflict", "null_key", "bad_slot", "bad_amount"]

_CLEAN_DAY = ["work_date", "main_post_id", "biz_type"]
_CLEAN_KEY = [*_CLEAN_DAY, "periods"]
_REPEATS_A_SLOT = "rows > bit_count(slots)"
# Maximum number of duplicates of a single row that one task generates.
_REPEATS_PER_TASK = 1_000_000


def find_misspelled_posts(history: DataFrame, **aggs: Column) -> DataFrame:
    """Map post codes that differ only in case, whitespace or character width to their most frequent spelling.

    Ties are broken by code-point order. `history` may be pre-aggregated, in which case `aggs` supplies the named
    aggregates for `row_count` and any other output columns.
    """
    aggs = aggs or {"row_count": F.count("*"), "amount": total()}
    codes = (
        drop_null_keys(history, ["post_id"])
        .groupBy("post_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    variant_window = Window.partitionBy(normalize_post_code()).orderBy(
        F.desc("row_count"), "post_id"
    )
    return codes.select(
        "post_id",
        F.first("post_id").over(variant_window).alias("main_post_id"),
        "row_count",
        F.first("row_count").over(variant_window).alias("main_row_count"),
        *[name for name in aggs if name != "row_count"],
    ).filter("post_id != main_post_id")


def flag_possible_duplicates(
    df: DataFrame, day: Sequence[str], slot_bitmaps: DataFrame | None = None
) -> DataFrame:
    """Add a `suspect` flag that is constant per `day` key, and false only if that day has no duplicate slots.

    A day has duplicates if it has more rows than distinct slots. Pass `slot_bitmaps` covering all candidate days
    to avoid scanning `df` for them.
    """
    slot_bitmaps = slot_bitmaps or _build_slot_bitmaps(
        drop_null_keys(df, ["periods"]), day
    )
    return screen(df, stage(slot_bitmaps.filter(_REPEATS_A_SLOT).select(*day)))


def validate_rows(history: DataFrame) -> DataFrame:
    """Return every row with its `main_post_id` and a `status` from `STATUSES`.

    Invalid rows get the status of their first failed check. Valid rows are grouped by key: if the amounts differ, all
    are conflicts; otherwise one row with the lowest post code is kept and the rest are copies. Identical rows are
    counted map-side and classified once, so a heavily duplicated row does not cause skew.

    Valid rows on days without duplicate slots need no deduplication and are kept without a shuffle. Only the results
    for the remaining rows are staged, and a query for statuses other than 'kept' reads only that staged data.
    """
    day_bitmaps = stage(_build_slot_bitmaps(history, BIZ_TYPE_DAY_KEY))
    misspelled = find_misspelled_posts(day_bitmaps, row_count=F.sum("rows"))
    code_mapping = stage(
        misspelled.selectExpr(
            "explode(array(post_id, main_post_id)) post_id", "main_post_id"
        ).distinct()
    )
    error_status = (
        F.when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in _CLEAN_KEY)), "null_key"
        )
        .when(~is_valid_slot(), "bad_slot")
        .when(F.col("amount").isNull() | (F.col("amount") < 0), "bad_amount")
    )
    flagged_df = flag_possible_duplicates(
        _with_main_code(history, code_mapping),
        _CLEAN_DAY,
        _merge_slot_bitmaps(day_bitmaps, code_mapping),
    )
    needs_check = F.col("suspect") | error_status.isNotNull()
    columns = [*history.columns, "main_post_id", "status"]
    clean_df = (
        flagged_df.filter(~needs_check)
        .withColumn("status", F.lit("kept"))
        .select(*columns)
    )
    row_counts = stage(
        _with_main_code(
            flagged_df.filter(needs_check).groupBy(*history.columns).count(),
            code_mapping,
        )
    )
    duplicate_keys = (
        row_counts.filter(error_status.isNull())
        .groupBy(*_CLEAN_KEY)
        .agg(
            F.expr("min(amount) < max(amount) AS differ"),
            F.expr("min(post_id) FILTER (WHERE has_alikes) AS first"),
            F.expr("count(*) AS forms"),
        )
        .filter("forms > 1")
    )
    dedup_status = (
        F.when(F.col("differ"), "conflict")
        .when(F.col("post_id") > F.col("first"), "copy")
        .otherwise("kept")
    )
    classified_df = row_counts.join(
        stage(duplicate_keys), _CLEAN_KEY, "left"
    ).withColumn("status", F.coalesce(error_status, dedup_status))
    duplicates = _expand_duplicates(classified_df).replace("kept", "copy", "status")
    return clean_df.unionByName(
        stage(classified_df.unionByName(duplicates).select(*columns))
    )


def _with_main_code(df: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Add the canonical `main_post_id`, and `has_alikes`, which is true if the post has multiple spellings."""
    new_columns = {
        "has_alikes": F.col("main_post_id").isNotNull(),
        "main_post_id": F.coalesce("main_post_id", "post_id"),
    }
    return df.join(code_mapping, "post_id", "left").withColumns(new_columns)


def _build_slot_bitmaps(df: DataFrame, day: Sequence[str]) -> DataFrame:
    """Aggregate each `day` key into a `rows` count and a `slots` bitmap, so its slots shuffle as one row."""
    word, bit = bitmap_position("periods")
    return df.groupBy(*day, word).agg(
        F.count("*").alias("rows"), F.bit_or(bit).alias("slots")
    )


def _merge_slot_bitmaps(days: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Merge the slot bitmaps of days that may contain duplicates by canonical post code.

    A post with a single spelling needs no merging, so its days are shuffled only if they already have duplicate slots.
    """
    return (
        _with_main_code(days, code_mapping)
        .filter(f"has_alikes OR {_REPEATS_A_SLOT}")
        .groupBy(*_CLEAN_DAY, "word")
        .agg(F.sum("rows").alias("rows"), F.bit_or("slots").alias("slots"))
    )


def _expand_duplicates(row_counts: DataFrame) -> DataFrame:
    """Return `count - 1` copies of each row."""
    chunk_start = F.explode(F.sequence(F.lit(2), "count", F.lit(_REPEATS_PER_TASK)))
    chunks = (
        row_counts.filter("count > 1")
        .withColumn("start", chunk_start)
        .repartition(shuffle_partitions(row_counts.sparkSession))
    )
    copy_index = F.explode(
        F.sequence("start", F.least("count", F.col("start") + (_REPEATS_PER_TASK - 1)))
    )
    return chunks.withColumn("repeat", copy_index).select(*row_counts.columns)
