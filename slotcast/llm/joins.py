"""Join helpers that handle key skew and avoid shuffling document text unnecessarily."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.corpus import row_key
from slotcast.session import default_settings, shuffle_partitions
from slotcast.sources.storage import create_local_dataframe, stage

# Maximum number of 64-bit keys to broadcast (about 80 MB).
BROADCAST_KEYS = 2_000_000

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SALTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 16


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a staging table in shared storage and clean up the shuffle files used to compute it."""
    with default_settings(df.sparkSession, _FREE_SHUFFLE_FILES):
        return stage(df)


@dataclass(frozen=True)
class Salting:
    """Salting plan for a skewed join: the hot key values and the number of salt buckets for each."""

    keys: Sequence[str]
    hot: DataFrame

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], weight: str) -> Self:
        """Build a plan from a materialized `table` with one row per key and that key's row count in `weight`.

        Keys larger than a quarter of an average partition are split into salt buckets of about that size. There can
        be at most four such keys per partition, which bounds the broadcast.
        """
        total_rows = table.agg(F.sum(weight)).first()[0] or 0
        bucket_size = max(
            total_rows
            / (_SALTS_PER_PARTITION * shuffle_partitions(table.sparkSession)),
            _MIN_ROWS_PER_SALT,
        )
        salt_counts = table.filter(F.col(weight) > bucket_size).select(
            F.xxhash64(*keys), F.ceil(F.col(weight) / bucket_size)
        )
        hot_keys = create_local_dataframe(
            table.sparkSession,
            list(dict(salt_counts.collect()).items()),
            "_hot long, _salts long",
        )
        return cls(keys, F.broadcast(hot_keys))

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        salt_by: str | Column,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Join `df` to `table`, salting hot keys by a hash of `salt_by` and replicating their `table` rows per salt."""
        num_salts = F.coalesce("_salts", F.lit(1))
        salted = self._salted(df, F.pmod(F.xxhash64(salt_by), num_salts))
        replicated = self._salted(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted.join(
            replicated.hint(hint) if hint else replicated, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            self.hot, F.xxhash64(*self.keys) == F.col("_hot"), "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialized `table` with one row per key and that key's row count in `weight`.

    Hot keys are salted unless `table` fits the session's broadcast threshold, in which case `df` is not shuffled.
    """
    if _fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    return Salting.of(table, keys, weight).join(df, table, salt_by, how)


def split_by_key_membership(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a wide `df`, without a shuffle, into rows that may match the materialized `table` and rows that cannot.

    Only the candidates need to be shuffled for a join. If there are too many keys to broadcast, all rows are candidates.
    """
    if table.count() > BROADCAST_KEYS:
        return df, df.filter(F.lit(False))
    key_hashes = F.broadcast(table.select(F.xxhash64(key).alias("_listed")))
    join_condition = F.xxhash64(key) == F.col("_listed")
    return df.join(key_hashes, join_condition, "left_semi"), df.join(
        key_hashes, join_condition, "left_anti"
    )


def select_join_keys(table: DataFrame, key: str) -> DataFrame:
    """Select a materialized table's unique 64-bit `key` for a semi or anti join, broadcasting it if small enough."""
    keys = table.select(key)
    return F.broadcast(keys) if table.count() <= BROADCAST_KEYS else keys


def semi_join(
    df: DataFrame, table: DataFrame, key: str, weight: str, salt_by: str
) -> DataFrame:
    """Return the rows of a wide `df` whose key is in the materialized `table`.

    Small key sets are broadcast to avoid a shuffle. Keys are assumed to be no larger than a hash digest.
    """
    if table.count() <= BROADCAST_KEYS // 4:
        return df.join(F.broadcast(table.select(key)), key, "left_semi")
    return salted_join(df, table, [key], weight, salt_by, "left_semi")


def attach(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a wide `df` to a materialized `table` that matches only some of its rows."""
    candidates, unmatched = split_by_key_membership(df, table, key)
    return candidates.join(table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Filter `docs` by the `kept` flag in `verdicts` (`row, kept`, one per input row), preserving all columns.

    If `once` is set, also deduplicate rows with the same id and text.
    """
    flagged = verdicts.groupBy("row").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged = materialize(flagged.filter("NOT kept OR rows > 1"))
    candidates, unflagged = split_by_key_membership(
        docs.select(row_key(), F.struct("*").alias("doc")), flagged, "row"
    )
    candidates = candidates.join(flagged.filter("NOT kept"), "row", "left_anti")
    return unflagged.unionByName(
        candidates.dropDuplicates(["row"]) if once else candidates
    ).select("doc.*")


def top_by_count(counts: DataFrame, count: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest counts from a materialized table, for broadcasting.

    The cutoff comes from a histogram of a few hundred log-scale buckets, which avoids sorting the table.
    """
    bucket_col = F.floor(8 * F.log2(count))
    cumulative_rows = 0
    for bucket, num_rows in sorted(
        counts.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts.filter(bucket_col > bucket)
    return counts


def _fits_broadcast(table: DataFrame) -> bool:
    """Apply the planner's auto-broadcast size check up front, since the planner cannot apply it after salting."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
