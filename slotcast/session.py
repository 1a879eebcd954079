"""Spark session helpers and configuration tuned for volume tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A volume row takes about 2 bytes in Parquet and 6 in a shuffle, but 100 in a sort or aggregation.
# Spark's default sizes would give one task 2 million rows of a small input while other cores sit idle, and
# 80 million rows of a large input. These settings limit each task to 2-3 million rows.
_SPLIT_BYTES = 4 * 1024**2
SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    "spark.sql.files.maxPartitionBytes": str(_SPLIT_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 * 1024**2),
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression adds many JVM calls during plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Fitting a model generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("slotcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like `set_if_unset`, but only for the duration of the block."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for steps that are expensive relative to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def effective_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, including any increase from `scale_shuffle_partitions`."""
    return max(
        shuffle_partitions(spark), int(spark.conf.get(_INITIAL_PARTITIONS, None) or 0)
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Start shuffles with at least one partition per input split, since AQE coalescing can only reduce the count."""
    if (num_splits := input_bytes // _SPLIT_BYTES) > effective_shuffle_partitions(
        spark
    ):
        spark.conf.set(_INITIAL_PARTITIONS, str(num_splits))


@contextmanager
def full_width(spark: SparkSession) -> Iterator[None]:
    """Use `effective_shuffle_partitions` state partitions for streaming queries first started in the block.

    A query's state partition count cannot change after its first start.
    """
    configured_partitions = shuffle_partitions(spark)
    effective_partitions = effective_shuffle_partitions(spark)
    if effective_partitions > configured_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(effective_partitions))
    try:
        yield
    finally:
        if effective_partitions > configured_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", str(configured_partitions))
