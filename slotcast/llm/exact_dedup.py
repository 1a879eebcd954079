"""Incremental exact deduplication of a corpus ingested in batches.

Each batch is grouped independently, then turned into an immutable snapshot with binary fuse filters over its digests.
Later batches probe those filters first. The few digests that pass are joined with the snapshot's exact buckets, and
duplicates are confirmed by comparing the texts byte for byte.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.corpus import select_texts
from slotcast.llm.fuse_filter import FuseFilter
from slotcast.llm.joins import (
    split_by_key_membership,
    semi_join,
    salted_join,
    materialize,
    filter_by_verdicts,
)
from slotcast.session import shuffle_partitions
from slotcast.sources.storage import read_json_record, store, write_json_record

Digest = Callable[[Column], Column]

# Approximate maximum number of digests per task when building or probing a filter.
DIGESTS_PER_TASK = 1_000_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class Batch:
    """Documents grouped by identical text. Each group's canonical row (`keeper`) is the one with the largest ID."""

    documents: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, digest: Digest = sha256) -> Self:
        return cls.of_ranges(docs, [], digest)[0]

    @classmethod
    def of_ranges(
        cls, docs: DataFrame, bounds: Sequence[int], digest: Digest = sha256
    ) -> list[Self]:
        """Build one batch per inclusive upper ID bound, plus one for the rest. Null IDs go in the first batch.

        All batches share the same scans. Rows are grouped by digest first, so only texts with a duplicate digest
        are shuffled and compared.
        """
        batch_id = sum(
            (
                F.coalesce(F.col("doc_id") > bound, F.lit(False)).cast("int")
                for bound in bounds
            ),
            F.lit(0),
        )
        bucket = F.struct(
            batch_id.alias("batch"), digest(F.col("text")).alias("digest")
        ).alias("bucket")
        documents = select_texts(docs).select("row", "text", bucket)
        buckets = materialize(documents.groupBy("bucket").agg(*_bucket_aggregates()))
        candidates = materialize(
            semi_join(documents, buckets.filter("size > 1"), "bucket", "size", "row")
        )
        groups = materialize(
            candidates.groupBy("bucket", "text").agg(*_bucket_aggregates())
        )
        verified = salted_join(
            candidates, groups, ["bucket", "text"], "size", "row"
        ).drop("text")
        members = (
            buckets.filter("size = 1")
            .withColumn("row", F.col("keeper"))
            .unionByName(verified)
        )
        members = materialize(
            members.select("bucket.*", "row", "keeper", "size").repartition("row")
        )
        return [
            cls(
                select_texts(docs).filter(batch_id == i),
                members.filter(F.col("batch") == i).drop("batch"),
            )
            for i in range(len(bounds) + 1)
        ]

    @property
    def groups(self) -> DataFrame:
        """`digest, keeper, size` for each distinct text, repeated if the canonical row itself is duplicated."""
        return self.members.filter("row = keeper").drop("row")


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents with their exact buckets (`digest, keeper, size`) and one filter per shard."""

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def seal(cls, batch: Batch) -> Self:
        buckets = batch.groups
        num_shards = max(
            shuffle_partitions(buckets.sparkSession),
            math.ceil(buckets.count() / DIGESTS_PER_TASK),
        )
        by_shard = (
            _with_shard(buckets, num_shards).select("shard", "key").groupBy("shard")
        )
        filters = by_shard.applyInArrow(
            _build_filter, "shard long, seed long, segment_length long, table binary"
        )
        return cls(batch.documents, buckets, materialize(filters), num_shards)

    def save(self, path: str) -> None:
        """Write the buckets and filters to `path` for later batches. The documents are not copied."""
        store(self.buckets, f"{path}/buckets")
        store(self.filters, f"{path}/filters")
        write_json_record(
            self.buckets.sparkSession, {"shards": self.shards}, f"{path}/layout"
        )

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> Self:
        """Load the snapshot that was built from `docs` and saved at `path`."""
        spark = docs.sparkSession
        buckets, filters = (
            spark.read.parquet(f"{path}/{name}") for name in ["buckets", "filters"]
        )
        return cls(
            select_texts(docs),
            buckets,
            filters,
            read_json_record(spark, f"{path}/layout")["shards"],
        )

    def screen(self, groups: DataFrame) -> DataFrame:
        """Return the rows whose `digest` passes the filters, with no false negatives and rare false positives."""
        num_parts = max(math.ceil(groups.count() / self.shards / DIGESTS_PER_TASK), 1)
        incoming = _with_shard(groups, self.shards).withColumn(
            "part", F.pmod(F.hash("digest"), num_parts)
        )
        filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1)))
        )
        cogrouped = incoming.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_filter, incoming.schema).select(
            *groups.columns
        )

    def copies_in(self, batch: Batch) -> DataFrame:
        """Return `keeper, size` of batch groups whose text is in this snapshot, with its `known_keeper, known_size`."""
        existing = self.buckets.selectExpr(
            "digest", "keeper AS known_keeper", "size AS known_size"
        )
        candidates = materialize(
            self.screen(batch.groups).join(existing, "digest").drop("digest").distinct()
        )
        incoming = split_by_key_membership(
            batch.documents.selectExpr("row AS keeper", "text"), candidates, "keeper"
        )[0]
        stored = split_by_key_membership(
            self.documents.selectExpr("row AS known_keeper", "text"),
            candidates,
            "known_keeper",
        )[0]
        duplicates = candidates.join(incoming, "keeper").join(
            stored, ["known_keeper", "text"], "left_semi"
        )
        return materialize(duplicates.select(*candidates.columns))


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, digest: Digest = sha256
) -> DataFrame:
    """Annotate each row with the canonical (largest) ID for its text and the size of its duplicate group.

    The input is split into `batches` ID ranges, each checked against the snapshots of the preceding ranges. The
    result does not depend on the number of batches.

    Returns `doc_id, keep_id, group_size, kept, digest, row`, one row per input row (empty for empty input). Texts
    are compared in full without normalization, and null is treated as empty. Null IDs sort first. Identical rows all
    count toward `group_size` and get the same result. Other columns are ignored.
    """
    quantiles = docs.approxQuantile(
        "doc_id", [k / batches for k in range(1, batches)], 0.01
    )
    doc_batches = Batch.of_ranges(
        docs, [min(int(bound), 2**63 - 1) for bound in quantiles], digest
    )
    members = reduce(DataFrame.unionByName, [batch.members for batch in doc_batches])
    snapshots = [Snapshot.seal(batch) for batch in doc_batches[:-1]]
    matches = [
        snapshot.copies_in(batch)
        for i, batch in enumerate(doc_batches)
        for snapshot in snapshots[:i]
    ]
    if matches:
        members = _merge_groups(members, reduce(DataFrame.unionByName, matches))
    return members.selectExpr(
        "row.doc_id",
        "keeper.doc_id AS keep_id",
        "size AS group_size",
        "row = keeper AS kept",
        "digest",
        "row",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID (once, even if repeated) and all input columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs), once=True)


def deduplicate_incremental(
    docs: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Deduplicate a new batch like `drop_exact_duplicates`, also dropping texts already in any snapshot."""
    batch = Batch.of(docs)
    keep_flags = batch.members.selectExpr("row", "row = keeper AS kept")
    duplicates = [
        snapshot.copies_in(batch).selectExpr("keeper AS row", "false AS kept")
        for snapshot in snapshots
    ]
    return filter_by_verdicts(
        docs, reduce(DataFrame.unionByName, duplicates, keep_flags), once=True
    )


def _bucket_aggregates() -> list[Column]:
    return [F.max("row").alias("keeper"), F.count("*").alias("size")]


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumns(
        {"key": F.xxhash64("digest"), "shard": F.pmod(F.xxhash64("digest"), num_shards)}
    )


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(shard["key"].to_numpy())
    serialized = fuse_filter._asdict() | {"table": fuse_filter.table.tobytes()}
    return pa.Table.from_pylist([{"shard": shard["shard"][0].as_py(), **serialized}])


def _probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters):
        return incoming.slice(0, 0)
    serialized = filters.to_pylist()[0]
    fuse_filter = FuseFilter(
        serialized["seed"],
        serialized["segment_length"],
        np.frombuffer(serialized["table"], "<u2"),
    )
    return incoming.filter(fuse_filter.may_hold(incoming["key"].to_numpy()))


def _merge_groups(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge duplicate groups across batches. `matches` pairs each group with all earlier groups of the same text."""
    later = matches.groupBy("keeper", "size").agg(F.min("known_keeper").alias("origin"))
    earlier = matches.selectExpr(
        "known_keeper AS keeper", "known_size AS size", "known_keeper AS origin"
    )
    groups = (
        later.unionByName(earlier)
        .groupBy("keeper", "size")
        .agg(F.min("origin").alias("origin"))
    )
    window = Window.partitionBy("origin")
    merged = groups.withColumns(
        {"last": F.max("keeper").over(window), "total": F.sum("size").over(window)}
    ).drop("origin")
    return salted_join(
        members, materialize(merged), ["keeper", "size"], "size", "row", "left"
    ).withColumns(
        {"keeper": F.coalesce("last", "keeper"), "size": F.coalesce("total", "size")}
    )
