"""Approximate nearest neighbours by cosine similarity, without an all-pairs comparison.

Profiles are sorted by their random-hyperplane LSH signature (Charikar 2002), which places similar profiles close
together. The sorted rows are split into fixed-size buckets, each pair of adjacent buckets forms a candidate block,
and each profile keeps its top matches within its blocks. Multiple independent hash tables improve recall.
The cost is linear in the number of posts, and block size stays bounded even if many profiles are identical.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.domain import SEED
from slotcast.functions.amounts import integer_divide, fill_nulls_with_zero
from slotcast.operators.ordering import with_global_row_number
from slotcast.operators.totals import slot_curves
from slotcast.sources.storage import stage

NUM_NEIGHBOURS = 5
NUM_HASH_TABLES = 8
BUCKET_SIZE = 64
_NUM_HYPERPLANES = 256


def build_post_profiles(history: DataFrame) -> DataFrame:
    """Build each post's `profile`: its positive volume in each of the 48 slots, summed over all dates."""
    curves = slot_curves(history.where("amount > 0"), ["post_id"])
    return curves.select(
        "post_id", fill_nulls_with_zero("curve").cast("array<double>").alias("profile")
    )


def find_nearest_posts(
    profiles: DataFrame,
    k: int = NUM_NEIGHBOURS,
    num_hash_tables: int = NUM_HASH_TABLES,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find each post's `k` nearest neighbours. The search is approximate, but the cosine similarities are exact."""
    if bucket_size < k:
        raise ValueError("A strip must hold all neighbours of a post.")
    matches = (
        _assign_candidate_blocks(stage(profiles), num_hash_tables, bucket_size)
        .groupBy("sorting", "block")
        .applyInPandas(
            lambda block: _find_top_k_neighbours(block, k),
            "post_id string, neighbour_id string, similarity double",
        )
    )
    rank_window = Window.partitionBy("post_id").orderBy(
        F.desc("similarity"), "neighbour_id"
    )
    return (
        matches.repartition("post_id")
        .groupBy("post_id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            "post_id",
            F.row_number().over(rank_window).alias("position"),
            "neighbour_id",
            "similarity",
        )
        .where(F.col("position") <= k)
    )


def _assign_candidate_blocks(
    profiles: DataFrame, num_hash_tables: int, bucket_size: int
) -> DataFrame:
    """Assign each profile to the two blocks that contain its bucket, for each hash table (`sorting`)."""
    summary = (
        profiles.select(F.posexplode("profile"))
        .groupBy("pos")
        .agg(F.avg("col"), F.count("*"))
    )
    slot_stats = sorted(summary.collect())
    centroid = np.array([mean for _, mean, _ in slot_stats])
    num_posts = max((count for *_, count in slot_stats), default=0)

    @F.pandas_udf("array<binary>")
    def compute_signatures(profile: pd.Series) -> pd.Series:
        return pd.Series(
            _compute_lsh_signatures(np.stack(profile), centroid, num_hash_tables)
        )

    hashed_df = profiles.select(
        "*",
        F.posexplode_outer(compute_signatures("profile")).alias("sorting", "signature"),
    )
    sorted_df = with_global_row_number(hashed_df, ["sorting", "signature", "post_id"])
    # Each hash table has exactly `num_posts` rows.
    bucket = integer_divide(
        F.col("position") - 1 - F.col("sorting").cast("long") * num_posts,
        F.lit(bucket_size),
    )
    return sorted_df.select(
        *profiles.columns,
        "sorting",
        F.explode(F.array(bucket, bucket + 1)).alias("block")
    )


def _compute_lsh_signatures(
    profiles: np.ndarray, centroid: np.ndarray, num_hash_tables: int
) -> list[list[bytes]]:
    """Compute a bit signature per profile and hash table. Hyperplanes pass through the centroid for balanced splits."""
    hyperplanes = np.random.default_rng(SEED).standard_normal(
        (len(centroid), num_hash_tables * _NUM_HYPERPLANES)
    )
    sign_bits = (_l2_normalize(profiles) - _l2_normalize(centroid)) @ hyperplanes > 0
    packed = np.packbits(
        sign_bits.reshape(len(profiles), num_hash_tables, _NUM_HYPERPLANES), axis=-1
    )
    return [[signature.tobytes() for signature in profile] for profile in packed]


def _find_top_k_neighbours(block: pd.DataFrame, k: int) -> pd.DataFrame:
    block = block.sort_values("post_id")
    post_ids = block["post_id"].to_numpy()
    unit_vectors = _l2_normalize(np.stack(block["profile"]))
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    effective_k = min(k, len(post_ids) - 1)
    top_indices = np.argpartition(-similarities, effective_k, axis=1)[:, :effective_k]
    return pd.DataFrame(
        {
            "post_id": np.repeat(post_ids, effective_k),
            "neighbour_id": post_ids[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1)
            .ravel()
            .clip(max=1.0),
        }
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
