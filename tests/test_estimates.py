"""Test sketches, nearest-neighbour search and clustering against exact results."""

import numpy as np
import pytest

from slotcast.operators import sketches
from slotcast.operators.neighbours import find_nearest_posts
from slotcast.plans.shared_sql import SLOTS_CTE, TYPED_SLOTS_CTE
from slotcast.sources.storage import create_local_dataframe
from tests.support import assert_no_rows, assert_same_query_results, assert_same_rows


@pytest.mark.job("approx_distinct_amounts")
def test_distinct_count_estimates_are_within_ten_percent(db):
    assert_no_rows(
        db,
        """WITH exact AS (
               SELECT DISTINCT post_id, date_trunc('month', work_date)::DATE AS month_start,
                      count(DISTINCT [amount]) OVER (PARTITION BY post_id, month_start) AS in_month,
                      count(DISTINCT [amount]) OVER (PARTITION BY post_id ORDER BY month_start) AS so_far
               FROM volume_history WHERE work_date IS NOT NULL AND post_id IS NOT NULL)
           FROM exact FULL JOIN result USING (post_id, month_start)
           WHERE (abs(month_distinct - in_month) <= greatest(2, in_month / 10)
                  AND abs(running_distinct - so_far) <= greatest(2, so_far / 10)) IS NOT TRUE""",
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    history_df = spark.range(200_000).selectExpr(
        "add_months(DATE '2020-01-01', int(id % 2)) AS work_date",
        "'A' AS post_id",
        "id AS amount",
    )
    monthly_sketches_df = sketches.amount_sketches(history_df)
    assert max(len(row.sketch) for row in monthly_sketches_df.collect()) < 10_000
    estimates = (
        sketches.estimate_distinct_counts(monthly_sketches_df)
        .orderBy("month_start")
        .collect()
    )
    assert [row.month_distinct for row in estimates] == pytest.approx(
        [100_000, 100_000], rel=0.1
    )
    assert [row.running_distinct for row in estimates] == pytest.approx(
        [100_000, 200_000], rel=0.1
    )


@pytest.mark.job("approx_slot_quantiles")
def test_quantile_rank_error_is_within_half_a_percent(db):
    db.sql(f"CREATE TABLE totals AS WITH {TYPED_SLOTS_CTE} FROM typed_slots")
    counts_sql = "SELECT day_type, periods, count(*) FROM totals GROUP BY ALL"
    assert_same_query_results(
        db,
        "SELECT day_type, periods, slots FROM result WHERE p50 <= p90 AND p90 <= p99",
        counts_sql,
    )
    for name, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        assert_no_rows(
            db,
            f"""SELECT day_type, periods FROM result JOIN totals USING (day_type, periods) GROUP BY ALL
                HAVING avg((amount < {name})::INT) > {quantile} + 0.005 OR avg((amount <= {name})::INT) < {quantile} - 0.005
                    OR NOT bool_or(amount = {name})""",
        )


@pytest.mark.job("approx_frequent_biz_types")
def test_finds_all_frequent_biz_types(db):
    assert_no_rows(
        db,
        """WITH exact AS (SELECT biz_type, count(*) AS n, sum(n) OVER () AS whole FROM volume_history
                          WHERE biz_type IS NOT NULL GROUP BY biz_type)
           FROM exact FULL JOIN result USING (biz_type)
           WHERE if(estimated_rows IS NULL, n < whole / 100,
                    n >= whole / 200 AND abs(estimated_rows - n) <= whole / 200) IS NOT TRUE""",
    )


def test_finds_frequent_biz_types_when_cardinality_exceeds_sketch_capacity(spark):
    biz_type_expr = "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id <= 3030 THEN 'early' WHEN id % 250 = 1 THEN 'minor' END"
    history_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"coalesce({biz_type_expr}, string(id)) AS biz_type"
    )
    actual = dict(sketches.find_frequent_biz_types(history_df).collect())
    assert actual == pytest.approx({"spread": 3000, "early": 3000}, abs=1500)


def compute_neighbour_precision(
    actual: list[tuple], profiles: dict[str, np.ndarray]
) -> float:
    """Validate the result's structure and cosine similarities, and return precision@k (k <= 5), allowing near ties."""
    post_index = {post: index for index, post in enumerate(profiles)}
    unit_vectors = np.array(
        [profile / np.linalg.norm(profile) for profile in profiles.values()]
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    k = min(5, len(profiles) - 1)
    actual = sorted(actual)
    assert [row[:2] for row in actual] == [
        (post, rank) for post in sorted(profiles) for rank in range(1, k + 1)
    ]
    assert len({(post, neighbour) for post, _, neighbour, _ in actual}) == len(actual)
    similarities = np.array([row[3] for row in actual])
    assert np.allclose(
        similarities,
        [
            cosines[post_index[post], post_index[neighbour]]
            for post, _, neighbour, _ in actual
        ],
    )
    assert (np.diff(similarities.reshape(-1, k)) <= 0).all()
    kth_similarity = np.sort(cosines)[:, -k]
    return np.mean(
        similarities >= kth_similarity[[post_index[row[0]] for row in actual]] - 0.001
    )


@pytest.mark.job("similar_posts")
def test_similar_posts_match_brute_force(db):
    profiles = {}
    slot_totals = db.sql(
        """SELECT post_id, periods, sum(amount) FROM volume_history
           WHERE post_id IS NOT NULL AND amount > 0 AND periods BETWEEN 1 AND 48 GROUP BY ALL"""
    )
    for post, slot, amount in slot_totals.fetchall():
        profiles.setdefault(post, np.zeros(48))[slot - 1] = amount
    assert compute_neighbour_precision(db.table("result").fetchall(), profiles) >= 0.9


def test_finds_neighbours_with_many_blocks_and_duplicate_profiles(spark):
    rng, slots, profiles = np.random.default_rng(5), np.arange(48), {}
    for i in range(4000):
        start_slot = rng.integers(0, 32)
        duration = rng.integers(6, 17)
        peak = np.exp(
            -(
                ((slots - start_slot - rng.uniform(0, duration)) / rng.uniform(3, 12))
                ** 2
            )
        )
        profiles[f"P{i}"] = (
            peak
            * ((slots >= start_slot) & (slots < start_slot + duration))
            * rng.uniform(0.95, 1.05, 48)
        )
    profiles |= {f"copy{i}": profiles["P0"] for i in range(2000)}
    profiles_df = create_local_dataframe(
        spark, list(profiles.items()), "post_id string, profile array<double>"
    )
    assert (
        compute_neighbour_precision(
            [tuple(row) for row in find_nearest_posts(profiles_df).collect()], profiles
        )
        >= 0.95
    )


@pytest.mark.parametrize("posts", [1, 3])
def test_small_input_returns_all_other_posts_as_neighbours(spark, posts):
    profiles = [(f"P{n}", [1.0, float(n)]) for n in range(posts)]
    profiles_df = create_local_dataframe(
        spark, profiles, "post_id string, profile array<double>"
    )
    assert find_nearest_posts(profiles_df).count() == posts * (posts - 1)


@pytest.mark.job("cluster_day_shapes")
def test_day_shapes_are_close_to_assigned_centroids(db):
    curves = {}
    active_slots_sql = f"""WITH {SLOTS_CTE} SELECT work_date, post_id, periods, amount FROM slots
               WHERE amount > 0 AND periods BETWEEN 1 AND 48"""
    for day, post, slot, amount in db.sql(active_slots_sql).fetchall():
        curves.setdefault((day, post), np.zeros(48))[slot - 1] = amount
    actual = db.table("result").fetchall()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, int(curve.sum())) for key, curve in curves.items()],
    )
    shapes = np.array([curves[row[:2]] / row[2] for row in actual])
    labels = np.array([row[3] for row in actual])
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    assert set(unique_labels) <= set(range(8))
    distances = np.array(
        [
            ((shapes - shapes[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in unique_labels
        ]
    )
    assert np.mean(distances.argmin(axis=0) == assignments) >= 0.95
    assert (
        distances[assignments, np.arange(len(assignments))].sum()
        <= 0.7 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )
