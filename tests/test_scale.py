"""Scalability tests: scan pruning, broadcast size limits and distribution of skewed keys across partitions."""

import re
from datetime import date
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.domain import HOLDOUT_MONTH
from slotcast.operators import updates
from slotcast.operators.ordering import with_global_row_number, with_running_total
from slotcast.operators.rolling import smoothed_monthly_level, with_trailing_means
from slotcast.operators.splitting import with_split
from slotcast.operators.totals import slot_totals
from slotcast.plans import features, intraday, quality, reports, time_series
from slotcast.plans.months import cells_before, slots_before
from slotcast.plans.steps import exploring, modelling
from slotcast.sources.schemas import SLOT_TEMPLATE
from slotcast.sources.storage import broadcast_if_small, create_local_dataframe
from slotcast.sources.tables import Tables
from tests.support import assert_result_matches_sql, assert_same_rows, connect_duckdb

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_intraday_profile_pushes_down_filters_and_prunes_biz_type(
    cluster, folders, plan
):
    plan_text = plan(intraday.intraday_profile(cluster, folders["odd"]))
    assert "EqualTo(work_date,2019-08-03)" in plan_text
    assert "EqualTo(post_id,B)" in plan_text
    assert "biz_type" not in plan_text


def test_conditional_counts_pushes_down_post_filter(cluster, folders, plan):
    assert "In(post_id, [A,B])" in plan(
        exploring.conditional_counts(cluster, folders["odd"])
    )


def test_daily_changes_scan_history_once_with_date_range_pushdown(
    cluster, folders, plan
):
    tables = Tables(cluster, folders["odd"])
    plan_text = plan(
        updates.compute_daily_changes(
            tables.history, updates.winners(tables.updates.filter("post_id = 'late'"))
        )
    )
    assert plan_text.count("volume_history.parquet") == 1
    history_scan = plan_text.partition("volume_history.parquet")[2].partition(
        "ReadSchema"
    )[0]
    assert "GreaterThanOrEqual(work_date,2020-11-07)" in history_scan
    assert "LessThanOrEqual(work_date,2020-11-07)" in history_scan


@pytest.mark.parametrize("training_data", [slots_before, cells_before])
def test_training_data_uses_pushdown_partial_aggregation_and_one_shuffle(
    cluster, folders, plan, training_data
):
    plan_text = plan(training_data(Tables(cluster, folders["odd"]), HOLDOUT_MONTH))
    assert "LessThan(work_date,2020-11-01)" in plan_text
    assert "partial_sum" in plan_text
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "job",
    [
        features.slot_lag_features,
        quality.slot_outliers,
        reports.volume_cube,
        time_series.daily_autocorrelation,
        time_series.exponential_smoothing,
    ],
)
def test_job_scans_history_once_and_avoids_unscalable_operators(
    cluster, folders, plan, job
):
    plan_text = plan(job(cluster, folders["odd"]))
    assert plan_text.count("volume_history.parquet") == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_text)


def test_model_scores_inside_the_jvm_without_broadcasting_posts(cluster, folders, plan):
    plan_text = plan(modelling.predict_horizon(cluster, folders["odd"]))
    assert "SortMergeJoin" in plan_text
    assert not re.search("SinglePartition|UDF|Python", plan_text)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(cluster, plan, limit, join):
    joined_df = cluster.range(100).join(
        broadcast_if_small(cluster.range(10), limit), "id"
    )
    assert join in plan(joined_df)
    assert joined_df.count() == 10


def test_global_row_number_is_distributed_across_partitions(cluster):
    numbered_df = with_global_row_number(cluster.range(40_000), [F.desc("id")])
    assert numbered_df.filter("position + id != 40000").isEmpty()
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_running_total_distributes_skewed_key_across_partitions(cluster):
    totals_df = with_running_total(
        cluster.range(1, 40_001).withColumn("key", F.lit("hot")), "id", ["key"], ["id"]
    )
    assert totals_df.filter(
        "position != id OR running_total != id * (id + 1) / 2 OR group_total != 800020000"
    ).isEmpty()
    assert get_max_partition_fraction(totals_df) < 0.5


def test_train_validation_split_distributes_skewed_post_across_partitions(cluster):
    slots_df = cluster.range(40_003).selectExpr(
        "DATE '2018-01-01' + int(id div 48) AS work_date",
        "'hot' AS post_id",
        "int(id % 48) + 1 AS periods",
    )
    assert dict(with_split(slots_df).groupBy("split").count().collect()) == {
        "train": 32_002,
        "validation": 8_001,
    }
    assert get_max_partition_fraction(with_split(slots_df)) < 0.5


@pytest.mark.parametrize(
    "job",
    [
        features.stratified_split,
        features.trend_features,
        features.post_trend_features,
        reports.daily_trend,
    ],
)
def test_detail_rows_and_monthly_aggregates_share_one_scan(cluster, folders, plan, job):
    result_df = job(cluster, folders["odd"])
    result_df.collect()
    final_plan = plan(result_df, "simple").partition("Initial Plan")[0]
    assert final_plan.count("volume_history.parquet") == 1


@pytest.mark.parametrize("block_rows", [70, 500])
def test_trailing_means_are_independent_of_block_size(cluster, folders, block_rows):
    means_df = with_trailing_means(
        slot_totals(Tables(cluster, folders["odd"]).history), block_rows
    )
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=means_df.toArrow()),
        time_series.ROLLING_SLOT_MEAN_SQL,
    )
    assert get_max_partition_fraction(means_df.filter("post_id = 'A'")) < 0.6


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from("aab"), st.integers(-50, 50)),
        min_size=10,
        max_size=60,
        unique=True,
    )
)
def test_running_totals_match_sequential_reference(cluster, rows):
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        values = [value for _, value in group]
        expected += [
            (key, values[i], i + 1, cumsum, sum(values))
            for i, cumsum in enumerate(accumulate(values))
        ]
    df = create_local_dataframe(cluster, rows, "key string, value long")
    assert_same_rows(
        with_running_total(df, "value", ["key"], ["value"]).collect(), expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(1, 9), st.integers(-20, 20)), min_size=4, max_size=12
    ),
    st.integers(1, 12),
)
def test_smoothed_level_matches_sliding_window_across_short_months(
    cluster, month_specs, window_size
):
    slot_rows = [
        (date(2020, month, 1), "A", slot, level)
        for month, (slot_count, level) in enumerate(month_specs, 1)
        for slot in range(slot_count)
    ]
    calendar_df = create_local_dataframe(
        cluster, sorted({row[:1] for row in slot_rows}), "work_date date"
    )
    windows = [
        [row[3] for row in slot_rows[max(0, end - window_size) : end]]
        for end in range(1, len(slot_rows) + 1)
    ]
    smoothed_df = smoothed_monthly_level(
        create_local_dataframe(cluster, slot_rows, SLOT_TEMPLATE),
        calendar_df,
        False,
        window_size,
    )
    expected = [
        (position, sum(levels) / len(levels))
        for position, levels in enumerate(windows, 1)
    ]
    assert_same_rows(smoothed_df.select("position", "rolling_mean").collect(), expected)
