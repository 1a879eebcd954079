"""Scalability tests: shuffle, broadcast and task sizes stay bounded as the history grows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast import session
from slotcast.domain import DAY_KEY, FORECAST_MONTH, HOLDOUT_MONTH
from slotcast.models import day_shapes
from slotcast.operators import cleaning, quality, revisions, splitting, totals, updates
from slotcast.plans import features, forecasting, months, time_series, upkeep
from slotcast.plans import quality as quality_jobs
from slotcast.plans.steps import exploring, trend
from slotcast.sources import key_filter, storage
from slotcast.sources.csv_files import store_csv
from slotcast.sources.tables import Tables
from slotcast.streaming import volume
from tests.support import (
    assert_result_matches_sql,
    assert_same_rows,
    append_parquet_file,
    connect_duckdb,
    write_tables,
)

DAY = date(2020, 10, 3)


@pytest.fixture
def fresh(spark):
    """Return a Spark session whose configuration is isolated from other tests."""
    return spark.newSession()


@pytest.fixture
def narrow(fresh, monkeypatch):
    """Return a session with one shuffle partition and a small split size, so the sample history spans many splits."""
    monkeypatch.setattr(session, "_SPLIT_BYTES", 64 * 1024)
    fresh.conf.set("spark.sql.shuffle.partitions", "1")
    fresh.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    fresh.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    return fresh


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def given_to(monkeypatch):
    """Spy on a function, capturing the DataFrame arguments that belong to a given session."""

    def spy_on(target, name: str, spark) -> list[DataFrame]:
        captured_dfs = []
        original_func = getattr(target, name)

        def wrapper(*args):
            captured_dfs.extend(
                arg
                for arg in args
                if isinstance(arg, DataFrame) and arg.sparkSession is spark
            )
            return original_func(*args)

        monkeypatch.setattr(target, name, wrapper)
        return captured_dfs

    return spy_on


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for size in df.rdd.glom().map(len).collect() if size]


def assert_no_skew(df: DataFrame) -> None:
    sizes = get_partition_sizes(df)
    assert max(sizes) < sum(sizes) / 3


def test_business_type_forecasts_are_never_broadcast(fresh, folders, plan):
    assert "Broadcast" not in plan(forecasting.biz_type_forecast(fresh, folders["odd"]))


def test_updates_join_packed_totals_without_double_counting(fresh, tmp_path, plan):
    history = [(DAY, "A", "A1", slot, 5) for slot in (-1, 1, 2, 2, 3, 9)] + [
        (DAY, "B", "B1", 1, 4)
    ]
    tables = Tables(fresh, write_tables(tmp_path, volume_history=history))
    values_sql = "(1, false, 7L), (2, true, NULL), (4, false, 1L), (5, true, NULL), (20, false, 2L)"
    latest_updates_df = fresh.sql(
        f"SELECT DATE '{DAY}' AS work_date, 'A' AS post_id, 'A1' AS biz_type, * "
        f"FROM VALUES {values_sql} AS feed (periods, withdrawn, amount)"
    )
    changes_df = updates.compute_daily_changes(tables.history, latest_updates_df)
    assert not re.search(r"Exchange hashpartitioning\(.*periods", plan(changes_df))
    assert_same_rows(changes_df.collect(), [(DAY, "A", 30, 25, 2, 1, 1)])


def test_clustering_limits_days_per_task(fresh, monkeypatch):
    monkeypatch.setattr(day_shapes, "_DAYS_PER_TASK", 30_000)
    shapes_df = fresh.range(0, 100_000, numPartitions=1).selectExpr(
        "DATE '2018-01-01' + int(id % 1000) AS work_date",
        "string(id div 1000) AS post_id",
        "1L AS amount",
        "array(double(id % 2), double(1 - id % 2)) AS shape",
    )
    sizes = get_partition_sizes(
        day_shapes.cluster_shapes(shapes_df, 2).days.select(*DAY_KEY)
    )
    assert sum(sizes) == 100_000
    assert max(sizes) <= 30_000


@pytest.mark.parametrize("step", [5, 5000])
def test_key_joins_are_exact_and_prefilter_has_few_false_positives(fresh, step):
    df = fresh.range(600_000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter(f"id % {step} = 0").select("key")
    count_exprs = ["count(*)", f"count_if(id % {step} = 0)"]
    key_count = 600_000 // step
    assert key_filter.semi_join_keys(df, keys_df).selectExpr(*count_exprs).first() == (
        key_count,
        key_count,
    )
    assert key_filter.anti_join_keys(df, keys_df).selectExpr(*count_exprs).first() == (
        600_000 - key_count,
        0,
    )
    assert key_filter.screen(df, keys_df).filter("suspect").count() < key_count + 12_000


def test_revision_history_matches_sql_for_skewed_keys(
    fresh, folders, monkeypatch, given_to
):
    monkeypatch.setattr(revisions, "_VERSIONS_PER_TASK", 2)
    skewed_dfs = given_to(revisions, "_chained_by_ranges", fresh)
    versions_df = upkeep.volume_revision_history(fresh, folders["odd"])
    assert skewed_dfs
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=versions_df.toArrow()),
        upkeep.VOLUME_REVISION_HISTORY_SQL,
    )


def test_new_versions_are_written_once_and_read_in_one_scan(
    fresh, folders, tmp_path, plan
):
    versions_df = upkeep.volume_revision_history(fresh, folders["odd"], str(tmp_path))
    assert len(list(tmp_path.glob("volume_versions/*/version=*"))) == 1
    assert plan(versions_df).count("FileScan") == 1
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=versions_df.toArrow()),
        upkeep.VOLUME_REVISION_HISTORY_SQL,
    )


def test_initial_versions_join_later_versions_before_explode(fresh, folders, plan):
    later_versions_df = upkeep.volume_revision_history(fresh, folders["odd"]).filter(
        "version_no > 0"
    )
    initial_versions_df = revisions.build_initial_versions(
        Tables(fresh, folders["odd"]).history, later_versions_df
    )
    after_explode, _, before_explode = plan(initial_versions_df).partition("Generate")
    assert not re.search("Exchange|Join", after_explode)
    assert (
        before_explode.count("Exchange"),
        before_explode.count("BroadcastExchange"),
    ) == (3, 0)


def test_key_totals_are_exploded_after_last_shuffle(fresh, folders, plan):
    after, _, before = plan(
        totals.key_totals(Tables(fresh, folders["odd"]).history)
    ).partition("Generate")
    assert "Exchange" not in after
    assert "REBALANCE" in before


def test_large_partition_is_split_into_multiple_csv_files(fresh, tmp_path):
    stored_df = store_csv(
        fresh.range(0, 1_000_001, numPartitions=1), str(tmp_path / "out")
    )
    assert sorted(
        size for _, size in stored_df.groupBy(F.input_file_name()).count().collect()
    ) == [1, 1_000_000]


@pytest.mark.parametrize(("share", "seed"), [(0.2, 20210504), (0.35, 1)])
def test_split_by_post_matches_split_by_month(fresh, folders, share, seed):
    tables = Tables(fresh, folders["odd"])
    by_post_df = splitting.with_split_by_post(
        months.get_slots_by_post_before(tables, FORECAST_MONTH), share, seed
    )
    by_month_df = splitting.with_split(
        months.slots_before(tables, FORECAST_MONTH), share, seed
    )
    assert_same_rows(by_post_df.collect(), by_month_df.collect())


def test_cleaning_groups_only_days_with_duplicate_slots(fresh, tmp_path, given_to):
    history = [
        (DAY, f"P{post}", "A1", slot, 5) for post in range(100) for slot in range(1, 11)
    ]
    tables = Tables(
        fresh,
        write_tables(tmp_path, volume_history=[*history, (DAY, "p7", "A1", 3, 6)]),
    )
    staged_dfs = given_to(cleaning, "stage", fresh)
    assert dict(
        cleaning.validate_rows(tables.history).groupBy("status").count().collect()
    ) == {"kept": 999, "conflict": 2}
    assert max(df.count() for df in staged_dfs) < 200


def test_cleaning_stores_only_suspect_rows_and_quarantines_without_rescanning_history(
    fresh, tmp_path, given_to
):
    history = [
        (DAY, f"P{post}", "A1", slot, 5) for post in range(100) for slot in range(1, 11)
    ]
    data_dir = write_tables(
        tmp_path,
        volume_history=[*history, (DAY, "p7", "A1", 3, 6), (DAY, "P8", "A1", 0, 6)],
    )
    stored_dfs = given_to(storage, "store", fresh)
    validated_df = quality_jobs.clean_volume_history(fresh, data_dir)
    assert max(df.count() for df in stored_dfs) < 200
    assert sum("volume_history" in "".join(df.inputFiles()) for df in stored_dfs) == 2
    assert validated_df.count() == 1002
    assert "volume_history" not in "".join(
        validated_df.filter("status != 'kept'").inputFiles()
    )


def test_lag_features_shuffle_totals_once_and_colocate_adjacent_slots(
    fresh, folders, plan
):
    lags_df = features.slot_lag_features(fresh, folders["odd"])
    plan_text = plan(lags_df)
    assert plan_text.count("Exchange hashpartitioning") == 2
    assert plan_text.index("BroadcastHashJoin") < plan_text.index(
        "Exchange hashpartitioning"
    )
    tasks_df = lags_df.select(
        "post_id",
        totals.pack_start_and_offset()[0],
        F.spark_partition_id().alias("task"),
        "lag_1d",
    )
    assert (
        tasks_df.groupBy("post_id", "first_slot")
        .agg(F.count_distinct("task").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def test_lag_features_keep_out_of_range_slots_distinct_and_skip_null_keys(
    fresh, tmp_path
):
    # Synthetic, deliberately invalid rows. The calendar lacks the 3rd and has null codes for the 8th and 9th.
    days = {day: date(2020, 10, day) for day in (1, 2, 3, 8, 9, 29)}
    slots = [-1, 0, 7, 8, 99]
    calendar = [
        (days[1], "WN"),
        (days[2], "wn"),
        (days[8], None),
        (days[9], None),
        (days[29], "WN"),
    ]
    history = [
        (days[day], "", "A1", slot, day * slot) for day in days for slot in slots
    ]
    history += [(days[1], "A", None, 1, 2)] * 2 + [(days[2], "A", "A1", 1, None)]
    history += [
        (None, "A", "A1", 1, 5),
        (days[3], None, "A1", 1, 5),
        (days[3], "A", "A1", None, 5),
    ]
    data_dir = write_tables(tmp_path, volume_history=history, work_calendar=calendar)
    lag_days = {
        1: [None] * 4,
        2: [1, None, None, None],
        3: [2, None, None, None],
        8: [None, 1, None, None],
    }
    lag_days |= {9: [8, 2, None, None], 29: [None, None, 1, 1]}
    expected = [
        (days[d], "", slot, *[n and n * slot for n in [d, *lag_days[d]]])
        for d in days
        for slot in slots
    ]
    expected += [
        (days[1], "A", 1, 4, None, None, None, None),
        (days[2], "A", 1, 0, 4, None, None, None),
    ]
    assert_same_rows(features.slot_lag_features(fresh, data_dir).collect(), expected)


def test_lag_feature_partitions_scale_with_history_size(narrow, folders):
    narrow.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    narrow.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    assert_no_skew(features.slot_lag_features(narrow, folders["sample"]))


def test_partition_size_defaults_apply_unless_overridden(fresh, folders):
    fresh.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    Tables(fresh, folders["odd"])
    assert fresh.conf.get("spark.sql.files.maxPartitionBytes") == str(4 * 1024**2)
    assert fresh.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"


def test_seasonal_aggregation_and_fit_share_post_partitioning(fresh, folders, plan):
    assert (
        plan(time_series.seasonal_factor_fit(fresh, folders["odd"])).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_monthly_cell_partitions_scale_with_history_size(narrow, folders):
    assert_no_skew(
        months.cells_before(Tables(narrow, folders["sample"]), HOLDOUT_MONTH)
    )


def test_history_horizon_union_partitions_scale_with_history_size(narrow, folders):
    assert_no_skew(trend.union_history_horizon(narrow, folders["sample"]))


def test_slot_total_partitions_scale_with_history_size(narrow, folders):
    assert_no_skew(
        months.slots_before(Tables(narrow, folders["sample"]), HOLDOUT_MONTH)
    )


def test_duplicate_key_check_prefilters_candidates_and_handles_any_slot(
    fresh, tmp_path, plan
):
    slots = [-64, -1, 0, 63, 64, 127]
    history = [
        (DAY, f"P{dup_slot}", "A1", slot, 5)
        for dup_slot in slots
        for slot in [*slots, dup_slot]
    ]
    duplicates_df = quality.find_duplicate_keys(
        Tables(fresh, write_tables(tmp_path, volume_history=history)).history
    )
    assert "key_words" in plan(duplicates_df)
    assert_same_rows(
        duplicates_df.collect(),
        [(DAY, f"P{slot}", "A1", slot, 2, False, 5, 5, 10) for slot in slots],
    )


def test_stream_state_partitions_scale_with_history_size(narrow, folders, tmp_path):
    load_df = volume.stream_sliding_load(narrow, folders["sample"], str(tmp_path))
    assert len(list(tmp_path.glob("live_load/progress/state/0/[0-9]*"))) > 3
    assert session.shuffle_partitions(narrow) == 1
    assert_result_matches_sql(
        connect_duckdb(folders["sample"], result=load_df.toArrow()),
        volume.STREAM_SLIDING_LOAD_SQL,
    )


def test_distinct_amount_partitions_scale_with_history_size(narrow, folders):
    assert_no_skew(exploring.distinct_rows(narrow, folders["sample"]))


def test_many_small_files_are_scanned_by_more_tasks_than_cores(fresh, tmp_path):
    fresh.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    for post in range(100):
        append_parquet_file(tmp_path, "volume_history", [(DAY, f"P{post}", "A1", 1, 5)])
    history_df = Tables(fresh, str(tmp_path)).history
    assert max(get_partition_sizes(history_df)) < 50
    assert quality.check_grain(history_df).filter("is_complete").count() == 100


def test_history_and_horizon_are_written_without_a_sort(fresh, folders, tmp_path):
    status_store = fresh._jsparkSession.sharedState().statusStore()
    trend.split_history_horizon(fresh, folders["odd"], str(tmp_path))
    stored_df = trend.split_history_horizon(fresh, folders["odd"], str(tmp_path))
    fresh.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = fresh._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    write_plans = [
        text
        for run in executions
        if str(tmp_path) in (text := run.physicalPlanDescription() or "")
    ]
    assert write_plans
    assert not any(re.search(r"\bSort\b", text) for text in write_plans)
    assert (tmp_path / "history_and_horizon" / "_SUCCESS").exists()
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=stored_df.toArrow()),
        trend.SPLIT_HISTORY_HORIZON_SQL,
    )


def test_quantile_forecast_does_not_sort_slot_totals(fresh, folders, plan):
    fresh.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    errors_plan = plan(
        forecasting.quantile_slot_forecast(fresh, folders["odd"])
    ).partition("partial_count")[2]
    assert "ShuffledHashJoin" in errors_plan
    assert "Sort" not in errors_plan


def test_distinct_amounts_are_shuffled_as_bitsets_for_any_value(fresh, tmp_path, plan):
    amounts = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    history = [(DAY, "A", "A1", slot, amount) for amount in amounts for slot in (1, 2)]
    distinct_df = exploring.distinct_rows(
        fresh, write_tables(tmp_path, volume_history=history)
    )
    assert not re.search(r"Exchange hashpartitioning\(.*amount", plan(distinct_df))
    assert_same_rows(distinct_df.collect(), [(DAY, "A", amount) for amount in amounts])


def test_grain_check_packs_daily_slots_into_one_staged_row(fresh, tmp_path, given_to):
    history = [
        (DAY, "A", biz_type, slot, 5)
        for biz_type in ("A1", None)
        for slot in range(1, 49)
    ]
    history += [(DAY, "A", "A1", slot, 5) for slot in (-1, 1, 63, 64)]
    tables = Tables(fresh, write_tables(tmp_path, volume_history=history))
    staged_dfs = given_to(quality, "stage", fresh)
    assert_same_rows(
        quality.check_grain(tables.history).collect(),
        [("A", 100, 51, 2, 50.0, 3, 1, False)],
    )
    assert [df.count() for df in staged_dfs] == [4]
