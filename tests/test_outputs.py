"""Tests for job output files and rerun behaviour."""

import json
from datetime import date, datetime

import pytest

from slotcast import cli
from slotcast.models.slot_model import SlotModel
from slotcast.plans import features, forecasting, intraday, loading, reports, upkeep
from slotcast.plans.steps import exploring, finishing, trend
from slotcast.plans.training import tune_slot_regressor
from slotcast.sources.schemas import DAY_TEMPLATE
from slotcast.sources.tables import SchemaError
from slotcast.sources.upsert_table import UpsertTable
from tests import made_up
from tests.support import (
    assert_result_matches_sql,
    assert_same_rows,
    read_csv_lines,
    append_parquet_file,
    connect_duckdb,
    read_part_files,
    write_tables,
)

OCT_2 = date(2020, 10, 2)
OCT_10 = date(2020, 10, 10)
NOV_3 = date(2020, 11, 3)
DEC_1 = date(2020, 12, 1)
PREDICTIONS = [
    *[
        (1, OCT_10, "A", slot, amount)
        for slot, amount in [(10, 0.9), (9, 0.9), (2, -3.7), (1, 2.9)]
    ],
    (1, OCT_2, "B ", 1, None),
    (1, OCT_2, "A", 1, 7.5),
    (2, OCT_2, "A", 1, 1.5),
]
DAYS = [
    (OCT_2, "A", None),
    (OCT_2, "B ", None),
    (OCT_10, "A", None),
    (NOV_3, "A", None),
]
EXPECTED_SLOT_LINES = [
    "2020/10/2,A,1,7",
    "2020/10/2,B ,1,",
    "2020/10/10,A,1,2",
    *[f"2020/10/10,A,{n},0" for n in (2, 9, 10)],
]
EXPECTED_DAY_LINES = ["2020/10/2,A,7", "2020/10/2,B ,0", "2020/10/10,A,2"]
CONSTANT_POST_TABLES = {
    "work_calendar": made_up.make_simple_calendar(),
    "volume_history": [
        (day, "A", "A1", 1, 6) for day in made_up.dates(OCT_2, date(2020, 11, 30))
    ],
    "slot_template": [(DEC_1, "A", 1, None)],
}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def runs_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "runs", raw_predictions=PREDICTIONS, day_template=DAYS
    )


@pytest.fixture
def second_run_only_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "second_run", raw_predictions=PREDICTIONS[-1:], day_template=DAYS
    )


@pytest.fixture
def steady_dir(tmp_path) -> str:
    return write_tables(tmp_path / "steady", **CONSTANT_POST_TABLES)


def test_forecast_sink_preserves_order_across_part_files(spark, runs_dir, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    finishing.sink_forecast_csv(session, runs_dir, str(out))
    assert len(list(out.glob("slot_forecasts/run_id=1/part-*"))) > 1
    assert (
        read_csv_lines(
            out / "slot_forecasts" / "run_id=1", "date,post_id,periods,amount"
        )
        == EXPECTED_SLOT_LINES
    )
    assert (
        read_csv_lines(out / "daily_forecasts" / "run_id=1", "date,post_id,amount")
        == EXPECTED_DAY_LINES
    )


def test_history_and_horizon_are_written_to_separate_partitions(spark, steady_dir, out):
    trend.split_history_horizon(spark, steady_dir, str(out))
    for flag, table_name in [("false", "volume_history"), ("true", "slot_template")]:
        stored_df = spark.read.parquet(
            str(out / "history_and_horizon" / f"is_horizon={flag}")
        ).select("work_date")
        assert_same_rows(
            stored_df.collect(), [row[:1] for row in CONSTANT_POST_TABLES[table_name]]
        )


def test_rejected_lines_are_partitioned_by_reason(spark, tmp_path, out):
    # Synthetic, deliberately invalid lines.
    bad_lines = {
        "date": "2020/2/30,A,A1,1,5",
        "periods": "2020/2/3,A,A1,49,5",
        "field_count": "junk",
    }
    lines = [
        ("week.csv", line_no, text)
        for line_no, text in enumerate([*bad_lines.values(), "2020/2/3,A,A1,1,5"], 1)
    ]
    loading.rejected_volume_lines(
        spark, write_tables(tmp_path / "in", volume_lines=lines), str(out)
    )
    line_by_partition = {
        path.name: spark.read.parquet(str(path)).first().line_text
        for path in out.glob("*/reason=*")
    }
    assert line_by_partition == {
        f"reason={reason}": text for reason, text in bad_lines.items()
    }


def test_parse_date_ignores_byte_order_mark(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        volume_lines=[("week.csv", 1, f"{made_up.BYTE_ORDER_MARK}2020/11/3,A,A1,17,5")],
    )
    assert exploring.parse_date(spark, data_dir).first().work_date == NOV_3


def test_validated_templates_are_published_with_crlf(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in", **CONSTANT_POST_TABLES, day_template=[(DEC_1, "A", None)]
    )
    loading.check_templates(spark, data_dir, str(out))
    assert (
        read_part_files(out / "slot_template.csv")
        == "date,post_id,periods,amount\r\n2020/12/1,A,1,\r\n"
    )
    assert (
        read_part_files(out / "day_template.csv")
        == "date,post_id,amount\r\n2020/12/1,A,\r\n"
    )


def test_baseline_forecast_reports_train_and_validation_metrics(spark, steady_dir, out):
    forecasting.baseline_slot_forecast(spark, steady_dir, str(out))
    assert json.loads(read_part_files(out / "baseline_training_report")) == {
        "train": {"row_count": 24, "mse": 0, "smoothed_mape": 0},
        "validation": {"row_count": 6, "mse": 0, "smoothed_mape": 0},
        "horizon": {"row_count": 0},
    }


def test_calendar_and_templates_are_published_with_crlf(spark, tmp_path, out):
    tables = {
        "work_calendar": [(DEC_1, "WN ")],
        "volume_history": [(NOV_3, "A", None, None, 1)],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    loading.load_calendar(spark, data_dir, str(out))
    loading.build_horizon_template(spark, data_dir, str(out))
    assert (
        read_part_files(out / "work_calendar.csv")
        == "ORIG_DT,WKD_TYP_CD\r\n2020/12/1,WN \r\n"
    )
    assert read_csv_lines(out / "day_template.csv", "date,post_id,amount\r") == [
        "2020/12/1,A,\r"
    ]
    slot_lines = [f"2020/12/1,A,{slot},\r" for slot in range(1, 49)]
    assert (
        read_csv_lines(out / "slot_template.csv", "date,post_id,periods,amount\r")
        == slot_lines
    )


def test_reingestion_adds_only_new_lines(spark, folders, tmp_path, out):
    subset_dir = write_tables(
        tmp_path / "part",
        volume_lines=made_up.make_edge_case_tables()["volume_lines"][::2],
    )
    for data_dir in [subset_dir, folders["odd"], folders["odd"]]:
        loaded_df = loading.ingest_volume_files(spark, data_dir, str(out))
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=loaded_df.toArrow()),
        loading.INGEST_VOLUME_FILES_SQL,
    )
    assert (out / "volume" / "month_start=2020-03-01").is_dir()
    quarantine_df = spark.read.parquet(str(out / "quarantine")).select(
        "file_name", "line_no", "reason", "line_text"
    )
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=quarantine_df.toArrow()),
        loading.REJECTED_VOLUME_LINES_SQL,
    )


def test_raw_text_files_are_ingested_from_landing_directory(spark, tmp_path, out):
    landing_dir = tmp_path / "in" / "volume_files"
    landing_dir.mkdir(parents=True)
    (landing_dir / "week.csv").write_bytes(
        f"{made_up.HEADER}\r\n2020/11/3,A,A1,17,5\r\n2020/11/3,A,A1,49,5".encode()
    )
    loaded_df = loading.ingest_volume_files(spark, str(landing_dir.parent), str(out))
    assert_same_rows(loaded_df.collect(), [("week.csv", 2, NOV_3, "A", "A1", 17, 5)])
    assert (out / "quarantine" / "reason=periods").is_dir()


def test_rebuilding_a_month_overwrites_only_its_partition(spark, tmp_path, out):
    old_dir = write_tables(
        tmp_path / "before",
        volume_history=[(day, "A", "A1", 1, 5) for day in (OCT_2, NOV_3, DEC_1)],
    )
    new_dir = write_tables(
        tmp_path / "after",
        volume_history=[(day, "A", "A1", 1, 9) for day in (OCT_2, NOV_3)],
    )
    upkeep.slot_totals(spark, old_dir, str(out))
    upkeep.slot_totals(spark, new_dir, str(out), month=date(2020, 11, 1))
    totals_df = upkeep.slot_totals(spark, new_dir, str(out), month=DEC_1)
    assert_same_rows(
        totals_df.collect(), [(OCT_2, "A", 1, 5, 1), (NOV_3, "A", 1, 9, 1)]
    )


def test_out_of_order_incremental_trend_matches_full_build(spark, folders, out):
    for month in [date(2020, 3, 1), DEC_1, DEC_1, date(2020, 8, 1)]:
        trend_df = upkeep.monthly_trend(spark, folders["odd"], str(out), month)
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=trend_df.toArrow()),
        upkeep.MONTHLY_TREND_SQL,
    )


def test_batched_and_replayed_updates_match_single_merge(spark, folders, tmp_path, out):
    tables = made_up.make_edge_case_tables()
    history = tables["volume_history"]
    updates = tables["volume_updates"]
    batch_dirs = [
        write_tables(
            tmp_path / str(n), volume_history=history, volume_updates=updates[n::2]
        )
        for n in (0, 1)
    ]
    for data_dir in [*batch_dirs, batch_dirs[0]]:
        merged_df = upkeep.merge_volume_updates(spark, data_dir, str(out))
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=merged_df.toArrow()),
        upkeep.MERGE_VOLUME_UPDATES_SQL,
    )


def test_refresh_upserts_only_affected_days_and_is_idempotent(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in",
        volume_history=[
            (day, "A", "A1", slot, 5) for day in (OCT_2, OCT_10) for slot in (1, 2)
        ],
        volume_updates=[
            (day.day, datetime(2020, 12, 1), day, "A", "A1", 1, 8, False)
            for day in (OCT_2, NOV_3)
        ],
    )
    for _ in range(2):
        upkeep.refresh_daily_totals(spark, data_dir, str(out))
        stored_df = UpsertTable(
            spark, str(out / "daily_totals"), DAY_TEMPLATE, ["work_date", "post_id"]
        ).read()
        assert_same_rows(
            stored_df.collect(), [(OCT_2, "A", 13), (OCT_10, "A", 10), (NOV_3, "A", 8)]
        )


def test_restart_finalizes_saved_predictions_without_training(spark, tmp_path, out):
    for name, rows in CONSTANT_POST_TABLES.items():
        append_parquet_file(tmp_path, name, rows)
    command = [
        "forecast_next_month",
        str(tmp_path),
        "--output-dir",
        str(out),
        "--month",
        "2020-12",
    ]
    day_template_path = tmp_path / "day_template.csv"
    month_dir = out / "2020-12"

    # This deliberately malformed template is not read until finalization, so the job fails at that step.
    day_template_path.write_text("date,post_id,amount\nnot a date,A,\n")
    with pytest.raises(Exception, match="day_template.csv"):
        cli.main(command)
    assert json.loads(read_part_files(month_dir / "training_report")) == {
        "train": {"row_count": 48, "mse": 0, "smoothed_mape": 0},
        "validation": {"row_count": 12, "mse": 0, "smoothed_mape": 0},
        "horizon": {"row_count": 1},
    }

    day_template_path.write_text("date,post_id,amount\n2020/12/1,A,\n")
    append_parquet_file(
        tmp_path, "volume_history", CONSTANT_POST_TABLES["volume_history"]
    )
    for options, amount in [([], 6), ([], 6), (["--retrain"], 12)]:
        cli.main(command + options)
        assert read_csv_lines(
            month_dir / "slot_forecast", "date,post_id,periods,amount"
        ) == [f"2020/12/1,A,1,{amount}"]
        assert read_csv_lines(month_dir / "daily_forecast", "date,post_id,amount") == [
            f"2020/12/1,A,{amount}"
        ]


def test_forecast_validates_inputs_before_writing_output(spark, tmp_path, out):
    append_parquet_file(tmp_path, "volume_history", [])
    with pytest.raises(SchemaError, match="work_calendar"):
        forecasting.forecast_next_month(spark, str(tmp_path), str(out))
    assert not out.exists()


def test_tuning_reports_candidates_and_saves_first_on_tie(spark, steady_dir, out):
    tune_slot_regressor(spark, steady_dir, str(out))
    report = json.loads(read_part_files(out / "tuning_report"))
    assert report["chosen"] == 1
    assert [(trial["candidate"], trial["mse"]) for trial in report["candidates"]] == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert (
        vars(SlotModel.load(spark, str(out / "tuned_model")).settings)
        == report["candidates"][0]["settings"]
    )


def test_saved_scaler_matches_newly_fitted_scaler(spark, folders, out):
    features.fit_feature_scaler(spark, folders["odd"], str(out))
    scaled_df = features.scale_horizon_with_history(
        spark, folders["odd"], scaler_dir=str(out / "feature_scaler")
    )
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=scaled_df.toArrow()),
        features.SCALE_HORIZON_WITH_HISTORY_SQL,
    )


def test_identical_day_shapes_produce_one_stored_centroid(spark, steady_dir, out):
    assert {
        row.cluster_no
        for row in intraday.cluster_day_shapes(spark, steady_dir, str(out)).collect()
    } == {0}
    assert_same_rows(
        spark.read.parquet(str(out / "day_shape_centres")).collect(),
        [(0, [1.0] + [0.0] * 47)],
    )


def test_sketches_and_daily_models_are_stored_per_post(spark, steady_dir, out):
    reports.approx_distinct_amounts(spark, steady_dir, str(out))
    forecasting.post_daily_forecast(spark, steady_dir, str(out))
    estimates_df = spark.read.parquet(str(out / "amount_sketches")).selectExpr(
        "post_id", "hll_sketch_estimate(sketch)"
    )
    assert_same_rows(estimates_df.collect(), [("A", 1), ("A", 1)])
    assert_same_rows(
        spark.read.parquet(str(out / "daily_models"))
        .select("post_id", "level")
        .collect(),
        [("A", 6.0)],
    )


def test_cli_passes_typed_options_and_saves_result(spark, steady_dir, out):
    cli.main(
        [
            "intraday_profile",
            steady_dir,
            "--day",
            "2020-10-02",
            "--post-id",
            "A",
            "--result-dir",
            str(out),
        ]
    )
    assert_same_rows(spark.read.parquet(str(out)).collect(), [(1, 6)])
