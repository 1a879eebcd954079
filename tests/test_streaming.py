"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from slotcast.catalog import get_reference_sql
from slotcast.plans import loading
from slotcast.streaming import deliveries, forecasts, updates, volume
from tests import made_up
from tests.support import (
    assert_result_matches_sql,
    assert_same_rows,
    append_parquet_file,
    connect_duckdb,
    write_tables,
)


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch writes its output but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.rglob("progress/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


def run_with_crash_recovery(
    spark, job, table_name: str, base_dir: Path, before_restart=lambda: None
):
    """Run the job on half of the table's rows, simulate a crash, append the remaining rows and restart."""
    tables = made_up.make_edge_case_tables()
    data_dir = write_tables(
        base_dir / "in", **(tables | {table_name: tables[table_name][::2]})
    )
    job(spark, data_dir, str(base_dir / "out"))
    delete_last_checkpoint_commit(base_dir / "out")
    before_restart()
    append_parquet_file(data_dir, table_name, tables[table_name][1::2])
    return job(spark, data_dir, str(base_dir / "out"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (volume.stream_slot_totals, "volume_history"),
        (volume.stream_monthly_level, "volume_history"),
        (volume.stream_sliding_load, "volume_history"),
        (forecasts.stream_forecast_monitor, "volume_history"),
        (updates.stream_latest_updates, "volume_updates"),
        (updates.stream_late_reports, "volume_updates"),
    ],
)
def test_restarted_stream_has_no_data_loss_or_duplicates(
    spark, folders, tmp_path, job, table
):
    result_df = run_with_crash_recovery(spark, job, table, tmp_path)
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=result_df.toArrow()),
        get_reference_sql(job),
    )


def test_restarted_ingest_writes_volume_quarantine_and_audit_exactly_once(
    spark, folders, tmp_path
):
    audit_df = run_with_crash_recovery(
        spark, deliveries.stream_ingest_volume_files, "volume_lines", tmp_path
    )
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=audit_df.toArrow()),
        deliveries.STREAM_INGEST_VOLUME_FILES_SQL,
    )
    for name, sql in [
        ("volume", loading.INGEST_VOLUME_FILES_SQL),
        ("quarantine", loading.REJECTED_VOLUME_LINES_SQL),
    ]:
        stored_df = spark.read.parquet(
            str(tmp_path / "out" / "live_deliveries" / name)
        ).drop("batch")
        assert_result_matches_sql(
            connect_duckdb(folders["odd"], result=stored_df.toArrow()), sql
        )


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.job("predict_horizon")
def test_restarted_scoring_reuses_saved_model_and_matches_batch_forecast(
    spark, db, tmp_path
):
    model_files_by_run = []

    def record_model_files() -> None:
        model_files_by_run.append(sorted(tmp_path.rglob("model/version=*/*/part-*")))

    scored_df = run_with_crash_recovery(
        spark,
        forecasts.stream_score_slots,
        "slot_template",
        tmp_path,
        record_model_files,
    )
    record_model_files()
    assert model_files_by_run[0] == model_files_by_run[1] != []
    assert_same_rows(scored_df.collect(), fetch_integer_predictions(db))


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.job("predict_horizon")
def test_incrementally_updated_model_matches_batch_trained_model(spark, db, tmp_path):
    forecast_df = run_with_crash_recovery(
        spark, forecasts.stream_update_model, "volume_history", tmp_path
    )
    assert_same_rows(forecast_df.collect(), fetch_integer_predictions(db))


def fetch_integer_predictions(db) -> list[tuple]:
    return db.sql(
        "SELECT work_date, post_id, periods, trunc(greatest(prediction, 0))::BIGINT FROM result"
    ).fetchall()
