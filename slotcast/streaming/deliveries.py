"""Streaming validation of incoming volume files."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import deliveries
from slotcast.plans.shared_sql import VALIDATED_LINES_CTE
from slotcast.sources.storage import (
    resolve_output_dir,
    read_parquet_or_empty,
    overwrite_writer,
)
from slotcast.sources.tables import Tables
from slotcast.streaming.runner import run_available_now

_OUTPUTS = {
    "volume": deliveries.accepted_rows,
    "quarantine": deliveries.rejected_lines,
    "audit": deliveries.file_audits,
}


def stream_ingest_volume_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming lines, append valid rows, quarantine invalid ones and return an audit record per file.

    Each micro-batch overwrites its own partition in every output, so replaying a batch creates no duplicates.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_deliveries"
    validated_df = deliveries.validate_lines(
        Tables(spark, data_dir).stream("volume_lines")
    )

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, transform in _OUTPUTS.items():
                overwrite_writer(transform(batch_df)).parquet(
                    f"{job_dir}/{name}/batch={batch_id}"
                )
        finally:
            batch_df.unpersist()

    run_available_now(
        spark, validated_df.writeStream.foreachBatch(write_outputs), job_dir
    )
    return deliveries.merge_audits(
        read_parquet_or_empty(
            spark, f"{job_dir}/audit", deliveries.file_audits(validated_df).schema
        )
    )


STREAM_INGEST_VOLUME_FILES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome NOT IN ('skipped', 'accepted')) AS rejected,
       min(work_date) FILTER (outcome = 'accepted') AS first_date,
       max(work_date) FILTER (outcome = 'accepted') AS last_date
FROM judged_lines GROUP BY file_name
"""
