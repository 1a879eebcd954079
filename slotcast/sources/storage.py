"""Shared storage for intermediate results and job outputs.

All data is written to storage that every executor can access, so losing an executor causes no data loss.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.functions.names import column_named
from slotcast.session import effective_shuffle_partitions

log = logging.getLogger(__name__)

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="slotcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a new path in shared storage."""
    resolved_dir = output_dir or _make_temp_path(spark, "output")
    log.info("Output goes to %s", resolved_dir)
    return resolved_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Materialize `rows` in a new staging table that is deleted when the application exits.

    Downstream steps benefit from column pruning. The planner also gets accurate size statistics, so it broadcasts
    the table if it is below the session's broadcast threshold and shuffles it otherwise.

    If `rows` is already hash-partitioned by one column, pass it as `bucket_by` to preserve that partitioning.
    Joins and aggregations on that column then avoid a shuffle.
    """
    staging_dir = _make_temp_path(rows.sparkSession, "scratch")
    staged_df = (
        _write_bucketed(rows, staging_dir, bucket_by)
        if bucket_by
        else store(rows, staging_dir)
    )
    fs, hadoop_path = _locate(rows.sparkSession, staging_dir)
    fs.deleteOnExit(hadoop_path)
    _staged_in_scope.get([]).append(staging_dir)
    return staged_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit, so they do not accumulate in a long-running stream."""
    staging_dirs = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for fs, hadoop_path in (
            _locate(spark, staging_dir) for staging_dir in staging_dirs
        ):
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def broadcast_if_small(lookup_df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it has at most `max_rows` rows.

    Intended for low-cardinality join keys, such as run IDs, which would skew a shuffle. A larger lookup table
    has enough distinct keys for a regular join.
    """
    lookup_df = checkpoint(lookup_df)
    return F.broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all existing output at its path and writes a `_SUCCESS` marker on commit."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    overwrite_writer(rows).partitionBy(*partition_by).parquet(path)
    return read_parquet_or_empty(rows.sparkSession, path, rows.schema)


def store_partitioned_by_flag(rows: DataFrame, path: str, flag_col: str) -> DataFrame:
    """Like `store`, but partition by a non-null boolean column, writing each partition separately to avoid a sort.

    An initial empty write clears the existing output, and a final one adds the `_SUCCESS` marker.
    """
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    empty_df = rows.limit(0)
    overwrite_writer(empty_df).option(marker_option, "false").partitionBy(
        flag_col
    ).parquet(path)
    for value in ["false", "true"]:
        rows.where(f"{flag_col} = {value}").drop(flag_col).write.option(
            marker_option, "false"
        ).parquet(f"{path}/{flag_col}={value}")
    empty_df.write.mode("append").option(marker_option, "true").partitionBy(
        flag_col
    ).parquet(path)
    return read_parquet_or_empty(rows.sparkSession, path, rows.schema)


def append_missing(
    rows: DataFrame, path: str, key: Sequence[str], partition_by: str
) -> DataFrame:
    """Idempotently append rows whose key is not yet in the table at `path`, and return the full table.

    The table is first filtered on the leading key column, so a small load does not shuffle all existing keys.
    """
    spark, new_df = rows.sparkSession, rows
    if exists(spark, path):
        existing_df = read_parquet_or_empty(spark, path, rows.schema).join(
            stage(rows.select(key[0]).distinct()), key[0], "left_semi"
        )
        new_df = rows.join(existing_df, list(key), "left_anti").select(*rows.columns)
    new_df.hint("rebalance", partition_by).write.mode("append").partitionBy(
        partition_by
    ).parquet(path)
    return read_parquet_or_empty(spark, path, rows.schema)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(*map(column_named, schema.names))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted statistics. Arrow avoids starting a Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write a record, such as a report or settings, as a single line of JSON."""
    overwrite_writer(
        spark.range(0, 1, numPartitions=1).select(F.lit(json.dumps(record)))
    ).text(path)


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a record written by `write_json_record`."""
    return json.loads(spark.read.text(path).first().value)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any file system that Spark supports."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the immediate subdirectories of `parent` that have a `_SUCCESS` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{parent}/*/_SUCCESS")
    ]


def is_text_format(spark: SparkSession, path: str) -> bool:
    """Return whether the file at `path`, or the first data file under it, lacks the Parquet magic bytes."""
    fs, hadoop_path = _locate(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        file_path = files.next().getPath()
        if not file_path.getName().startswith(("_", ".")):
            stream = fs.open(file_path)
            try:
                return [stream.read() for _ in range(4)] != list(b"PAR1")
            finally:
                stream.close()
    return False


def reads_from(rows: DataFrame, path: str) -> bool:
    """Return whether `rows` may read from the table at `path`. Compares file names, since links can alias a path."""
    if not exists(rows.sparkSession, path):
        return False
    table_df = rows.sparkSession.read.option("recursiveFileLookup", "true").text(path)
    input_files, table_files = (
        {file.rpartition("/")[2] for file in df.inputFiles()} for df in (rows, table_df)
    )
    return not input_files.isdisjoint(table_files)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _write_bucketed(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Write a bucketed table and read it back. Bucketing needs the catalog, so the table is registered temporarily."""
    spark = rows.sparkSession
    table_name = f"slotcast_scratch_{uuid.uuid4().hex}"
    rows.write.bucketBy(effective_shuffle_partitions(spark), key).saveAsTable(
        table_name, format="parquet", path=path
    )
    try:
        return spark.table(table_name).select(*map(column_named, rows.columns))
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _make_temp_path(spark: SparkSession, kind: str) -> str:
    return f"{get_shared_dir(spark)}/slotcast/{kind}/{uuid.uuid4().hex}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
