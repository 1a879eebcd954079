"""Readers and schema validation for a job's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import SCAN_SETTINGS, set_if_unset, scale_shuffle_partitions
from slotcast.sources.csv_files import header_names, read_csv
from slotcast.sources.schemas import SLOT_PREDICTIONS, SLOT_TEMPLATE, TABLES
from slotcast.sources.storage import (
    exists,
    is_text_format,
    is_complete,
    get_size_in_bytes,
)
from slotcast.sources.text_files import read_lines

# Inputs that accept a path override: the tables, the landing directory, and a precomputed table of slot totals.
INPUT_NAMES = [*TABLES, "volume_files", "slot_totals"]

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_STREAM_BATCH_BYTES = 64 * 1024**3


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a column or has a column of the wrong type."""


@dataclass(frozen=True)
class Inputs:
    """An input directory with per-input path overrides. Every job accepts this in place of a directory path."""

    folder: str
    paths: Mapping[str, str]


def with_paths(data_dir: str | Inputs, **paths: str) -> Inputs:
    """Return the inputs of `data_dir`, overriding the named ones with the given Parquet or CSV files or directories."""
    if unknown := sorted(set(paths) - set(INPUT_NAMES)):
        raise ValueError(
            f"No input is called {', '.join(unknown)}. There are {', '.join(INPUT_NAMES)}."
        )
    inputs = (
        data_dir
        if isinstance(data_dir, Inputs)
        else Inputs(str(data_dir).rstrip("/"), {})
    )
    return Inputs(
        inputs.folder,
        {
            **inputs.paths,
            **{name: str(path).rstrip("/") for name, path in paths.items()},
        },
    )


class Tables:
    """Reads each table from a file or directory: its path override, `<name>.parquet` or `<name>.csv`, in that order."""

    def __init__(self, spark: SparkSession, data_dir: str | Inputs):
        self.spark = spark
        self.inputs = with_paths(data_dir)
        set_if_unset(spark, SCAN_SETTINGS)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path, is_csv = self._source(name)
        self._make_room_for(path)
        if is_csv:
            return read_csv(
                self.spark,
                path,
                TABLES[name],
                quoted_line_ends=is_complete(self.spark, path),
            )
        return (
            self.spark.read.schema(TABLES[name])
            .parquet(path)
            .select(*TABLES[name].names)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxBytesPerTrigger", _STREAM_BATCH_BYTES
        )
        path = self._source(name)[0]
        self._make_room_for(path)
        parent, sep, basename = path.rpartition("/")
        # The streaming file source rejects a path to a single file, but accepts a glob pattern that matches it.
        return reader.parquet(f"{parent}{sep}{{{basename}}}")

    def has(self, name: str) -> bool:
        return exists(self.spark, self._source(name)[0])

    def check(self, *names: str) -> None:
        """Raise `SchemaError` unless the tables have their declared columns. Only file footers or headers are read."""
        errors = [
            f"{name}: {error}" for name in names for error in self._problems(name)
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    @property
    def history(self) -> DataFrame:
        return self.read("volume_history")

    @property
    def stored_slots(self) -> DataFrame | None:
        """The `slot_totals` job's output, if its path was provided. It may be stale, so it is never auto-discovered."""
        if not (path := self.inputs.paths.get("slot_totals")):
            return None
        self._make_room_for(path)
        return (
            self.spark.read.schema(SLOT_TEMPLATE)
            .parquet(path)
            .select(*SLOT_TEMPLATE.names)
        )

    @property
    def volume(self) -> DataFrame:
        """The source for aggregations across business types: precomputed slot totals if provided, else the history."""
        return self.stored_slots or self.history

    @property
    def calendar(self) -> DataFrame:
        """The calendar as `work_date, day_type`, with one row per date."""
        return self.read("work_calendar").toDF("work_date", "day_type")

    @property
    def slot_template(self) -> DataFrame:
        return self.read("slot_template")

    @property
    def day_template(self) -> DataFrame:
        return self.read("day_template")

    @property
    def predictions(self) -> DataFrame:
        """The raw predictions of all runs. CSV without `run_id`, as written by the forecast jobs, defaults to run 1."""
        path, is_csv = self._source("raw_predictions")
        if is_csv and "run_id" not in self._header(path):
            df = read_csv(
                self.spark,
                path,
                SLOT_PREDICTIONS,
                quoted_line_ends=is_complete(self.spark, path),
            )
            return df.select(F.lit(1).cast("long").alias("run_id"), "*")
        return self.read("raw_predictions")

    @property
    def updates(self) -> DataFrame:
        return self.read("volume_updates")

    @property
    def lines(self) -> DataFrame:
        """Raw lines from the `volume_files` landing directory if it exists, otherwise from the `volume_lines` table."""
        landing_dir = self.inputs.paths.get(
            "volume_files", f"{self.inputs.folder}/volume_files"
        )
        return (
            read_lines(self.spark, landing_dir)
            if exists(self.spark, landing_dir)
            else self.read("volume_lines")
        )

    @property
    def network_weights(self) -> DataFrame:
        return self.read("network_weights")

    def _make_room_for(self, path: str) -> None:
        if exists(self.spark, path):
            scale_shuffle_partitions(self.spark, get_size_in_bytes(self.spark, path))

    def _source(self, name: str) -> tuple[str, bool]:
        """Return the table's path and whether it is CSV."""
        if path := self.inputs.paths.get(name):
            return path, exists(self.spark, path) and is_text_format(self.spark, path)
        parquet_path, csv_path = (
            f"{self.inputs.folder}/{name}.{suffix}" for suffix in ["parquet", "csv"]
        )
        is_csv = not exists(self.spark, parquet_path) and exists(self.spark, csv_path)
        return csv_path if is_csv else parquet_path, is_csv

    def _header(self, path: str) -> list[str]:
        return self.spark.read.csv(path, header=True).columns

    def _problems(self, name: str) -> list[str]:
        path, is_csv = self._source(name)
        if is_csv:
            actual, expected = self._header(path), header_names(TABLES[name].names)
            return (
                []
                if actual == expected
                else [f"the header is {','.join(actual)}, not {','.join(expected)}"]
            )
        if not exists(self.spark, path):
            return [f"not found at {path}"]
        actual = dict(self.spark.read.parquet(path).dtypes)
        expected = {field.name: field.dataType.simpleString() for field in TABLES[name]}
        return [
            f"{column} should be {data_type} but is {actual.get(column, 'missing')}"
            for column, data_type in expected.items()
            if actual.get(column) != data_type
        ]
