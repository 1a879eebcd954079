"""Read and write the CSV exchange format: a header row, unpadded yyyy/M/d dates and empty fields for nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from slotcast.sources.storage import overwrite_writer

LF = "\n"
CRLF = "\r\n"

# Maps column names to CSV header names where they differ.
HEADER_NAMES = {"work_date": "date", "orig_dt": "ORIG_DT", "wkd_typ_cd": "WKD_TYP_CD"}

_FORMAT = {"header": True, "dateFormat": "yyyy/M/d", "escape": '"'}

# Unquoted empty fields are always null. A Unicode noncharacter as the null marker preserves "" as an empty string.
_NULL_MARKER = chr(0xFFFF)

# Multiline CSV files are not splittable, so cap the rows per file to limit how much one task reads.
_ROWS_PER_FILE = 1_000_000


def header_names(columns: Sequence[str]) -> list[str]:
    """Return the CSV header names for `columns`."""
    return [HEADER_NAMES.get(name, name) for name in columns]


def write_csv(
    df: DataFrame, path: str, line_sep: str = LF, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite `path` with CSV part files, each with a header. Sort order is preserved across the files."""
    (
        overwrite_writer(df.toDF(*header_names(df.columns)))
        .options(
            **_FORMAT,
            lineSep=line_sep,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
        .partitionBy(*partition_by)
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, quoted_line_ends: bool = False
) -> DataFrame:
    """Read a CSV file or directory with LF or CRLF line endings, failing on a header mismatch or malformed value.

    `quoted_line_ends` allows line breaks inside quoted fields, but makes files unsplittable. Use it for the
    part files from `write_csv`, not for a single large file.
    """
    file_schema = StructType(
        [StructField(HEADER_NAMES.get(f.name, f.name), f.dataType) for f in schema]
    )
    df = (
        spark.read.schema(file_schema)
        .options(
            **_FORMAT,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=_NULL_MARKER,
            multiLine=quoted_line_ends,
        )
        .csv(path)
    )
    return df.select(*file_schema.names).toDF(*schema.names)


def store_csv(
    df: DataFrame, path: str, line_sep: str = LF, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as CSV and read it back, returning the data as downstream consumers will see it."""
    write_csv(df, path, line_sep, partition_by)
    return read_csv(df.sparkSession, path, df.schema, quoted_line_ends=True)
