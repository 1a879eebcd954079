"""Line-level validation of delivered volume files. The format has no quoting, and fields are not trimmed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.codes import is_valid_slot
from slotcast.functions.dates import parse_slash_date
from slotcast.sources.csv_files import header_names
from slotcast.sources.schemas import VOLUME_HISTORY

LINE_KEY = ["file_name", "line_no"]
VERDICTS = ["skipped", "accepted", "rejected"]

_HEADER = ",".join(header_names(VOLUME_HISTORY.names))
_BYTE_ORDER_MARK_OR_CARRIAGE_RETURN = r"\A\x{FEFF}|\r\z"
_SLOT_PATTERN = r"\A[0-9]{1,2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,18}\z"


def line_content() -> Column:
    """Strip a leading byte order mark and a trailing carriage return from `line_text`."""
    return F.regexp_replace("line_text", _BYTE_ORDER_MARK_OR_CARRIAGE_RETURN, "")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and add a `verdict`. For rejected lines, `reason` is the first failed check.

    Headers and empty lines are skipped anywhere in the file. Supports both batch and streaming DataFrames.
    """
    num_fields = len(VOLUME_HISTORY)
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(VOLUME_HISTORY.names)
    }
    parsed_df = (
        lines.withColumn("text", line_content())
        .withColumn("fields", F.split("text", ",", num_fields + 1))
        .withColumns(
            {
                "work_date": parse_slash_date(raw_fields["work_date"]),
                "post_id": F.nullif(raw_fields["post_id"], F.lit("")),
                "biz_type": F.nullif(raw_fields["biz_type"], F.lit("")),
                "periods": F.when(
                    raw_fields["periods"].rlike(_SLOT_PATTERN),
                    raw_fields["periods"].try_cast("int"),
                ),
                "amount": F.when(
                    raw_fields["amount"].rlike(_AMOUNT_PATTERN),
                    raw_fields["amount"].try_cast("long"),
                ),
            }
        )
    )
    reason = (
        F.when(F.size("fields") != num_fields, "field_count")
        .when(F.col("work_date").isNull(), "date")
        .when(F.col("post_id").isNull(), "post_id")
        .when(F.col("periods").isNull() | ~is_valid_slot(), "periods")
        .when(F.col("amount").isNull() & (raw_fields["amount"] != ""), "amount")
    )
    verdict = (
        F.when(F.col("text").isin("", _HEADER), "skipped")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    # Predicate pushdown would inline the parsing expressions many times into any filter on a plain column.
    # Producing the column with explode blocks the pushdown, so each line is parsed once.
    return parsed_df.withColumn("reason", reason).select(
        *LINE_KEY,
        F.explode(F.array(verdict)).alias("verdict"),
        "reason",
        "line_text",
        *VOLUME_HISTORY.names,
    )


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Return accepted lines as volume rows, with their source file name and line number."""
    return judged.filter("verdict = 'accepted'").select(
        *LINE_KEY, *VOLUME_HISTORY.names
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Return rejected lines with their rejection reason and original text."""
    return judged.filter("verdict = 'rejected'").select(
        *LINE_KEY, "reason", "line_text"
    )


def file_audits(judged: DataFrame) -> DataFrame:
    """Return each file's line counts by verdict and the date range of its accepted lines."""
    valid_date = F.when(F.col("verdict") == "accepted", F.col("work_date"))
    return judged.groupBy("file_name").agg(
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ],
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )


def merge_audits(audits: DataFrame) -> DataFrame:
    """Merge partial audits into one row per file."""
    return audits.groupBy("file_name").agg(
        *[F.sum(verdict).alias(verdict) for verdict in VERDICTS],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
