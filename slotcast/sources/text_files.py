"""Read delivered text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.sources.storage import stage


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files directly in `input_dir` as `file_name, line_no, line_text`, stripping only line feeds.

    Large files are read in parallel splits. Lines get consecutive IDs within each split, and a per-split
    offset converts these to line numbers, which avoids sorting the text itself.
    """
    lines_df = stage(
        spark.read.text(input_dir, lineSep="\n").select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line_text"),
        )
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = lines_df.groupBy("file_name", "split_start").agg(
        (running_count - F.max("line_id")).alias("offset")
    )
    return lines_df.join(stage(offsets_df), ["file_name", "split_start"]).select(
        "file_name", (F.col("line_id") + F.col("offset")).alias("line_no"), "line_text"
    )
