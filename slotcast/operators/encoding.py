"""Sorted vocabularies and one-hot encodings.

Post cardinality grows with the data, so the post vocabulary stays a DataFrame and posts are index-encoded. Day
types are bounded by the calendar, so they are collected into a list and encoded as a dense one-hot array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.domain import NAMED_POSTS
from slotcast.functions.codes import named_post_code
from slotcast.operators.ordering import with_global_row_number
from slotcast.sources.storage import stage


def post_vocabulary(df: DataFrame) -> DataFrame:
    """Assign each distinct post a zero-based `post_index` in code-point order."""
    ranked_df = with_global_row_number(df.select("post_id").distinct(), ["post_id"])
    return stage(
        ranked_df.select(
            "post_id", (F.col("position") - 1).cast("int").alias("post_index")
        )
    )


def with_post_index(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `post_index` from the vocabulary, or null for out-of-vocabulary posts."""
    return df.join(vocabulary, "post_id", "left")


def with_post_code(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Add `post`: a fixed code for named posts, followed by consecutive codes for the other posts in `fit_on`."""
    other_posts = post_vocabulary(fit_on.filter(~F.col("post_id").isin(NAMED_POSTS)))
    code = F.coalesce(named_post_code(), F.col("post_index") + len(NAMED_POSTS))
    return with_post_index(df, other_posts).select(*df.columns, code.alias("post"))


def one_hot(column: str, vocabulary: Sequence[str]) -> dict[str, Column]:
    """Build a 0/1 column `<column>_<value>` per value, dropping no category. Nulls and unseen values are all zeros."""
    return {
        f"{column}_{value}": F.col(column).eqNullSafe(value).cast("int")
        for value in vocabulary
    }


def with_one_hot_codes(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Add `day_type_flags`, `post_index` and the vocabulary size `post_width`, using vocabularies from `fit_on`."""
    fit_on = stage(fit_on.select("post_id", "day_type").distinct())
    day_types = sorted(
        fit_on.select("day_type").distinct().agg(F.collect_list("day_type")).first()[0]
    )
    posts = post_vocabulary(fit_on)
    return with_post_index(df, posts).withColumns(
        {
            "day_type_flags": F.array(*one_hot("day_type", day_types).values()).cast(
                "array<int>"
            ),
            "post_width": F.lit(posts.count()).cast("int"),
        }
    )
