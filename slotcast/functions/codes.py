"""Numeric codes for day types, posts and business types, assigned by exact string match."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.domain import DAY_TYPES, NAMED_POSTS, SLOTS_PER_DAY


def day_type_code() -> Column:
    """Encode the five known `day_type` values as 0 to 4, and anything else as null."""
    return _ordinal_encode("day_type", DAY_TYPES)


def named_post_code() -> Column:
    """Encode `post_id` A as 0, B as 1, and anything else as null."""
    return _ordinal_encode("post_id", NAMED_POSTS)


def normalize_post_code() -> Column:
    """Normalize `post_id` by converting full-width characters to ASCII, removing all whitespace and uppercasing."""
    codes = range(0x21, 0x7F)
    half_width = F.translate(
        "post_id",
        "".join(chr(code + 0xFEE0) for code in codes),
        "".join(map(chr, codes)),
    )
    return F.upper(F.regexp_replace(half_width, r"\p{IsWhite_Space}", ""))


def _ordinal_encode(column: str, categories: Sequence[str]) -> Column:
    cases = " ".join(
        f"WHEN '{category}' THEN {index}" for index, category in enumerate(categories)
    )
    return F.expr(f"CASE {column} {cases} END")


def biz_type_number(biz_type: Column | str = "biz_type") -> Column:
    """Parse the suffix after the first character (13 for A13). Return null unless it is one to nine ASCII digits."""
    digits = F.substr(biz_type, F.lit(2))
    return F.when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))


def is_well_formed_biz_type(biz_type: Column) -> Column:
    """Check whether the business type is one uppercase ASCII letter followed by ASCII digits."""
    return biz_type.rlike(r"\A[A-Z][0-9]+\z")


def is_valid_slot() -> Column:
    """Check whether `periods` is a valid slot number."""
    return F.col("periods").between(1, SLOTS_PER_DAY)


def bitmap_position(column: str) -> tuple[Column, Column]:
    """Return an integer's bitmap `word` index and its bit mask within that word.

    Grouping by word and OR-ing the masks allows exact distinct counts with map-side partial aggregation.
    """
    return F.shiftright(column, 6).alias("word"), F.expr(
        f"shiftleft(1L, int({column} & 63))"
    )
