"""Corpus-wide removal of exact and near-duplicate lines.

Lines are shuffled as signatures of about 100 bytes. Exact duplicates are collapsed before the similarity join, and a
line's text is re-read only if it passes the join's filters. All steps are Spark SQL, so executors need no Python.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.corpus import with_column_evaluated_once, select_texts
from slotcast.llm.joins import (
    attach,
    split_by_key_membership,
    select_join_keys,
    salted_join,
    materialize,
)
from slotcast.llm.set_filters import SetFilters
from slotcast.llm.set_join import SetSimilarityJoin
from slotcast.llm.word_hashes import compute_frequency_levels, split_words, word_hashes

MIN_JACCARD = 0.8
# Maximum number of removed lines to broadcast (at most about 100 MB). Above this, the texts are shuffled instead.
MAX_BROADCAST_REMOVALS = 750_000

# Lines are treated as exact duplicates if their text hash, word count and word bitmap all match.
_SIGNATURE_COLUMNS = ["digest", "size", "low_bits", "high_bits"]


def deduplicate_lines(docs: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `min_jaccard` with any earlier line.

    Words are split on ASCII whitespace and lowercased. Lines are split on line feeds and ordered by `doc_id` and
    position. An earlier line counts as a match even if it is itself removed. Blank lines are always kept.

    Returns `doc_id, text, n_lines, removed_lines`: the remaining text, the original line count and the zero-based
    indices of removed lines. There is one row per input row, so empty input gives empty output. A null text is one
    blank line. Null ids sort first, texts sharing an id are ordered by hash, and duplicate rows get the same result
    without being deduplicated against each other. Other columns are ignored.
    """
    documents = select_texts(docs)
    duplicate_lines = find_duplicate_lines(documents, min_jaccard)
    removals = materialize(
        duplicate_lines.groupBy("row").agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        )
    )
    can_broadcast = (
        removals.agg(F.sum(F.size("removed"))).first()[0] or 0
    ) <= MAX_BROADCAST_REMOVALS
    joined = (
        documents.join(F.broadcast(removals), "row", "left")
        if can_broadcast
        else attach(documents, removals, "row")
    )
    lines = joined.selectExpr("*", "explode(array(split(text, '\n'))) AS lines")
    remaining_text_sql = "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), k -> lines[k]), '\n')"
    return lines.selectExpr(
        "doc_id",
        f"if(removed IS NULL, text, {remaining_text_sql}) AS text",
        "size(lines) AS n_lines",
        "coalesce(removed, array()) AS removed_lines",
    )


def find_duplicate_lines(documents: DataFrame, min_jaccard: float) -> DataFrame:
    """Return `row, line_no` for each line that matches an earlier line."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}."
        )
    similarity_join = SetSimilarityJoin(
        SetFilters(Fraction(min_jaccard).limit_denominator(10_000)),
        members=_distinct_words,
    )
    lines = documents.select(
        "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(F.struct("row", "line_no").alias("place"), "line")

    signatures = materialize(_compute_line_signatures(lines, similarity_join.filters))
    exact_duplicates = materialize(_find_exact_duplicate_lines(signatures))
    candidate_ids = materialize(
        similarity_join.suspects(
            signatures.join(
                select_join_keys(exact_duplicates, "number"), "number", "left_anti"
            )
        )
    )

    # Renumber the candidates in corpus order so the join can compare plain integers.
    candidates = signatures.join(
        select_join_keys(candidate_ids, "number"), "number", "left_semi"
    ).orderBy("place")
    candidates = materialize(
        candidates.withColumn("number", F.monotonically_increasing_id())
    )
    candidate_lines = (
        split_by_key_membership(lines, candidates, "place")[0]
        .dropDuplicates(["place"])
        .join(candidates, "place")
    )
    matched_ids = similarity_join.with_earlier_match(
        candidates,
        materialize(candidate_lines.selectExpr("number", "lower(line) AS content")),
    )
    near_duplicates = candidates.join(matched_ids, "number", "left_semi")
    return (
        exact_duplicates.filter("is_later")
        .select("place.*")
        .union(near_duplicates.select("place.*"))
    )


def _distinct_words(line: Column) -> Column:
    return F.array_distinct(split_words(line))


def _compute_line_signatures(lines: DataFrame, filters: SetFilters) -> DataFrame:
    """Return the `place`, `digest`, signature and a unique `number` for each non-blank line."""
    hashed = lines.filter("line != ''").withColumn("digest", F.xxhash64("line"))
    # The optimizer only inlines the frequency levels from a projection that computes nothing else. If they shared
    # a projection with the lowercased line, all the levels would be copied into every row.
    lowercased = with_column_evaluated_once(hashed, "line", F.lower("line"))
    with_levels = lowercased.withColumn(
        "levels",
        materialize(compute_frequency_levels(lowercased, F.col("line"))).scalar(),
    )
    tokens = F.sort_array(F.array_distinct(word_hashes(F.col("line"), F.col("levels"))))
    signatures = with_levels.select("place", "digest", tokens.alias("tokens")).select(
        "place", "digest", *filters.outline()
    )
    return signatures.withColumn("number", F.monotonically_increasing_id()).filter(
        "size > 0"
    )


def _find_exact_duplicate_lines(signatures: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each line. `is_later` is false for its copies in duplicate input rows."""
    duplicate_digests = materialize(
        signatures.groupBy("digest").count().filter("count > 1")
    )
    candidates = split_by_key_membership(
        signatures.drop("prefix"), duplicate_digests, "digest"
    )[0]
    first_occurrence = F.min(F.struct("place", "number")).alias("first")
    groups = materialize(
        candidates.groupBy(*_SIGNATURE_COLUMNS).agg(
            first_occurrence, F.count("*").alias("lines")
        )
    )
    duplicates = salted_join(
        candidates, groups, _SIGNATURE_COLUMNS, "lines", "number"
    ).filter("number != first.number")
    return duplicates.selectExpr("number", "place", "place > first.place AS is_later")
