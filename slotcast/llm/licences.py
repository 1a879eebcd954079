"""Licence detection using the Dice coefficient of word bigrams, implemented entirely in Spark SQL.

Sets of sizes a and b can reach a coefficient of t only if a / b lies between t / (2 - t) and its inverse. Templates
are therefore indexed by the sizes they can match, and passages are joined to them on size. Texts are compared
map-side, so only matches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.corpus import (
    with_column_evaluated_once,
    normalized_words,
    select_texts,
)
from slotcast.llm.licence_templates import standard_templates
from slotcast.sources.storage import create_local_dataframe

MIN_DICE = 0.8
# Templates are broadcast, so their total length is capped.
MAX_TEMPLATE_CHARS = 10_000_000

# Matches copyright statements such as "Copyright (c) 2019 Some Name", which vary between copies of a licence.
_COPYRIGHT = r"(?:Copyright|COPYRIGHT|©)[ (cC)©]{1,8}\d{4}[^.\n]{0,80}"
# Matches the line and sentence boundaries used to split text into segments.
_SEGMENT_END = r"""[\n\r。！？]|[.!?]["'’”)\]*_]*\h"""
_EPSILON = 1e-9

_OPEN_RUNS_TYPE = "array<struct<start: int, gained: boolean, bigrams: array<long>, familiar: array<long>>>"
_PASSAGES_TYPE = (
    "array<struct<start: int, stop: int, size: int, familiar: array<long>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences by matching each document's passages against (licence, text) templates.

    A passage is any run of consecutive sentences or lines, and may span paragraphs or the whole text. It is assigned
    the licence of its best-matching template if the Dice coefficient is at least `min_dice`, unless it mostly
    overlaps a better match. Ties are broken by longer template, then by licence name.

    Returns `doc_id, licence, dice, licences`: the best match and a sorted list of all detected licences. If nothing
    matches, as with null or empty text, `licence` and `dice` are null and the list is empty. There is one row per
    input row, including null and duplicate ids, and empty input gives an empty result. Other columns are ignored.
    """
    matches = match_passages(
        docs, standard_templates() if templates is None else templates, min_dice
    )
    sort_key = F.struct(
        (-F.col("dice")).alias("gap"),
        -F.col("template_size"),
        "licence",
        "start",
        "stop",
    )
    best_per_passage = matches.groupBy("row", "start", "stop").agg(
        F.min(sort_key).alias("best")
    )
    licences = F.array_distinct(
        _suppress_overlapping_matches(F.sort_array(F.collect_list("best")))["licence"]
    )
    doc_matches = best_per_passage.groupBy("row").agg(
        F.min("best").alias("best"), licences.alias("all")
    )
    return (
        select_texts(docs)
        .select("row", "doc_id")
        .join(doc_matches, "row", "left")
        .selectExpr(
            "doc_id",
            "best.licence",
            "-best.gap AS dice",
            "sort_array(coalesce(all, array())) AS licences",
        )
    )


def match_passages(
    docs: DataFrame, templates: Sequence[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Return `row, start, stop, licence, template_size, dice` for passage-template pairs scoring at least `min_dice`.

    `start` (inclusive) and `stop` (exclusive) are zero-based word offsets. A passage may be omitted if a shorter one
    within it contains all the bigrams it shares with templates, since that one scores at least as high against each.
    """
    if (
        not 0 < min_dice <= 1
        or sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"min_dice must be in (0, 1], and templates may have {MAX_TEMPLATE_CHARS} characters in all."
        )
    min_ratio = min_dice / (2 - min_dice) - _EPSILON
    template_rows = [
        (template_no, *template) for template_no, template in enumerate(templates)
    ]
    templates_df = create_local_dataframe(
        docs.sparkSession,
        template_rows,
        "template_no int, licence string, wording string",
    )
    templates_df = _with_bigrams(
        templates_df, _normalize_text(F.col("wording"))
    ).filter("size > 0")
    compatible_sizes = F.sequence(
        F.ceil(F.col("size") * min_ratio), F.floor(F.col("size") / min_ratio)
    )
    size_index = templates_df.select(
        "template_no", F.explode(compatible_sizes).alias("size")
    )
    template_bigrams = templates_df.selectExpr(
        "template_no", "licence", "bigrams AS template", "size AS template_size"
    )

    bigram_sets = [bigrams for (bigrams,) in templates_df.select("bigrams").collect()]
    passages = _find_candidate_passages(select_texts(docs), bigram_sets, min_ratio)
    candidates = passages.join(F.broadcast(size_index), "size").join(
        F.broadcast(template_bigrams), "template_no"
    )
    dice = (
        2
        * F.size(F.array_intersect("familiar", "template"))
        / (F.col("size") + F.col("template_size"))
    )
    scored = candidates.select(
        "row", "start", "stop", "licence", "template_size", dice.alias("dice")
    )
    return scored.filter(F.col("dice") >= min_dice)


def _normalize_text(text: Column) -> Column:
    return F.replace(
        F.lower(F.regexp_replace(text, _COPYRIGHT, "")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _suppress_overlapping_matches(ranked_matches: Column) -> Column:
    """Greedily select matches, best first, skipping any that overlap a selected one by over half of the longer span.

    Otherwise, part of a licence would also be reported as a similar licence that omits the remaining clauses.
    """

    def overlaps(left: Column, right: Column) -> Column:
        overlap_length = F.least(left.stop, right.stop) - F.greatest(
            left.start, right.start
        )
        return 2 * overlap_length > F.greatest(
            left.stop - left.start, right.stop - right.start
        )

    def add_unless_overlapping(selected: Column, match: Column) -> Column:
        has_overlap = F.exists(selected, lambda other: overlaps(match, other))
        return F.when(has_overlap, selected).otherwise(
            F.concat(selected, F.array(match))
        )

    return F.aggregate(
        ranked_matches, F.array(F.get(ranked_matches, 0)), add_unless_overlapping
    )


def _find_candidate_passages(
    docs: DataFrame, bigram_sets: Sequence[Sequence[int]], min_ratio: float
) -> DataFrame:
    """Return `row, start, stop, size, familiar` for passages with at least `min_ratio` of their bigrams in templates."""
    vocabulary_sql = (
        ", ".join(f"{bigram}L" for bigram in set().union(*bigram_sets)) or "NULL"
    )
    segments = F.transform(
        F.split(_normalize_text(F.col("text")), _SEGMENT_END),
        lambda segment: normalized_words(segment),
    )
    df = with_column_evaluated_once(docs, "segments", segments)
    df = with_column_evaluated_once(
        df,
        "lengths",
        F.expr("array_remove(transform(segments, words -> size(words)), 0)"),
    )
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "words", F.flatten("segments")),
        "pairs",
        _bigram_hashes(),
    )
    df = with_column_evaluated_once(
        df,
        "known",
        F.expr(f"array_distinct(filter(pairs, pair -> pair IN ({vocabulary_sql})))"),
    )
    passages = _scan_segments(
        F.col("lengths"),
        F.col("pairs"),
        F.col("known"),
        max(map(len, bigram_sets), default=0),
        min_ratio,
    )
    return df.filter("size(known) > 0").select("row", F.inline(passages))


def _scan_segments(
    lengths: Column,
    doc_bigrams: Column,
    known_bigrams: Column,
    max_template_size: int,
    min_ratio: float,
) -> Column:
    """Collect candidate passages in a single pass over a document's segment `lengths`.

    `known_bigrams` is the subset of `doc_bigrams` found in templates. A run opens at each segment where a known bigram
    starts. It is extended until it has too many unknown bigrams to match even a template of `max_template_size`, so
    pruning it loses no matches.
    """
    max_unknown = F.least(F.size(known_bigrams), F.lit(max_template_size)) * (
        1 / min_ratio - 1
    )
    empty_runs = F.array().cast(_OPEN_RUNS_TYPE)

    def build_state(word_offset: Column, runs: Column, passages: Column) -> Column:
        return F.struct(
            word_offset.alias("read"), runs.alias("runs"), passages.alias("found")
        )

    def extend_run(
        start: Column, bigrams: Column, matched_bigrams: Column, segment_bigrams: Column
    ) -> Column:
        newly_matched = F.array_except(
            F.array_intersect(segment_bigrams, known_bigrams), matched_bigrams
        )
        return F.struct(
            start.alias("start"),
            (F.size(newly_matched) > 0).alias("gained"),
            F.array_union(bigrams, segment_bigrams).alias("bigrams"),
            F.concat(matched_bigrams, newly_matched).alias("familiar"),
        )

    def emit_passages(state: Column) -> Column:
        candidates = F.filter(
            state.runs,
            lambda run: run.gained
            & (F.size(run.familiar) >= F.size(run.bigrams) * min_ratio),
        )
        passages = F.transform(
            candidates,
            lambda run: F.struct(
                run.start, state.read, F.size(run.bigrams), run.familiar
            ),
        )
        return F.when(
            F.size(candidates) > 0,
            F.concat(state.found, F.array(passages.cast(_PASSAGES_TYPE))),
        ).otherwise(state.found)

    def process_segment(state: Column, length: Column) -> Column:
        # Open runs are nested, so equal size means equal bigrams. Deduplicating bounds their number in repetitive text.
        distinct_runs = F.filter(
            state.runs,
            lambda run, k: ~F.size(run.bigrams).eqNullSafe(
                F.size(F.get(state.runs, k + 1).bigrams)
            ),
        )
        segment_bigrams = F.slice(doc_bigrams, state.read, length)
        runs = F.transform(
            distinct_runs,
            lambda run: extend_run(
                run.start, run.bigrams, run.familiar, segment_bigrams
            ),
        )
        empty_bigrams = F.array().cast("array<long>")
        new_run = extend_run(
            state.read,
            empty_bigrams,
            empty_bigrams,
            F.slice(doc_bigrams, state.read + 1, length - 1),
        )
        starts_run = F.arrays_overlap(
            F.slice(doc_bigrams, state.read + 1, length), known_bigrams
        )
        runs = F.concat(
            runs, F.when(starts_run, F.array(new_run)).otherwise(empty_runs)
        )
        open_runs = F.filter(
            runs, lambda run: F.size(run.bigrams) - F.size(run.familiar) <= max_unknown
        )
        return build_state(state.read + length, open_runs, emit_passages(state))

    initial_state = build_state(
        F.lit(0), empty_runs, F.array().cast(f"array<{_PASSAGES_TYPE}>")
    )
    return F.flatten(
        F.aggregate(lengths, initial_state, process_segment, emit_passages)
    )


def _with_bigrams(df: DataFrame, text: Column) -> DataFrame:
    """Add the text's distinct word bigram hashes as `bigrams` and their count as `size`."""
    with_words = with_column_evaluated_once(df, "words", normalized_words(text))
    return with_column_evaluated_once(
        with_words, "bigrams", F.array_distinct(_bigram_hashes())
    ).withColumn("size", F.size("bigrams"))


def _bigram_hashes() -> Column:
    return F.expr(
        "transform(slice(words, 2, size(words)), (word, k) -> xxhash64(words[k], word))"
    )
