"""Test benchmark overlap detection against a brute-force comparison of all item-document alignments."""

import random
import re
from itertools import combinations

import pytest

from slotcast.llm import queries
from slotcast.llm.decontamination import OverlapConfig, find_contaminated, find_overlaps
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps_in_some_alignment(doc: list[str], item: list[str]) -> bool:
    min_matches = len(item) if len(item) < 8 else min(len(item) - 1, 11)
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + k < len(doc) and doc[offset + k] == word
            for k, word in enumerate(item)
        ]
        if item and any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item))
        ):
            return True
    return False


def test_tolerates_up_to_two_substitutions_but_not_three(table, plans):
    item = words(13, 1)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    variants = [
        " ".join("other" if k in positions else word for k, word in enumerate(item))
        for positions in edits
    ]
    docs = [
        (
            n,
            " ".join(
                [generate_text(n % 3, n), variant.upper(), generate_text(n % 5, -n)]
            ),
        )
        for n, variant in enumerate(variants)
    ]
    result_df = find_contaminated(
        table(docs), table([(7, ", ".join(item))], ITEMS_SCHEMA)
    )
    assert_same_rows(
        [row[:2] for row in result_df.collect()],
        [(n, len(positions) < 3) for n, positions in enumerate(edits)],
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result_df))


def test_short_items_match_exactly_below_eight_words_else_allow_one_substitution(table):
    items = {length: words(length, length) for length in range(1, 13)}
    edits = [
        (n, positions)
        for n in items
        for count in range(3)
        for positions in combinations(range(n), count)
    ]
    variants = [
        " ".join("other" if k in positions else word for k, word in enumerate(items[n]))
        for n, positions in edits
    ]
    docs = [
        (k, "before " * (k % 3) + variant + " after" * (k % 2))
        for k, variant in enumerate(variants)
    ]
    result_df = find_contaminated(
        table(docs),
        table([(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA),
    )
    expected = [
        (k, [n] if len(positions) <= (n >= 8) else [])
        for k, (n, positions) in enumerate(edits)
    ]
    assert_same_rows(result_df.select("doc_id", "item_ids").collect(), expected)


def test_edited_passages_match_brute_force_alignment(table):
    rng = random.Random(3)
    items = [
        words(length, length, kinds=30)
        for length in (5, 7, 8, 9, 10, 11, 12, 14, 20, 40)
    ]
    docs = []
    for doc_id in range(400):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 5]) :]
        passage = [
            word if rng.random() > 0.12 else rng.choice(["x", "", "x y"])
            for word in passage
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    words(rng.randrange(9), doc_id, 30)
                    + passage
                    + words(rng.randrange(9), -doc_id, 30)
                ),
            )
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in enumerate(items)
        if overlaps_in_some_alignment(tokenize(text), item)
    ]
    result_df = find_overlaps(
        table(docs),
        table(enumerate(map(" ".join, items)), ITEMS_SCHEMA),
        seeds_per_pass=100,
    )
    assert 80 < len(expected) < 320
    assert_same_rows(
        {(hit.row.doc_id, hit.item_id) for hit in result_df.collect()}, expected
    )


def test_edge_case_documents_and_benchmark_items(table):
    suffix = " ".join(words(70_000, 5)[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(30, 1)),
        (5, generate_text(20, 4)),
        (6, generate_text(40, 2)),
    ]
    item_ids_by_text = {
        generate_text(70_000, 5): [4],
        generate_text(30, 1): [],
        generate_text(20, 4): [5],
        generate_text(40, 2): [6],
    }
    item_ids_by_text |= {"one": [3], "One  TWO\nthree": [3]}
    actual = find_contaminated(
        table(make_edge_case_documents()), table(items, ITEMS_SCHEMA)
    ).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [
            (doc_id, text in item_ids_by_text, item_ids_by_text.get(text, []))
            for doc_id, text in make_edge_case_documents()
        ],
    )
    assert max(row.first_word_no or 0 for row in actual) == 70_000 - 12


def test_detects_sample_documents_containing_benchmark_items(spark, folders):
    items = [
        (item_id, f" {' '.join(tokenize(text))} ")
        for item_id, text in read_sample_rows(
            folders["sample"], "benchmark", "item_id", "text"
        )
    ]
    docs = [
        (doc_id, f" {' '.join(tokenize(text))} ")
        for doc_id, text in read_sample_rows(
            folders["sample"], "documents", "doc_id", "text"
        )
    ]
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = {
        (row.doc_id, item_id)
        for row in queries.benchmark_overlaps(spark, folders["sample"]).collect()
        for item_id in row.item_ids
    }
    assert exact_matches
    assert exact_matches <= actual
    assert all(
        overlaps_in_some_alignment(
            tokenize(dict(docs)[doc_id]), tokenize(dict(items)[item_id])
        )
        for doc_id, item_id in actual - exact_matches
    )


def test_empty_tables(table):
    assert (
        find_contaminated(
            table([]), table([(1, generate_text(20, 1))], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not find_contaminated(
            table([(1, generate_text(20, 1))]), table([], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=["######"])
