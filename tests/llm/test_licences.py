"""Test licence detection against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap

import pytest

from slotcast.llm import queries
from slotcast.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    LICENCE_TEXTS,
    standard_templates,
)
from slotcast.llm.licences import match_passages, scan_licences
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows


def bigrams(text: str) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:]))


def dice(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_size_filter_has_no_false_negatives(table, min_dice):
    rng = random.Random(1)
    templates = [
        (f"L{length}", generate_text(length, 0))
        for length in (2, 3, 4, 7, 10, 16, 31, 46, 90)
    ]
    docs = [
        (
            n,
            " ".join(
                words(n % 100, 0) + words(rng.choice([0, 0, 1, 3, 15, 45]), n + 1)
            ),
        )
        for n in range(400)
    ]
    scored_pairs = [
        (doc_id, name, dice(bigrams(text), bigrams(template_text)))
        for doc_id, text in docs
        for name, template_text in templates
    ]
    actual = (
        match_passages(table(docs), templates, min_dice)
        .select("row.doc_id", "licence", "dice")
        .collect()
    )
    assert_same_rows(actual, [match for match in scored_pairs if match[2] >= min_dice])


def test_every_standard_template_matches_itself(table):
    templates = standard_templates()
    actual = scan_licences(
        table(
            enumerate(" ".join(template_text.split()) for _, template_text in templates)
        )
    ).collect()
    assert_same_rows(
        actual, [(n, name, 1.0, [name]) for n, (name, _) in enumerate(templates)]
    )


def test_detects_licences_as_files_paragraphs_and_lines(table, plans):
    wrapped = {
        name: textwrap.fill(" ".join(text.split()), 70)
        for name, text in LICENCE_TEXTS.items()
    }
    cases = [
        (
            "MIT License\n\nCopyright (c) 2019 Some Name\n\n"
            + wrapped["MIT"].replace("\n", "\n\n"),
            ["MIT"],
        ),
        (
            f"{generate_text(300, 1)}\n\n{textwrap.indent(wrapped['BSD-3-Clause'], ' * ')}\n\n{generate_text(300, 2)}",
            ["BSD-3-Clause"],
        ),
        (f"{generate_text(50_000, 3)}\nRELEASED UNDER THE MIT LICENCE", ["MIT"]),
        (
            f"Licensed under CC BY-NC 4.0.\n{generate_text(40, 4)}\n© 2020 Some Name. All rights reserved.",
            [ALL_RIGHTS_RESERVED, "CC-BY-NC-4.0"],
        ),
        ("Nobody at MIT has a license to drive under the bridge.", []),
    ]
    result_df = scan_licences(
        table(
            [(100 + n, text) for n, (text, _) in enumerate(cases)]
            + make_edge_case_documents()
        )
    )
    expected = [(100 + n, names) for n, (_, names) in enumerate(cases)] + [
        (doc_id, []) for doc_id, _ in make_edge_case_documents()
    ]
    rows = result_df.collect()
    assert_same_rows([(row.doc_id, row.licences) for row in rows], expected)
    assert all(
        row.licence in row.licences if row.licences else row.licence is row.dice is None
        for row in rows
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result_df))


def test_detects_licences_across_paragraphs_and_within_lines(table):
    def format_paragraphs(name: str, start_pattern: str) -> str:
        paragraphs = re.split(
            f" (?={start_pattern})", " ".join(LICENCE_TEXTS[name].split())
        )
        return "\n\n".join(textwrap.fill(paragraph, 70) for paragraph in paragraphs)

    mit = format_paragraphs("MIT", "The above|The software is")
    bsd2, bsd3 = (
        format_paragraphs(f"BSD-{n}-Clause", r"\d\.|This software is") for n in (2, 3)
    )
    cases = [
        (f"\n\n{mit}\n\n", ["MIT"]),
        (f"\n{textwrap.indent(bsd2, '# ', lambda _: True)}\n", ["BSD-2-Clause"]),
        (f"\n\n{bsd3}\n\n", ["BSD-3-Clause"]),
        (
            f"\nAll rights reserved.\n{bsd3}\n{mit}\n{bsd2}\n",
            [ALL_RIGHTS_RESERVED, "BSD-2-Clause", "BSD-3-Clause", "MIT"],
        ),
        (". Licensed under CC BY-NC 4.0. ", ["CC-BY-NC-4.0"]),
        ("\nAll rights reserved.\n" * 2000, [ALL_RIGHTS_RESERVED]),
    ]
    docs = [
        (n, generate_text(400, n) + text + generate_text(400, -n))
        for n, (text, _) in enumerate(cases)
    ]
    actual = scan_licences(table(docs)).select("doc_id", "dice", "licences").collect()
    assert mit.count("\n\n") == 2
    assert_same_rows(actual, [(n, 1.0, names) for n, (_, names) in enumerate(cases)])


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_best_passage_scores_match_brute_force_span_search(table, min_dice):
    rng = random.Random(2)
    templates = [
        (f"L{length}", " ".join(words(length, length, 40)))
        for length in (2, 3, 6, 12, 30)
    ]
    docs, expected, actual = [], {}, {}
    for doc_id in range(150):
        template_words = " ".join(
            template_text for _, template_text in rng.choices(templates, k=2)
        ).split()
        edited_words = [
            word if rng.random() > 0.08 else rng.choice(["x", "y\n" * 9 + word])
            for word in template_words
        ]
        delimited_words = [
            word + rng.choice([" "] * 5 + ["\n", "\n\n", ". "])
            for word in words(9, doc_id) + edited_words + words(9, -doc_id)
        ]
        docs.append((doc_id, "".join(delimited_words)))
        segments = re.split(r"\n+|\. ", docs[-1][1])
        spans = [
            bigrams(" ".join(segments[start:stop]))
            for stop in range(len(segments) + 1)
            for start in range(stop)
        ]
        for name, template_text in templates:
            template_bigrams = bigrams(template_text)
            if (
                best_score := max(dice(span, template_bigrams) for span in spans)
            ) >= min_dice:
                expected[doc_id, name] = best_score
    for match in match_passages(table(docs), templates, min_dice).collect():
        key = match.row.doc_id, match.licence
        actual[key] = max(actual.get(key, 0), match.dice)
    assert expected
    assert actual == expected


def test_breaks_ties_by_licence_name(table):
    result_df = scan_licences(
        table([(1, "free for all")]),
        [("B", "free for all"), ("A", "Free, for all!"), ("C", None)],
    )
    assert_same_rows(result_df.collect(), [(1, "A", 1.0, ["A"])])


def test_sample_documents_match_brute_force_line_search(spark, folders):
    templates = [
        (name, bigrams(template_text)) for name, template_text in standard_templates()
    ]

    def detect_licences(text: str) -> list[str]:
        lines = map(bigrams, text.split("\n"))
        best_matches = [
            max((dice(line, template), name) for name, template in templates)
            for line in lines
        ]
        return sorted({name for score, name in best_matches if score >= 0.8})

    expected = [
        (doc_id, detect_licences(text))
        for doc_id, text in read_sample_rows(
            folders["sample"], "documents", "doc_id", "text"
        )
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        queries.licence_matches(spark, folders["sample"])
        .select("doc_id", "licences")
        .collect(),
        expected,
    )


def test_empty_table_and_no_templates(table):
    assert scan_licences(table([])).collect() == []
    assert (
        scan_licences(table([(1, "All rights reserved.")]), []).first().licences == []
    )
