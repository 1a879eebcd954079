"""Synthetic text data for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
CONFLICTING_COLUMNS = [
    *"row doc kept digest size keeper fingerprint label score ids shared count word number others".split(),
    *"line lines place tokens removed seed context licence dice host path rule verdict tree pages _salt a.b".split(),
]


def words(num_words: int, seed: int, kinds: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(kinds)}" for _ in range(num_words)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blank text, very long text, duplicate rows, duplicate IDs and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "One  TWO\nthree"),
        (None, "a text without an id"),
        (None, None),
        (None, generate_text(30, 1)),
        (6, generate_text(30, 1)),
        (7, generate_text(40, 2)),
        (7, generate_text(40, 2)),
        (8, generate_text(20, 3)),
        (8, generate_text(20, 4)),
        (
            -9,
            "ÄÖÜ äöü İ ß \N{NO-BREAK SPACE}\N{ROCKET} 漢字 e\N{COMBINING ACUTE ACCENT} \x00 \x1c ΟΔΟΣ",
        ),
        (2**63 - 1, generate_text(70_000, 5)),
    ]


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
