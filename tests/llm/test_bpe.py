"""Test chunked BPE encoding against tokenizing each text without chunking."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm import bpe, chunking, queries
from slotcast.llm.codec import Codec
from tests.llm.made_up import make_edge_case_documents, generate_text, read_sample_rows
from tests.support import assert_same_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_CHARS = [
    *"   \n\t'sSΣσİé1.,!<|>^漢\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}\N{ROCKET}\x85\x1c"
]
EDGE_CASE_CHARS += [" the", "'ll", "ing", "<|endoftext|>"]


def get_tokenizer_path(filename: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


def encode_unchunked(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[*TOKENIZER_FILES, "merges across words"])
def codec(request) -> Codec:
    tokenizer_json = Tokenizer.from_file(
        get_tokenizer_path(
            request.param if request.param in TOKENIZER_FILES else TOKENIZER_FILES[1]
        )
    ).to_str()
    if request.param not in TOKENIZER_FILES:
        tokenizer_json = tokenizer_json.replace('"use_regex":true', '"use_regex":false')
    return Codec(tokenizer_json)


def test_chunks_are_character_aligned_and_stable_after_insertion():
    text = generate_text(6000, 1).replace("7", "漢")
    original, shifted, repetitive, empty = chunking.chunk_texts(
        pa.array([text, f"new start {text}", "漢" * 40_000, ""])
    )
    assert "".join(chunk.decode() for chunk in original) == text
    assert "".join(chunk.decode() for chunk in repetitive) == "漢" * 40_000
    assert len(original) > 15
    assert len(set(original) - set(shifted)) == 1
    assert (
        max(map(len, repetitive))
        < chunking.MAX_CHUNK_BYTES + chunking.MIN_CHUNK_BYTES + 4
    )
    assert empty == []


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.integers(), st.lists(st.integers(1, 150), max_size=6))
def test_join_matches_unchunked_encoding_for_arbitrary_boundaries(codec, seed, lengths):
    rng = random.Random(seed)
    characters = iter("".join(rng.choices(EDGE_CASE_CHARS, k=sum(lengths))))
    chunks = [
        "".join(next(characters) for _ in range(length)).encode() for length in lengths
    ]
    (ids,) = codec.unpack(codec.join([chunks], [codec.encode(chunks)])).to_pylist()
    assert ids == encode_unchunked(codec.tokenizer, b"".join(chunks).decode())


def test_boundary_repair_reencodes_small_fraction_of_text(codec, monkeypatch):
    text = generate_text(5000, 2).translate(str.maketrans("0123456789", "etaoinshrd"))
    chunked = chunking.chunk_texts(pa.array([text]))
    reencoded = []
    encode = codec.encode
    encoded = [encode(chunked[0])]
    monkeypatch.setattr(
        codec, "encode", lambda texts: reencoded.extend(texts) or encode(texts)
    )
    (joined,) = codec.join(chunked, encoded)
    assert joined == encode([text.encode()])[0] != b"".join(encoded[0])
    assert sum(map(len, reencoded)) < len(text) / 5


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trips_edge_case_and_overlapping_texts(cluster, table, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    codec = bpe.load_codec(cluster, f"file://{get_tokenizer_path(name)}")
    edge_case_text = "".join(random.Random(1).choices(EDGE_CASE_CHARS, k=9000))
    docs = (
        make_edge_case_documents()
        + [
            (n, generate_text(n, n) + edge_case_text + generate_text(900, 0))
            for n in range(100, 140)
        ]
        + [(99, "x" * 50_000)]
    )
    encoded_df = bpe.encode(table(docs), codec)
    expected = [(doc_id, encode_unchunked(tokenizer, text)) for doc_id, text in docs]
    assert_same_rows(encoded_df.collect(), expected)
    assert_same_rows(
        bpe.decode(encoded_df, codec).collect(),
        [(doc_id, tokenizer.decode(ids, False)) for doc_id, ids in expected],
    )


def test_shared_chunks_are_encoded_once_and_their_ids_reused(
    cluster, table, monkeypatch
):
    """Replace a shared chunk's stored token IDs with a sentinel and check that it appears in every duplicate."""
    codec = bpe.load_codec(cluster, get_tokenizer_path(TOKENIZER_FILES[0]))
    encode_shared = bpe.encode_shared_chunks
    use_counts = []

    def encode_with_sentinel(*args):
        shared_df = encode_shared(*args)
        use_counts.extend(row.uses for row in shared_df.collect())
        return shared_df.selectExpr("digest", "uses", "X'0700' AS ids")

    monkeypatch.setattr(bpe, "encode_shared_chunks", encode_with_sentinel)
    actual = dict(
        bpe.encode(
            table([(n, "the same text") for n in range(50)] + [(50, "a")]), codec
        ).collect()
    )
    assert use_counts == [50]
    assert actual == {n: [7] for n in range(50)} | {50: [320]}


def test_sample_digests(spark, folders):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    expected = []
    for doc_id, text in read_sample_rows(
        folders["sample"], "documents", "doc_id", "text"
    ):
        ids = encode_unchunked(tokenizer, text)
        payloads = [
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        ]
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(
        queries.token_digests(spark, folders["sample"]).collect(), expected
    )


def test_empty_table_and_invalid_token_ids(cluster, table):
    codec = bpe.load_codec(cluster, get_tokenizer_path(TOKENIZER_FILES[0]))
    assert bpe.encode(table([]), codec).collect() == []
    invalid_ids_df = table(
        [(1, None), (2, []), (3, [320, None, -1, 10**6, 320])],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(
        bpe.decode(invalid_ids_df, codec).collect(),
        [(1, ""), (2, ""), (3, "a</w> a</w>")],
    )
