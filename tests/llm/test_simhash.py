"""Test SimHash grouping against a bitwise reference implementation and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from slotcast.llm import queries, simhash
from slotcast.llm.components import connected_components
from slotcast.llm.golay import GolayKeys
from slotcast.sources.storage import create_local_dataframe
from tests.llm.made_up import make_edge_case_documents, read_sample_rows, words
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def group_by_brute_force(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def compute_expected_groups(docs: list[tuple]) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    fingerprints = [reference_simhash(text) for _, text in docs]
    return [
        (doc[0], fingerprint, docs[root_index][0])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, group_by_brute_force(fingerprints)
        )
    ]


@pytest.mark.parametrize("fingerprint", [0, -1, 0x5DEECE66D1234567])
def test_keys_collide_within_hamming_distance_four(fingerprint):
    golay = GolayKeys()
    original = np.array([fingerprint])
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(5)
        for bits in combinations(range(64), count)
    ]
    index_keys, probe_keys = golay.keys(original)
    for batch in np.array_split(np.array(error_masks, np.uint64).view(np.int64), 40):
        other_index_keys, other_probe_keys = golay.keys(original ^ batch)
        assert (
            np.isin(other_index_keys, probe_keys).any(axis=1)
            | np.isin(other_probe_keys, index_keys).any(axis=1)
        ).all()


def test_keys_of_unrelated_fingerprints_rarely_collide():
    index_keys, probe_keys = GolayKeys().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    assert np.isin(probe_keys[:10_000], index_keys[10_000:]).sum() / 10_000**2 < 2e-5


def test_sample_document_groups_match_brute_force(spark, folders):
    expected = compute_expected_groups(
        read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    )
    actual = queries.near_copies(spark, folders["sample"]).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", root_id, doc_id == root_id)
            for doc_id, fingerprint, root_id in expected
        ],
    )


def test_groups_edge_case_documents_and_many_near_duplicates(table):
    base_tokens = words(300, 9)
    docs = make_edge_case_documents() + [
        (100 + n, " ".join([*base_tokens[:n], "changed", *base_tokens[n + 1 :]]))
        for n in range(300)
    ]
    actual = simhash.find_near_duplicates(table(docs)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        compute_expected_groups(docs),
    )


@pytest.mark.parametrize("max_distance", [2, 4])
def test_tiled_buckets_preserve_components_with_few_edges(
    cluster, monkeypatch, max_distance
):
    for name, value in {
        "TILE_FILED": 64,
        "TILE_PROBING": 128,
        "CROWD_SAMPLE": 2,
    }.items():
        monkeypatch.setattr(simhash, name, value)
    rng = random.Random(4)
    fingerprints = sorted(
        {
            0x1234 << 40
            ^ sum(1 << bit for bit in rng.sample(range(30), rng.randint(1, 9)))
            for _ in range(1500)
        }
    )
    edges_df = simhash.link_fingerprints(
        create_local_dataframe(
            cluster, [(value,) for value in fingerprints], "fingerprint long"
        ),
        max_distance,
    )
    expected = [
        (value, fingerprints[root_index])
        for value, root_index in zip(
            fingerprints, group_by_brute_force(fingerprints, max_distance)
        )
    ]
    assert_same_rows(
        connected_components(edges_df).collect(),
        [pair for pair in expected if pair[0] != pair[1]],
    )
    assert edges_df.count() < 3 * len(fingerprints)


def test_handles_empty_input_and_rejects_unsupported_distance(table):
    assert simhash.find_near_duplicates(table([])).collect() == []
    with pytest.raises(ValueError, match="0 to 4"):
        simhash.link_fingerprints(table([]), 5)
