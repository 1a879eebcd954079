"""Test exact deduplication against SQL and dict-based reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import queries
from slotcast.llm.exact_dedup import (
    Batch,
    Snapshot,
    deduplicate_incremental,
    find_exact_duplicates,
)
from slotcast.llm.fuse_filter import FuseFilter
from tests.llm.made_up import make_edge_case_documents
from tests.support import assert_result_matches_sql, assert_same_rows


def reference_exact_dedup(docs: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    max_ids = {
        text: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return [
        (doc_id, max_ids[text], len(ids), doc_id == max_ids[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, count + 300_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:count], 2))
    assert fuse_filter.may_hold(keys[:count]).all()
    assert fuse_filter.may_hold(keys[count:]).sum() < 20
    assert count < 100_000 or 8 * fuse_filter.table.nbytes / count < 19


def test_sample_documents_match_reference_sql(spark, folders):
    db = duckdb.connect()
    db.read_parquet(f"{folders['sample']}/documents.parquet").create_view("documents")
    db.register("result", queries.exact_copies(spark, folders["sample"]).toArrow())
    assert_result_matches_sql(db, queries.EXACT_COPIES_SQL)


def test_edge_case_rows_and_hot_key_across_three_batches(table):
    docs = (
        make_edge_case_documents()
        + [(n, "hot" if n % 3 else f"text {n % 100}") for n in range(100, 700)]
        + [(701, "hot ")]
    )
    actual = find_exact_duplicates(table(docs), batches=3).collect()
    assert_same_rows([row[:4] for row in actual], reference_exact_dedup(docs))
    assert {row.digest for row in actual} == {
        hashlib.sha256((text or "").encode()).digest() for _, text in docs
    }


def test_resolves_hash_collisions_by_comparing_bytes(table):
    docs = [(n, f"text {n % 17}") for n in range(60)]
    result_df = find_exact_duplicates(
        table(docs),
        digest=lambda text: (F.crc32(text) % 3).cast("string").cast("binary"),
    )
    assert_same_rows(
        [row[:4] for row in result_df.collect()], reference_exact_dedup(docs)
    )


def test_deduplicates_new_batch_against_saved_snapshot(table, tmp_path):
    existing_df = table((n, f"text {n}") for n in range(200))
    new_df = table((n, f"text {n // 2}") for n in range(390, 800))
    Snapshot.seal(Batch.of(existing_df)).save(str(tmp_path))
    snapshot = Snapshot.load(existing_df, str(tmp_path))
    assert snapshot.screen(Batch.of(new_df).groups).count() == 5
    assert sorted(
        row.doc_id for row in deduplicate_incremental(new_df, [snapshot]).collect()
    ) == list(range(401, 800, 2))


def test_empty_table(table):
    assert find_exact_duplicates(table([])).collect() == []
