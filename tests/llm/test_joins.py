"""Test salted joins, joins that avoid shuffling most rows, and connected components."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import components, joins
from slotcast.llm.corpus import select_texts
from slotcast.sources.storage import create_local_dataframe
from tests.support import assert_same_rows


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    skewed_df = cluster.range(9000).selectExpr("id", "if(id < 8000, -1, id) AS key")
    joined_df = joins.salted_join(
        skewed_df,
        joins.materialize(skewed_df.groupBy("key").count()),
        ["key"],
        "count",
        "id",
    )
    assert_same_rows(
        joined_df.collect(),
        [(-1, n, 8000) if n < 8000 else (n, n, 1) for n in range(9000)],
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6000
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_KEYS, 1])
def test_results_match_with_and_without_broadcast(cluster, table, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    lookup_df = create_local_dataframe(
        cluster, [(1, "x"), (3, "y"), (9, "z")], "id long, extra string"
    )
    assert_same_rows(
        joins.attach(cluster.range(4), lookup_df, "id").collect(),
        [(0, None), (1, "x"), (2, None), (3, "y")],
    )
    assert joins.split_by_key_membership(cluster.range(4), lookup_df, "id")[
        0
    ].count() == (2 if limit > 1 else 4)

    docs_df = table([(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (2, None)])
    keep_flags_df = select_texts(docs_df).select(
        "row", (F.col("text") != "b").alias("kept")
    )
    for deduplicate, expected_copies in [(False, 2), (True, 1)]:
        filtered_df = joins.filter_by_verdicts(docs_df, keep_flags_df, deduplicate)
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(
            [row[:2] for row in filtered_df.collect()],
            [(1, "a")] * expected_copies + [(None, "c"), (2, None)],
        )


def test_top_by_count_respects_row_limit(cluster):
    counts_df = cluster.range(1, 1001).selectExpr("id", "1000 div id AS count")
    top_ids = sorted(
        row.id for row in joins.top_by_count(counts_df, "count", 100).collect()
    )
    assert 80 < len(top_ids) <= 100
    assert top_ids == list(range(1, len(top_ids) + 1))


def test_long_path_and_large_star_are_each_one_component(cluster):
    path = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (2**63 - 1, -(2**63)),
    ]
    edges_df = create_local_dataframe(
        cluster, [sorted(edge, reverse=True) for edge in edges], components.LINKS
    )
    expected = [(node, min(path)) for node in sorted(path)[1:]] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert_same_rows(
        components.connected_components(edges_df).collect(), [*expected, edges[-1]]
    )


def test_edge_contraction_preserves_connectivity_under_memory_limit(monkeypatch):
    edges = np.random.default_rng(2).integers(0, 3000, (2, 2000))
    (expected,) = components.contract_edges([edges])
    with monkeypatch.context() as patch:
        patch.setattr(components, "LINKS_IN_MEMORY", 100)
        batches = list(components.contract_edges(np.hsplit(edges, 50)))
    assert len(batches) > 5
    assert list(
        components.contract_edges(np.array(batch.columns) for batch in batches)
    ) == [expected]
