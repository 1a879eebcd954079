"""Tests for history cleaning, revision tracking and generic table preprocessing."""

import json
import math
from datetime import date, datetime

import pytest

from slotcast.operators.cleaning import STATUSES
from slotcast.operators.preprocessing import Preprocessor
from slotcast.plans import quality, upkeep
from slotcast.sources.storage import reads_from, create_local_dataframe
from slotcast.sources.tables import Tables, with_paths
from tests import made_up
from tests.support import (
    assert_result_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_part_files,
    write_tables,
)

DAY = date(2020, 10, 2)


def test_cleaning_accounts_for_every_row_and_writes_readable_history(spark, tmp_path):
    # Synthetic, deliberately invalid rows.
    cases = [
        ("K1", 1, 5, "kept"),
        ("K1", 1, 5, "copy"),
        ("k\N{IDEOGRAPHIC SPACE}1", 1, 5, "copy"),
    ]
    cases += [
        ("\N{FULLWIDTH LATIN SMALL LETTER K}1", 2, 0, "kept"),
        ("K1", 2, -1, "bad_amount"),
        ("K-1", 2, 7, "kept"),
    ]
    cases += [
        ("K1", 3, 1, "conflict"),
        ("K1", 3, 1, "conflict"),
        ("K1 ", 3, 2, "conflict"),
    ]
    cases += [(None, 0, 1, "null_key"), ("K1", 49, None, "bad_slot")]
    history = [(DAY, post, "", slot, amount) for post, slot, amount, _ in cases]
    data_dir = write_tables(tmp_path / "in", volume_history=history)
    output_dir = tmp_path / "out"
    for _ in range(2):
        quality.clean_volume_history(spark, data_dir, str(output_dir))
    clean_df = Tables(
        spark, with_paths(data_dir, volume_history=output_dir / "clean_history")
    ).history
    assert_same_rows(
        clean_df.collect(),
        [(DAY, "K1", "", 1, 5), (DAY, "K1", "", 2, 0), (DAY, "K-1", "", 2, 7)],
    )
    quarantine_df = spark.read.parquet(str(output_dir / "history_quarantine")).drop(
        "work_date", "biz_type"
    )
    assert_same_rows(
        quarantine_df.collect(), [case for case in cases if case[-1] != "kept"]
    )
    expected_counts = {
        "kept": 3,
        "copy": 2,
        "conflict": 3,
        "null_key": 1,
        "bad_slot": 1,
        "bad_amount": 1,
    }
    assert (
        json.loads(read_part_files(output_dir / "cleaning_report")) == expected_counts
    )


@pytest.mark.parametrize("source", ["empty", "odd"])
def test_cleaning_report_matches_result_status_counts(spark, folders, tmp_path, source):
    validated = quality.clean_volume_history(
        spark, folders[source], str(tmp_path)
    ).toArrow()
    assert_result_matches_sql(
        connect_duckdb(folders[source], result=validated),
        quality.CLEAN_VOLUME_HISTORY_SQL,
    )
    statuses = validated["status"].to_pylist()
    assert json.loads(read_part_files(tmp_path / "cleaning_report")) == {
        name: statuses.count(name) for name in STATUSES
    }


def test_invalid_rows_keep_error_status_and_count_toward_canonical_spelling(
    spark, tmp_path
):
    # Synthetic, deliberately invalid rows.
    cases = [("k1", None, 1, "k1", "null_key")] * 3 + [
        ("K1", 1, 5, "k1", "kept"),
        ("k1", 1, 5, "k1", "copy"),
    ]
    cases += [
        ("K1", 2, 1, "k1", "conflict"),
        ("k1", 2, 2, "k1", "conflict"),
        ("K1", 2, None, "k1", "bad_amount"),
    ]
    cases += [("B", 1, -1, "B", "bad_amount")] * 2 + [
        ("B", 1, 5, "B", "kept"),
        ("B", 1, 5, "B", "copy"),
    ]
    cases += [(None, 1, 5, None, "null_key")] * 2 + [("B", 65, 5, "B", "bad_slot")] * 2
    data_dir = write_tables(
        tmp_path,
        volume_history=[(DAY, post, "", slot, n) for post, slot, n, *_ in cases],
    )
    assert_same_rows(
        quality.clean_volume_history(spark, data_dir)
        .drop("work_date", "biz_type")
        .collect(),
        cases,
    )


def test_clean_history_can_be_cleaned_again_in_place(spark, tmp_path):
    history = [(DAY, "A", "A1", slot, 5) for slot in (1, 2)]
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in", volume_history=[*history, history[0]])
    quality.clean_volume_history(spark, data_dir, str(output_dir))
    (tmp_path / "link").symlink_to(output_dir / "clean_history")
    clean_inputs = with_paths(data_dir, volume_history=tmp_path / "link")
    validated_df = quality.clean_volume_history(spark, clean_inputs, str(output_dir))
    assert_same_rows(validated_df.collect(), [(*row, "A", "kept") for row in history])
    assert_same_rows(Tables(spark, clean_inputs).history.collect(), history)
    assert not reads_from(
        Tables(spark, clean_inputs).history, str(output_dir / "history_quarantine")
    )
    assert not reads_from(
        Tables(spark, data_dir).history, str(output_dir / "clean_history")
    )


def test_late_and_replayed_revisions_match_single_merge(spark, folders, tmp_path):
    tables = made_up.make_edge_case_tables()
    history = tables["volume_history"]
    updates = tables["volume_updates"]
    batch_dirs = [
        write_tables(
            tmp_path / str(n), volume_history=history, volume_updates=updates[n::2]
        )
        for n in (0, 1)
    ]
    for data_dir in [*batch_dirs, batch_dirs[0]]:
        versions_df = upkeep.volume_revision_history(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_result_matches_sql(
        connect_duckdb(folders["odd"], result=versions_df.toArrow()),
        upkeep.VOLUME_REVISION_HISTORY_SQL,
    )


def test_edge_case_updates_give_same_versions_in_initial_and_incremental_loads(
    spark, tmp_path
):
    # Synthetic, deliberately invalid rows.
    noon = datetime(2020, 10, 3, 12)
    evening = datetime(2020, 10, 3, 18)
    history = [
        (DAY, "A", "", slot, amount)
        for slot, amount in [(-1, None), (1, 2), (1, 2), (2, 5), (3, 6), (None, 1)]
    ]
    updates = [
        (1, evening, -1, 7, None),
        (1, evening, -1, 7, None),
        (2, noon, -1, None, True),
        (3, noon, 4, None, False),
    ]
    updates += [
        (4, None, 2, 8, False),
        (None, noon, 2, 9, False),
        (3, evening, 1, 3, False),
        (5, noon, None, 1, False),
    ]
    updates = [(update_id, ts, DAY, "A", "", *rest) for update_id, ts, *rest in updates]
    unrevised_dir = write_tables(tmp_path / "unrevised", volume_history=history)
    revised_dir = write_tables(
        tmp_path / "revised", volume_history=history, volume_updates=updates
    )
    expected = [
        (-1, 0, None, 0, None, noon),
        (-1, 1, 2, None, noon, evening),
        (-1, 2, 1, 7, evening, None),
    ]
    expected += [
        (1, 0, None, 4, None, evening),
        (1, 1, 3, 3, evening, None),
        (3, 0, None, 6, None, None),
    ]
    expected += [
        (2, 0, None, 5, None, None),
        (2, 1, 4, 8, None, noon),
        (2, 2, None, 9, noon, None),
    ]
    expected += [(4, 1, 3, 0, noon, None)]
    assert (
        upkeep.volume_revision_history(
            spark, unrevised_dir, str(tmp_path / "after")
        ).count()
        == 4
    )
    for output_name in ["with", "after"]:
        versions_df = upkeep.volume_revision_history(
            spark, revised_dir, str(tmp_path / output_name)
        )
        assert_same_rows(
            versions_df.collect(), [(DAY, "A", "", *version) for version in expected]
        )


def test_known_at_returns_point_in_time_snapshot(spark, tmp_path):
    noon = datetime(2020, 10, 3, 12)
    evening = datetime(2020, 10, 3, 18)
    updates = [
        (noon, 1, 8, False),
        (noon, 1, 9, None),
        (evening, 1, 3, False),
        (noon, 2, 4, True),
        (evening, 3, 1, True),
    ]
    data_dir = write_tables(
        tmp_path,
        volume_history=[(DAY, "A", "A1", slot, 5) for slot in (1, 2, 3)],
        volume_updates=[
            (update_id, ts, DAY, "A", "A1", *rest)
            for update_id, (ts, *rest) in enumerate(updates)
        ],
    )
    snapshot_df = upkeep.volume_revision_history(spark, data_dir, known_at=noon)
    assert_same_rows(
        snapshot_df.collect(), [(DAY, "A", "A1", 1, 9), (DAY, "A", "A1", 3, 5)]
    )


def test_preprocessor_assigns_named_one_hot_index_to_each_category(spark, tmp_path):
    schema = "post string, `unit.price` double, day date, `sales team` string"
    train_rows = [
        ("B", 1.0, DAY, "x"),
        ("A", 3.0, DAY, ""),
        ("C", 5.0, None, None),
        ("A", math.nan, DAY, "x"),
    ]
    Preprocessor.fit(create_local_dataframe(spark, train_rows, schema)).save(
        str(tmp_path)
    )
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    feature_names = ["post_A", "post_B", "post_C", "sales team_", "sales team_x"]
    assert_same_rows(
        preprocessor.vocabulary.select("position", "name").collect(),
        enumerate(feature_names, 1),
    )
    vectors = preprocessor.transform(
        create_local_dataframe(spark, [*train_rows, ("new", 7.0, DAY, "")], schema)
    ).collect()
    expected = [
        ([-1.0], [2, 5]),
        ([0.0], [1, 4]),
        ([1.0], [3]),
        ([0.0], [1, 5]),
        ([2.0], [4]),
    ]
    assert_same_rows(
        [row[-3:] for row in vectors], [(*vector, 6) for vector in expected]
    )


def test_table_without_features_gets_empty_vectors(spark):
    df = create_local_dataframe(spark, [(DAY,)], "day date")
    assert_same_rows(Preprocessor.fit(df).transform(df).collect(), [(DAY, [], [], 0)])
