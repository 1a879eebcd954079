"""Tests for CSV I/O, text file ingestion, input directories and the upsert table."""

import math
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.plans import features
from slotcast.sources import schemas
from slotcast.sources.csv_files import CRLF, LF, read_csv, store_csv, write_csv
from slotcast.sources.storage import (
    exists,
    resolve_output_dir,
    scratch_scope,
    get_shared_dir,
    create_local_dataframe,
    stage,
)
from slotcast.sources.tables import SchemaError, Tables
from slotcast.sources.text_files import read_lines
from slotcast.sources.upsert_table import UpsertTable
from tests import made_up
from tests.support import (
    assert_result_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_part_files,
)


@pytest.mark.parametrize("line_end", [LF, CRLF])
def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path, line_end):
    post_ids = [
        *made_up.EDGE_CASE_POST_IDS,
        None,
        " lead",
        "back\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "#note",
        '""',
    ]
    amounts = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, -3.0]
    rows = [
        (date(1000, 1, 2), post_id, 1, amount)
        for post_id in post_ids
        for amount in amounts
    ]
    df = create_local_dataframe(spark, rows, schemas.SLOT_PREDICTIONS)
    assert_same_rows(store_csv(df, str(tmp_path / "out"), line_end).collect(), rows)


def test_blank_crlf_template_is_written_with_unpadded_dates_and_lf(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"date,post_id,amount\r\n2030/01/2,A,\r\n")
    template_df = read_csv(spark, str(tmp_path / "in.csv"), schemas.DAY_TEMPLATE)
    assert_same_rows(template_df.collect(), [(date(2030, 1, 2), "A", None)])
    write_csv(template_df, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == "date,post_id,amount\n2030/1/2,A,\n"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("DAY,WKD_TYP_CD\n2020/1/2,WN\n", "header does not conform"),
        ("ORIG_DT,WKD_TYP_CD\n2020/2/30,WN\n", "MALFORMED"),
    ],
)
def test_invalid_csv_header_or_value_raises(spark, tmp_path, text, complaint):
    (tmp_path / "work_calendar.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        Tables(spark, str(tmp_path)).calendar.collect()


def test_jobs_accept_csv_input_directory(spark, folders, tmp_path):
    table_names = ["volume_history", "work_calendar", "slot_template"]
    for name in table_names:
        write_csv(
            Tables(spark, folders["sample"]).read(name),
            str(tmp_path / f"{name}.csv"),
            CRLF,
        )
    Tables(spark, str(tmp_path)).check(*table_names)
    result_df = features.trend_features(spark, str(tmp_path))
    assert_result_matches_sql(
        connect_duckdb(folders["sample"], result=result_df.toArrow()),
        features.TREND_FEATURES_SQL,
    )


def test_schema_validation_reports_all_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"work_date": ["2020/1/1"], "amount": [1]}),
        tmp_path / "day_template.parquet",
    )
    (tmp_path / "work_calendar.csv").write_text("DAY,CODE\n")
    with pytest.raises(SchemaError) as exc_info:
        Tables(spark, str(tmp_path)).check(
            "day_template", "work_calendar", "slot_template"
        )
    for message in [
        "should be date but is string",
        "post_id should be string but is missing",
        "DAY,CODE",
        "not found",
    ]:
        assert message in str(exc_info.value)


def test_lines_are_numbered_across_input_splits(spark, tmp_path):
    files = {
        "big file+1%.csv": [f"line {n}\r" * (n % 3) for n in range(3000)],
        "small.csv": ["only", "", "three"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(session, str(tmp_path)).collect(), expected)


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = stage(spark.range(1))
    with scratch_scope(spark):
        inner_df = stage(spark.range(1))
    assert [exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_must_be_configured_on_a_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


class TestUpsertTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return UpsertTable(
            spark,
            str(tmp_path / "table"),
            StructType.fromDDL("key string, value int"),
            ["key"],
        )

    @staticmethod
    def upsert(table, values: dict) -> None:
        table.upsert(
            create_local_dataframe(table.spark, list(values.items()), table.schema)
        )

    def test_read_returns_latest_row_per_key(self, table):
        assert table.read().collect() == []
        for values in [{"a": 1, "b": 1, None: 1}, {"b": 2, "c": 2}, {"b": 3, None: 3}]:
            self.upsert(table, values)
        assert_same_rows(
            table.read().collect(), {"a": 1, "b": 3, "c": 2, None: 3}.items()
        )

    def test_compaction_preserves_rows_and_avoids_merge_on_read(self, table):
        for values in [{"a": 1, "b": 1}, {"b": 2}]:
            self.upsert(table, values)
        snapshot_df = table.read()
        table.compact()
        assert not any("/changes/" in file for file in table.read().inputFiles())
        self.upsert(table, {"a": 5})
        assert_same_rows(table.read().collect(), [("a", 5), ("b", 2)])
        assert_same_rows(snapshot_df.collect(), [("a", 1), ("b", 2)])

    def test_repeated_upserts_trigger_compaction(self, table):
        for value in range(6):
            self.upsert(table, {"a": value})
        assert len(table.read().inputFiles()) == 2
        assert_same_rows(table.read().collect(), [("a", 5)])

    def test_uncommitted_write_is_ignored_and_can_be_retried(self, table, tmp_path):
        self.upsert(table, {"a": 1})
        with pytest.raises(Exception, match="stopped"):
            table.replace(
                table.read().withColumn("value", F.raise_error("stopped").cast("int"))
            )
        uncommitted_dir = tmp_path / "table" / "changes" / "version=2" / "filed_month=0"
        uncommitted_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"key": ["a"], "value": pa.array([9], pa.int32())}),
            uncommitted_dir / "part-0.parquet",
        )
        assert_same_rows(table.read().collect(), [("a", 1)])
        self.upsert(table, {"b": 2})
        assert_same_rows(table.read().collect(), [("a", 1), ("b", 2)])

    def test_upsert_does_not_shuffle_or_rewrite_other_month_partitions(
        self, spark, tmp_path, capsys
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        table = UpsertTable(
            session, str(tmp_path), schemas.DAY_TEMPLATE, ["work_date", "post_id"]
        )
        october_key = (date(2020, 10, 5), "A")
        november_key = (date(2020, 11, 5), "A")
        table.replace(
            create_local_dataframe(
                session, [(*october_key, 1), (*november_key, 1)], table.schema
            )
        )
        for amount in range(2, 7):
            table.upsert(
                create_local_dataframe(session, [(*november_key, amount)], table.schema)
            )
        assert_same_rows(
            table.read().collect(), [(*october_key, 1), (*november_key, 6)]
        )
        assert [path.name for path in tmp_path.glob("compacted/*/filed_month=*")] == [
            "filed_month=202011"
        ]
        assert len(list(tmp_path.rglob("filed_month=202010"))) == 1
        table.read().explain()
        passthrough_plan, _, merge_plan = capsys.readouterr().out.partition("Join")
        assert "filed_month=202010" in passthrough_plan
        assert "Exchange" not in passthrough_plan
        assert "filed_month=202010" not in merge_plan
