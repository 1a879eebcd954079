"""Fixtures for small test corpora and a Spark session that plans queries as it would at scale."""

import pytest

from slotcast.sources import storage
from tests.llm.made_up import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so groups are spread across tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def table(cluster):
    """Return a DataFrame factory that adds columns whose names collide with operator internal and output columns."""

    def make_df(rows, schema: str = DOCUMENTS_SCHEMA):
        df = storage.create_local_dataframe(cluster, list(rows), schema).coalesce(2)
        return df.selectExpr(
            "*",
            *(
                f"'other' AS `{name}`"
                for name in CONFLICTING_COLUMNS
                if name not in df.columns
            ),
        )

    return make_df


@pytest.fixture
def plans(cluster, monkeypatch, capsys):
    """Capture the query plans of tables stored during a test. Call it with a DataFrame to add its plan and get all."""
    captured_plans, original_store = [], storage.store

    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        captured_plans.append(capsys.readouterr().out)
        return "".join(captured_plans)

    def explain_and_store(rows, *args):
        if rows.sparkSession is cluster:
            capture_plan(rows)
        return original_store(rows, *args)

    monkeypatch.setattr(storage, "store", explain_and_store)
    return capture_plan
