"""Test the pipeline on a synthetic corpus with injected duplicate, low-quality and contaminated documents."""

import hashlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slotcast.llm import queries
from slotcast.llm.__main__ import main
from tests.llm.made_up import make_edge_case_documents, generate_text
from tests.support import assert_same_rows

CLEAN_DOCS = [(n, generate_text(150 + n % 50, n)) for n in range(100, 220)]
LOW_QUALITY_DOCS = [
    (n, generate_text(60, n).replace(" ", "### ")) for n in range(300, 360)
]
BENCHMARK_ITEM = generate_text(20, -1)
INJECTED_DOCS = [
    (50, CLEAN_DOCS[0][1]),
    (400, CLEAN_DOCS[1][1].replace(" ", "  ", 1)),
    (401, f"{generate_text(99, 401)} {BENCHMARK_ITEM} {generate_text(99, 402)}"),
]
STAGES = [pytest.param(name, stage, id=name) for name, stage in corpus_pipeline.STAGES]


def write_corpus_inputs(
    table, input_dir, docs: list[tuple], labels: list[tuple]
) -> str:
    table(docs).write.parquet(f"{input_dir}/documents.parquet")
    table(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(
        [(1, BENCHMARK_ITEM), (2, generate_text(20, 4))], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_drops_injected_cases_and_tokenizes_clean_documents(spark, table, tmp_path):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[::2]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[::2]
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus_inputs(
            table, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS, labels
        ),
    )
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in CLEAN_DOCS
    ]
    expected = [
        (doc_id, ids, hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        result_df.select("doc_id", "ids", "decoded_sha256").collect(), expected
    )


@pytest.fixture(scope="module")
def unlabelled_dir(table, tmp_path_factory) -> str:
    return write_corpus_inputs(table, tmp_path_factory.mktemp("unlabelled"), [], [])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, unlabelled_dir, table, name, stage
):
    dropped_ids_by_stage = {
        "exact_dedup": [1, None, None, 7],
        "simhash_near_dedup": [2, 3, None, None, 7],
        "benchmark_decontamination": [8],
    }
    docs_df = table(make_edge_case_documents())
    result_df = stage(docs_df.sparkSession, docs_df, unlabelled_dir)
    retained_ids = [(row.doc_id,) for row in result_df.collect()]
    assert_same_rows(
        retained_ids + [(doc_id,) for doc_id in dropped_ids_by_stage.get(name, [])],
        [doc[:1] for doc in make_edge_case_documents()],
    )
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes


def test_empty_table_passes_through_all_stages(spark, unlabelled_dir):
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []


def test_cli_writes_query_result(spark, table, tmp_path):
    main(
        [
            "benchmark_overlaps",
            write_corpus_inputs(table, tmp_path, INJECTED_DOCS, []),
            str(tmp_path / "result"),
        ]
    )
    assert [
        row.doc_id
        for row in spark.read.parquet(str(tmp_path / "result"))
        .filter("contaminated")
        .collect()
    ] == [401]
