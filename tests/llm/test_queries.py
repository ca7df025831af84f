"""Test the queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spanwise.llm import queries, queries_sql
from spanwise.llm.corpus import read_table
from spanwise.llm.pieces import default_tokenizer
from spanwise.sources.tables import create_local_dataframe
from tests.llm import test_jaccard, test_secret_ledger, test_substring_dedup
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, get_sample_data_dir
from tests.support import assert_rows, assert_same_table, rows


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    return sorted(
        rows(
            read_table(spark, get_sample_data_dir(), "documents").select(
                "doc_id", "text"
            )
        )
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(
            table, read_table(spark, get_sample_data_dir(), table).toArrow()
        )
    expected = connection.sql(
        getattr(queries_sql, query.__name__.upper())
    ).to_arrow_table()
    assert_same_table(query(spark, get_sample_data_dir()), expected)


def test_document_secrets_match_brute_force(spark, documents):
    secrets_df = queries.document_secrets(spark, get_sample_data_dir()).drop("spans")
    expected_spans = [
        (doc_id, test_secret_ledger.brute_force_secret_spans(text))
        for doc_id, text in documents
    ]
    kinds = ("assign", "access", "hex")
    assert_rows(
        secrets_df,
        [
            (doc_id, *map(spans.count, kinds), sha256(spans.encode()))
            for doc_id, spans in expected_spans
        ],
    )


def test_repeated_substrings_match_brute_force(spark, documents):
    assert_rows(
        queries.repeated_substrings(spark, get_sample_data_dir()),
        [
            (
                doc_id,
                size,
                size - len(deduped_bytes),
                spans.count("-"),
                sha256(deduped_bytes),
            )
            for doc_id, size, spans, deduped_bytes in test_substring_dedup.brute_force_substring_dedup(
                documents, 50
            )
        ],
    )


def test_near_duplicate_groups_match_brute_force(spark, documents):
    groups_df = queries.near_copy_groups(spark, get_sample_data_dir()).drop("kept")
    assert_rows(groups_df, test_jaccard.brute_force_jaccard_clusters(documents))


def test_token_queries_match_reference_tokenizer(spark, documents):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected_stored = []
    expected_round_trips = []
    offset = 0
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected_stored.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        expected_round_trips.append(
            (doc_id, len(ids) - 1, sha256(ids[:-1]), sha256(text.encode()))
        )
        offset += len(ids)
    assert_rows(queries.stored_tokens(spark, get_sample_data_dir()), expected_stored)
    assert_rows(
        queries.token_round_trip(spark, get_sample_data_dir()), expected_round_trips
    )


def write_source_documents(spark, data_dir, documents):
    docs_df = corpus(spark, documents).selectExpr("*", "'en' AS lang")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, "what is asked in the exam")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_pipeline_stage_retains_expected_documents(spark, documents, output):
    first, second, third = [text for _, text in documents if len(text) > 2000][:3]
    input_rows = [
        (1, first),
        (2, "12345 !!!"),
        (3, first.replace(" ", "\n")),
        (4, f"{first} and a little more"),
        (5, f"{second} What is asked in the EXAM?"),
        (6, third),
        (6, third),
        (None, third),
        *EDGE_CASE_ROWS[:3],
    ]
    columns = write_source_documents(spark, output, input_rows)
    docs_df, ids_per_stage = read_table(spark, output, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, output).write.parquet(f"{output}/{name}")
        docs_df = spark.read.parquet(f"{output}/{name}")
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_per_stage == [
        [0, 1, 3, 4, 5, 6, 6],
        [1, 4, 5, 6],
        [1, 5, 6],
        [1, 6],
        [1, 6],
    ]


def test_pipeline_handles_empty_corpus(spark, output):
    write_source_documents(spark, output, [])
    assert_rows(corpus_pipeline.run(spark, output), [])
