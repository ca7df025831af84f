"""Test the perfect hash, and check exact deduplication against a brute-force reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, sha2, unhex

from spanwise.llm import exact_dedup
from spanwise.llm.exact_dedup import (
    SHARD_DIGESTS,
    build_index,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from spanwise.llm.perfect_hash import PerfectHash
from spanwise.settings import MAX_BROADCAST_BYTES
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tests.support import assert_rows, configured, last_if_null

_SEPARATORS = [" ", "  ", "\t", "\r\n", " \x0b\x0c ", " ", ""]
ROWS = [
    (n, f"text{_SEPARATORS[n % 7]}{n * n % 23}{_SEPARATORS[n % 5] * (n % 2)}")
    for n in range(150)
]


@pytest.mark.parametrize("count", [0, 1, 2, 33, 5000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count + 100, 4), np.uint64)
    perfect_hash = PerfectHash.of(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert all(
        -1 <= slot < max(count, 0) or slot == -1
        for slot in perfect_hash.slots(keys[count:])
    )
    assert sum(perfect_hash.levels) <= 4 * count + 256


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for keep_id in [min(ids, key=last_if_null)]
        for doc_id in ids
    ]


@pytest.mark.parametrize("rows", [ROWS, ROWS + EDGE_CASE_ROWS, []])
def test_exact_duplicates_match_brute_force(spark, rows):
    with configured(spark, {SHARD_DIGESTS.name: 10, MAX_BROADCAST_BYTES.name: 0}):
        assert_rows(
            mark_exact_duplicates(corpus(spark, rows)).drop("known", "locator"),
            brute_force_exact_dedup(rows),
        )


def test_deduplicates_new_batch_against_stored_index(spark, output):
    history_df = corpus(
        spark, [(50, "old news"), (51, "old  news"), (52, "since deleted")]
    )
    build_index(history_df).write.parquet(output)
    batch_df = corpus(
        spark, [(1, "old\nnews"), (3, "new"), (2, "new"), (4, "since deleted")]
    )
    marked_df = mark_exact_duplicates(
        batch_df, spark.read.parquet(output), history_df.where("doc_id != 52")
    )
    assert_rows(
        marked_df.select("doc_id", "keep_id", "kept", "known"),
        [
            (1, 50, False, True),
            (2, 2, True, False),
            (3, 2, False, False),
            (4, 4, True, False),
        ],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda: unhex(sha2(lit(""), 256)))
    marked_df = mark_exact_duplicates(corpus(spark, ROWS)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert_rows(marked_df, [row[:4] for row in brute_force_exact_dedup(ROWS)])


def test_removes_duplicates_and_preserves_columns(spark):
    docs_df = corpus(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "b"), (None, "c")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), [(1, "a"), (1, "b"), (None, "c")])
