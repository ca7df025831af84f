"""Test the column-wise BWT and substring deduplication against brute-force references."""

import os
import random
import re

import numpy as np
import pytest

from spanwise.llm.blocks import BLOCK_BYTES, Blocks
from spanwise.llm.collection_bwt import END_MARKER, transform
from spanwise.llm.shared_files import Folder, Tape
from spanwise.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_words
from tests.support import assert_rows, configured, last_if_null


@pytest.mark.parametrize("page_rows", [1, 7, 1000])
@pytest.mark.parametrize("seed", range(4))
def test_bwt_and_lcp_match_sorted_suffixes(tmp_path, seed, page_rows):
    rng = random.Random(seed)
    strings = [bytes(rng.choices(b"\0ab", k=rng.randint(1, 9))) for _ in range(12)]
    strings.sort(key=len, reverse=True)
    suffixes = sorted(
        (string[start:], index, string[start - 1] if start else END_MARKER)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    matrix = np.array(
        [list(string.ljust(9, bytes([END_MARKER]))) for string in strings], np.uint8
    )
    with Tape(Folder.at(tmp_path.as_uri())) as tape:
        bwt, lcp = transform(
            matrix, np.array([len(s) for s in strings]), tape, page_rows
        )
    texts = [b""] + [suffix for suffix, *_ in suffixes]
    assert bwt.tolist() == [symbol for *_, symbol in suffixes]
    assert lcp.tolist() == [
        len(os.path.commonprefix(texts[n : n + 2])) for n in range(len(bwt))
    ]
    assert not list(tmp_path.iterdir())


def brute_force_substring_dedup(rows, min_length):
    documents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_substring = {}
    for doc_id, data in sorted(documents, key=lambda row: last_if_null(row[0])):
        for start in range(len(data) - min_length + 1):
            first_id_by_substring.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in documents:
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_id_by_substring[data[start : start + min_length]] != doc_id:
                mask[start : start + min_length] = b"x" * min_length
        spans = ",".join(f"{m.start()}-{m.end()}" for m in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            b for b, m in zip(data, mask, strict=True) if not m
        )


def summarize_result(result_df):
    spans_sql = "array_join(transform(removed, s -> concat(s.start, '-', s.end)), ',')"
    return result_df.selectExpr("doc_id", "n_bytes", spans_sql, "kept")


def generate_overlapping_documents():
    rng = random.Random(1)
    passages = [" ".join(generate_words(n, 40)) for n in range(5)] + [
        "ab" * 90,
        "é漢" * 40,
        "z" * 120,
    ]
    for doc_id in rng.sample(range(200), 80):
        parts = [rng.choice(passages)[rng.randrange(60) :][: rng.randrange(30, 200)]]
        parts += [" ".join(generate_words(1000 + doc_id, 12)), passages[0][:70]]
        yield doc_id, "".join(rng.sample(parts, rng.randint(1, 3)))


@pytest.mark.parametrize(("length", "max_group"), [(50, 50_000), (50, 3), (9, 20)])
def test_substring_dedup_matches_brute_force(spark, length, max_group):
    rows = [*generate_overlapping_documents(), *EDGE_CASE_ROWS]
    with configured(spark, {BLOCK_BYTES.name: 4000}):
        result_df = remove_repeated_substrings(corpus(spark, rows), length, max_group)
        assert_rows(
            summarize_result(result_df), brute_force_substring_dedup(rows, length)
        )


def test_highly_repetitive_text_shuffles_minimal_data(spark, monkeypatch):
    def spy_map_buckets(blocks, df, func, original_map_buckets=Blocks.map_buckets):
        shuffled_counts.append(df.where("bucket >= 0 AND compressed").count())
        return original_map_buckets(blocks, df, func)

    shuffled_counts = []
    rows = [(3, "z" * 90_000 + "."), (1, "zy" * 40_000), (2, "z" * 80_000 + "yz" * 99)]
    monkeypatch.setattr(Blocks, "map_buckets", spy_map_buckets)
    with configured(spark, {BLOCK_BYTES.name: 50_000}):
        result_df = remove_repeated_substrings(corpus(spark, rows), max_group=100)
        assert_rows(summarize_result(result_df), brute_force_substring_dedup(rows, 50))
    assert shuffled_counts == [0, 0]


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    text = "".join(chr(0x30 + n) for n in range(70))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, f" {text[:49]} "),
        (4, f" {text[5:55]} "),
    ]
    assert_rows(
        summarize_result(
            remove_repeated_substrings(corpus(spark, [*rows, (5, text[20:])], 1))
        ),
        [
            (1, 60, "", text[:60].encode()),
            (2, 10, "", text[60:].encode()),
            (3, 51, "", f" {text[:49]} ".encode()),
            (4, 52, "1-51", b"  "),
            (5, 50, "", text[20:].encode()),
        ],
    )


DUPLICATE_ROWS = [
    (doc_id, "é" * size) for doc_id in (2, 1, 1, None) for size in (24, 25)
]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], DUPLICATE_ROWS, DUPLICATE_ROWS[-2:] * 2]
)
def test_handles_empty_null_and_all_duplicate_corpora(spark, rows):
    assert_rows(
        summarize_result(remove_repeated_substrings(corpus(spark, rows))),
        brute_force_substring_dedup(rows, 50),
    )
