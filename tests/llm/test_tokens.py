"""Test BPE and the token store using the ``tokenizers`` library as the reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from spanwise.llm import bpe, pieces
from spanwise.llm.pieces import default_tokenizer, read_tokenizer
from spanwise.llm.token_store import read_tokens, write_tokens
from spanwise.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_words
from tests.support import configured, last_if_null, rows

FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", " ", "　"),
    *(
        "a",
        "the",
        "ing",
        "A",
        "'",
        "'s",
        "'ll",
        "1",
        "23",
        ".",
        ",",
        "|",
        "<",
        ">",
        "é",
        "à",
        "漢",
    ),
    *("🙂", "<|endoftext|>", "endoftext", "ab" * 40, "=" * 70),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(read_tokenizer(None))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encoding_matches_reference_and_round_trips(library, codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    actual = [ids[offsets[n] : offsets[n + 1]].tolist() for n in range(len(texts))]
    assert actual == [encode_token_ids(library, text) for text in texts]
    assert codec.decode(ids, offsets).to_pylist() == texts


def test_cache_eviction_does_not_change_encoding(library, codec, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMORY_BYTES", 100)
    for seed in range(5):
        text = " ".join(generate_words(seed, 200, 300))
        assert codec.encode(pa.array([text]))[0].tolist() == encode_token_ids(
            library, text
        )


@pytest.mark.parametrize("documents", [EDGE_CASE_ROWS, []])
def test_corpus_round_trips(spark, library, documents):
    actual = rows(bpe.encode(corpus(spark, documents), decoded=True))
    expected = [
        (
            doc_id,
            len(encode_token_ids(library, text)),
            encode_token_ids(library, text),
            text or "",
        )
        for doc_id, text in documents
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(0)
    candidate_ids = [*range(400), 50_256, 60_000]
    input_rows = [(n, rng.choices(candidate_ids, k=n)) for n in range(60)] + [
        (60, None)
    ]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, input_rows, "doc_id long, ids array<int>")
    )
    expected = {
        n: library.decode(ids or [], skip_special_tokens=False) for n, ids in input_rows
    }
    assert dict(rows(decoded_df)) == expected


def other_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(corpus(spark, []), other_tokenizer())


SHORT_TEXTS = [(n * 7 % 300, " ".join(generate_words(n, 30, 40))) for n in range(300)]


@pytest.mark.parametrize("tokenizer", [default_tokenizer, other_tokenizer])
def test_store_contains_all_rows_in_id_order(spark, output, tokenizer):
    documents = SHORT_TEXTS + EDGE_CASE_ROWS
    reference_tokenizer = Tokenizer.from_file(tokenizer())
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = write_tokens(corpus(spark, documents), output, 2, tokenizer())
    assert index_df.select("file").distinct().count() > 1
    stored = sorted(rows(read_tokens(spark, output)), key=lambda row: row[1])
    assert [row[0] for row in stored] == sorted(
        (row[0] for row in documents), key=last_if_null
    )
    assert [row[1] for row in stored] == np.cumsum([0] + [row[2] for row in stored])[
        :-1
    ].tolist()
    expected = [
        (doc_id, [*encode_token_ids(reference_tokenizer, text), 2])
        for doc_id, text in documents
    ]
    assert sorted([(row[0], row[3]) for row in stored], key=repr) == sorted(
        expected, key=repr
    )


def test_store_supports_random_access_and_detects_corruption(spark, library, output):
    index_df = write_tokens(corpus(spark, SHORT_TEXTS), output, 70_000)
    assert index_df.selectExpr("sum(length) / sum(n_tokens)").first()[0] < 2
    corrupted_record = index_df.where("doc_id = 5").first()
    # Simulate corruption in one record.
    with open(Path(output, "shards", corrupted_record.file), "r+b") as file:
        file.seek(corrupted_record.offset + corrupted_record.length - 2)
        file.write(b"!!")
    tokens_df = read_tokens(spark, output, "doc_id IN (4, 6)").select("doc_id", "ids")
    texts = dict(SHORT_TEXTS)
    assert dict(rows(tokens_df)) == {
        n: [*encode_token_ids(library, texts[n]), 70_000] for n in (4, 6)
    }
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, output).collect()
    Path(output, "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="this store's dictionary"):
        read_tokens(spark, output, "doc_id = 4").collect()


def test_empty_store_is_committed_and_cannot_be_overwritten(spark, output):
    write_tokens(corpus(spark, []), output, 2)
    assert rows(read_tokens(spark, output)) == []
    with pytest.raises(FileExistsError):
        write_tokens(corpus(spark, [(1, "a")]), output, 2)
