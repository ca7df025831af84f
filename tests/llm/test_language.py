"""Test hyperdimensional language profile construction and accuracy on held-out text."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from spanwise.llm.language import (
    drop_unidentified,
    identify_languages,
    fit_language_profiles,
    letter_vectors,
)
from spanwise.llm.queries import document_languages
from spanwise.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, get_sample_data_dir
from tests.support import assert_rows, rows

TRAINING_SAMPLES = [
    (
        "en",
        "The weather and the other things that they thought were there, there, there",
    ),
    ("de", "Schöne Geschichten über Mädchen, die sich schnell entscheiden"),
    ("ru", "Это очень простое предложение о простой погоде"),
    (None, "zzz zzz"),
    ("xx", None),
    ("xx", "123"),
]


def train_language_profiles(spark, samples, **options):
    return fit_language_profiles(
        create_local_dataframe(spark, samples, "lang string, text string"), **options
    )


def test_prototype_is_weighted_sum_of_trigram_vectors(spark):
    expected = np.zeros(100, np.int64)
    words = [f" {word} " for word in re.findall(r"\w+", TRAINING_SAMPLES[0][1].lower())]
    trigrams = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    for trigram, count in trigrams.items():
        a, b, c = letter_vectors(np.array([ord(letter) for letter in trigram]), 100)
        expected += count.bit_length() * np.roll(a, 2) * np.roll(b, 1) * c
    profiles = train_language_profiles(
        spark, TRAINING_SAMPLES + TRAINING_SAMPLES[:1], dimensions=100
    )
    assert profiles.languages == ["de", "en", "ru"]
    assert profiles.prototypes[1].tolist() == (2 * expected).tolist()


def test_returns_prediction_for_every_edge_case_row(spark):
    extra_rows = [
        (1, "другое простое предложение"),
        (2, "42 ́ 🙂"),
        (3, "THE OTHER WEATHER"),
    ]
    predictions = rows(
        identify_languages(
            corpus(spark, EDGE_CASE_ROWS + extra_rows),
            train_language_profiles(spark, TRAINING_SAMPLES),
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS + extra_rows)
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)
    assert {row[0] for row in predictions if row[1:3] == ("und", 0)} == {
        2,
        9001,
        9002,
        9003,
        None,
    }
    assert {row[:2] for row in predictions} >= {(1, "ru"), (3, "en")}


def test_drops_unknown_scripts_and_texts_without_letters(spark):
    docs_df = corpus(
        spark,
        [(1, "the other thing"), (1, "..."), (2, "これは別の文字です"), (3, None)],
    )
    identified_df = drop_unidentified(
        docs_df, train_language_profiles(spark, TRAINING_SAMPLES)
    )
    assert identified_df.columns == docs_df.columns
    assert_rows(identified_df.select("doc_id", "text"), [(1, "the other thing")])


def test_handles_empty_tables_and_rejects_too_many_languages(spark):
    predictions_df = identify_languages(
        corpus(spark, [(1, "text")]), train_language_profiles(spark, [])
    )
    assert_rows(predictions_df.drop("locator"), [(1, "und", 0.0)])
    assert_rows(
        identify_languages(
            corpus(spark, []), train_language_profiles(spark, TRAINING_SAMPLES)
        ),
        [],
    )
    assert (
        drop_unidentified(
            corpus(spark, [(1, "text")]), train_language_profiles(spark, [])
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(spark, TRAINING_SAMPLES, max_languages=2)


def test_accuracy_on_held_out_documents(spark):
    ground_truth_df = spark.read.parquet(f"{get_sample_data_dir()}/documents.parquet")
    predictions_df = (
        document_languages(spark, get_sample_data_dir())
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )
