"""Test importance weights against explicit n-gram counts, and check the sampling distribution."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spanwise.llm.corpus import read_table
from spanwise.llm.importance import fit_log_ratios, resample, compute_importance_weights
from spanwise.llm.queries import quality_sample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_words,
    get_sample_data_dir,
)
from tests.support import assert_rows, configured, rows


def features(text):
    words = text.lower().split()
    return words + list(zip([None, *words], words, strict=False))


def test_weights_match_log_likelihood_ratios(spark):
    raw_rows = [(n, " ".join(generate_words(n, 20, 4 + n % 3))) for n in range(30)]
    target_counts = Counter(
        feature for _, text in raw_rows[::3] for feature in features(text)
    )
    raw_counts = Counter(feature for _, text in raw_rows for feature in features(text))
    scale = target_counts.total() / raw_counts.total()
    smoothed = Counter(
        {f: n * (target_counts[f] + 2) / (n * scale + 2) for f, n in raw_counts.items()}
    )
    ratios = {
        f: (smoothed[f] / smoothed.total()) / (raw_counts[f] / raw_counts.total())
        for f in raw_counts
    }
    expected = {
        doc_id: sum(math.log(ratios[f]) for f in features(text))
        for doc_id, text in raw_rows
    }
    log_ratios = fit_log_ratios(
        corpus(spark, raw_rows[::3]), corpus(spark, raw_rows), smoothing=2
    )
    weights_df = compute_importance_weights(corpus(spark, raw_rows), log_ratios).select(
        "doc_id", "log_weight"
    )
    assert dict(rows(weights_df)) == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    docs_df = corpus(
        spark, [(n, "rare" if n % 4 == 0 else "common") for n in range(20_000)]
    )
    target_df = corpus(spark, [(n, "rare" if n % 4 else "common") for n in range(4000)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = rows(resample(docs_df, fit_log_ratios(target_df, docs_df), 500))
    assert sorted(row[3] for row in ranked_rows) == list(range(1, 20_001))
    selected_ids = [row[0] for row in ranked_rows if row[4]]
    assert len(selected_ids) == 500
    # Each text has two features, both 3x ("rare") or 1/3 ("common") as likely in the target.
    rare_fraction = 0.25 * 9 / (0.25 * 9 + 0.75 / 9)
    assert np.mean([doc_id % 4 == 0 for doc_id in selected_ids]) == pytest.approx(
        rare_fraction, abs=0.025
    )


def test_edge_case_sampling_is_independent_of_partitioning(spark):
    log_ratios = fit_log_ratios(
        corpus(spark, EDGE_CASE_ROWS[5:]), corpus(spark, EDGE_CASE_ROWS)
    )
    single_partition_df, multi_partition_df = (
        resample(corpus(spark, EDGE_CASE_ROWS, num_partitions), log_ratios, 10).drop(
            "locator"
        )
        for num_partitions in (1, 4)
    )
    assert_rows(single_partition_df, rows(multi_partition_df))
    counts_df = single_partition_df.groupBy("selected", col("n_words") > 0).count()
    assert_rows(counts_df, [(True, True, 10), (False, False, 4)])


def test_handles_empty_tables(spark):
    empty_df = corpus(spark, [])
    docs_df = corpus(spark, [(1, "a b")])
    assert not fit_log_ratios(empty_df, docs_df).any()
    assert not fit_log_ratios(docs_df, empty_df).any()
    assert_rows(resample(empty_df, np.zeros(8), 5), [])


def test_held_out_high_quality_documents_get_higher_weights(spark):
    docs_df = read_table(spark, get_sample_data_dir("sf0.1"), "documents")
    labelled_df = docs_df.join(
        read_table(spark, get_sample_data_dir("sf0.1"), "labels"), "doc_id"
    )
    log_ratios = fit_log_ratios(
        labelled_df.where("quality = 1 AND doc_id % 2 = 0"), docs_df
    )
    high_quality_weights, low_quality_weights = (
        np.array(
            rows(
                compute_importance_weights(
                    labelled_df.where(predicate), log_ratios
                ).select("log_weight")
            )
        )
        for predicate in ("quality = 1 AND doc_id % 2 = 1", "quality = 0")
    )
    assert (high_quality_weights > low_quality_weights.T).mean() > 0.95


def test_quality_sample_has_expected_size_and_few_low_quality_documents(spark):
    labels_df = read_table(spark, get_sample_data_dir(), "labels")
    selected_df = quality_sample(spark, get_sample_data_dir()).where("selected")
    target_fraction = (
        labels_df.where("quality = 1 AND toxic = 0").count() / labels_df.count()
    )
    quality_counts = Counter(
        rows(selected_df.join(labels_df, "doc_id", "left").select("quality"))
    )
    num_documents = read_table(spark, get_sample_data_dir(), "documents").count()
    assert quality_counts.total() == round(target_fraction * num_documents)
    assert quality_counts[0,] < 0.1 * labels_df.where("quality = 0").count()
