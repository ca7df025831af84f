"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modeled as a distribution over hashed unigrams and bigrams. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample without replacement.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from spanwise.llm.arrays import GOLDEN_GAMMA, hash_words, list_array, mix64, text_slices
from spanwise.llm.corpus import LOCATOR, texts_with_locator, select_texts, with_doc_id
from spanwise.sources.scratch import materialize
from spanwise.sources.tables import create_local_dataframe

_STRIPE_SIZE = 1024


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = 1 << 18,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to that in ``raw``.

    Both models use the full ``text`` of every row. The target model is smoothed towards the raw
    model with ``smoothing`` pseudo-counts per bucket, so rare features have little effect. If
    either corpus is empty, every document gets the same weight.
    """
    target_counts = _count_features(target, num_buckets)
    raw_counts = _count_features(raw, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    ratios = (target_counts + smoothing) / (
        raw_counts * (target_counts.sum() / raw_counts.sum()) + smoothing
    )
    return np.log(ratios / np.average(ratios, weights=raw_counts))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_weight`` and ``locator`` for each input row.

    Null, empty or blank text has no words and a log weight of 0. Ids are passed through unchanged.
    """
    ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, word_counts = _hash_features(batch["text"], len(ratios_bc.value))
            row_ids = np.repeat(np.arange(len(batch)), word_counts)
            weights = np.bincount(
                row_ids, ratios_bc.value.take(features).sum(axis=0), len(batch)
            )
            yield pa.record_batch(
                [batch["locator"], word_counts, weights.astype(np.float64)],
                ["locator", "n_words", "log_weight"],
            )

    schema = f"locator {LOCATOR}, n_words long, log_weight double"
    return with_doc_id(texts_with_locator(docs).mapInArrow(compute_weights, schema))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return ``compute_importance_weights`` plus a 1-based rank (``draw``) and a ``selected`` flag.

    The top ``k`` rows are selected. Texts without words rank last. The noise is a hash of the seed,
    id and text, so the sample is reproducible; identical rows get consecutive ranks.
    """
    uniform = (shiftrightunsigned(xxhash64("locator", lit(seed)), 12) + 0.5) / 2**52
    keyed = compute_importance_weights(docs, log_ratios).withColumn(
        "_key", col("log_weight") - log(-log(uniform))
    )
    sort_keys = [col("n_words") == 0, desc("_key"), col("locator")]
    partitioned = materialize(keyed).repartitionByRange(*sort_keys)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (partition, start) for (partition, _), start in zip(sizes, starts, strict=False)
    ]
    offsets = create_local_dataframe(
        docs.sparkSession, offsets, "_range int, _before long"
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy("_range").orderBy(*sort_keys)
    )
    ranked = partitioned.join(broadcast(offsets), "_range").withColumn("draw", rank)
    selected = (col("draw") <= k).alias("selected")
    return ranked.select("doc_id", "n_words", "log_weight", "draw", selected, "locator")


def _hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket indices (a row of unigrams and a row of bigrams) and per-text word counts."""
    words, offsets = hash_words(texts)
    previous_words = np.append(np.uint64(0), words)
    previous_words[offsets] = 0
    hashes = np.stack([words, mix64(previous_words[:-1] * GOLDEN_GAMMA + words)])
    shift = np.uint64(32)
    return (((hashes >> shift) * np.uint64(num_buckets)) >> shift).view(
        np.int64
    ), np.diff(offsets)


def _count_features(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count features per bucket, splitting task histograms into stripes to sum in parallel."""
    num_stripes = -(-num_buckets // _STRIPE_SIZE)
    schema = "stripe long, counts array<long>"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_stripes * _STRIPE_SIZE, np.int64)
        for batch in text_slices(batches):
            counts += np.bincount(
                _hash_features(batch["text"], num_buckets)[0].ravel(), None, len(counts)
            )
        stripes = list_array(counts, np.arange(num_stripes + 1) * _STRIPE_SIZE)
        yield pa.record_batch({"stripe": np.arange(num_stripes), "counts": stripes})

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_STRIPE_SIZE, np.int64)
        for batch in batches:
            total += (
                batch["counts"]
                .flatten()
                .to_numpy()
                .reshape(-1, _STRIPE_SIZE)
                .sum(axis=0)
            )
        yield pa.record_batch({"stripe": batch["stripe"][:1], "counts": [total]})

    partial_counts = select_texts(docs).mapInArrow(count_partition, schema)
    totals = np.zeros((num_stripes, _STRIPE_SIZE), np.int64)
    stripe_totals = (
        partial_counts.groupBy("stripe").applyInArrow(sum_stripe, schema).toArrow()
    )
    for stripe, counts in zip(*stripe_totals.columns, strict=True):
        totals[stripe.as_py()] = counts.values
    return totals.ravel()[:num_buckets]
