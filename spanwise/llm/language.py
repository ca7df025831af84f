"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram vector *binds* (multiplies) three
letter vectors, each rotated by its position. A text vector *bundles* (sums) its trigram vectors,
and a language prototype bundles its text vectors. Each text is assigned the language whose
prototype has the highest cosine similarity.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from spanwise.llm.arrays import GOLDEN_GAMMA, mix64, run_bounds, text_slices
from spanwise.llm.corpus import (
    LOCATOR,
    texts_with_locator,
    exclude_by_locators,
    select_texts,
    with_doc_id,
)
from spanwise.sources.scratch import materialize

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 256
_TRIGRAM_BATCH_SIZE = 1024


class LanguageProfiles(NamedTuple):
    """Languages in alphabetical order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    labeled_docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the vectors of each row's full ``text``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are each counted. Raises
    ``ValueError`` above ``max_languages`` labels, which bounds the data collected and broadcast.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in text_slices(batches, max_rows=_TEXT_BATCH_SIZE):
            labels = batch["lang"].dictionary_encode()
            trigrams = _Trigrams.of(batch["text"])
            group_ids = labels.indices.to_numpy()[trigrams.text]
            vectors = trigrams.bundle(group_ids, len(labels.dictionary), dimensions)
            for language, vector in zip(
                labels.dictionary.to_pylist(), vectors, strict=True
            ):
                if vector.any():
                    totals[language] = totals.get(language, 0) + vector.astype(np.int64)
        for language, total in totals.items():
            yield pa.record_batch({"lang": [language], "vector": [total]})

    examples = select_texts(labeled_docs, col("lang").cast("string"))
    dimension_sums = (
        examples.where("lang IS NOT NULL")
        .mapInArrow(sum_by_language, "lang string, vector array<long>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .limit((max_languages + 1) * dimensions)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(dimension_sums) > max_languages * dimensions:
        raise ValueError(f"the labels name more than {max_languages} languages")
    prototypes = dimension_sums["total"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        dimension_sums["lang"].to_pylist()[::dimensions], prototypes
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``locator`` for each input row.

    The score is the cosine similarity to the nearest prototype, clipped at 0; ties resolve to the
    first language. Text that is null or has no letters is labeled ``und`` with a score of 0, as is
    every text if ``profiles`` has no languages. Ids are passed through unchanged.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(
        _normalize_rows(profiles.prototypes)
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_languages, dimensions = prototypes_bc.value.shape
        for batch in text_slices(batches, max_rows=_TEXT_BATCH_SIZE):
            label_ids = np.full(len(batch), num_languages)
            scores = np.zeros(len(batch))
            if num_languages:
                trigrams = _Trigrams.of(batch["text"])
                vectors = trigrams.bundle(trigrams.text, len(batch), dimensions)
                cosines = (_normalize_rows(vectors) @ prototypes_bc.value.T).round(9)[
                    trigrams.has_letter
                ]
                label_ids[trigrams.has_letter] = cosines.argmax(axis=1)
                scores[trigrams.has_letter] = cosines.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {
                    "locator": batch["locator"],
                    "lang_pred": labels.take(label_ids),
                    "score": scores,
                }
            )

    schema = f"locator {LOCATOR}, lang_pred string, score double"
    return with_doc_id(texts_with_locator(docs).mapInArrow(predict, schema))


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Drop rows that are labeled ``und`` or score below ``min_score``.

    The default threshold is three standard deviations of the cosine similarity between random
    vectors. If ``profiles`` has no languages, rows cannot be scored and all are kept.
    """
    if not profiles.languages:
        return docs
    if min_score is None:
        min_score = 3 / profiles.prototypes.shape[1] ** 0.5
    rejected = identify_languages(docs, profiles).where(
        (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    )
    return exclude_by_locators(docs, materialize(rejected.select("locator")))


class _Trigrams(NamedTuple):
    """The distinct trigrams in a batch of texts, as rows of code points, and their occurrences.

    ``trigram``, ``text`` and ``weight`` have one entry per (trigram, text) pair, sorted by trigram.
    The weight is the bit length of the count, so frequently repeated trigrams don't dominate.
    """

    letters: np.ndarray
    trigram: np.ndarray
    text: np.ndarray
    weight: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Trigrams":
        """Extract a trigram centered on each letter or mark. Other characters become spaces."""
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        row_ids = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
        unique_points = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [unicodedata.category(chr(point))[0] for point in unique_points]
        )
        alphabet = np.append(
            ord(" "), unique_points[(categories == "L") | (categories == "M")]
        )
        code_lookup = np.zeros(unique_points[-1] + 1, np.int64)
        code_lookup[alphabet] = np.arange(len(alphabet))
        codes = code_lookup.take(code_points)
        base = len(alphabet)

        keys = ((codes[:-2] * base + codes[1:-1]) * base + codes[2:]) * len(
            padded
        ) + row_ids[1:-1]
        keys, counts = np.unique(keys[codes[1:-1] > 0], return_counts=True)
        trigram_keys, text_ids = np.divmod(keys, len(padded))
        bounds = run_bounds(trigram_keys)
        letters = alphabet[
            np.column_stack(np.unravel_index(trigram_keys[bounds[:-1]], (base,) * 3))
        ]
        trigram_ids = np.repeat(np.arange(len(letters)), np.diff(bounds))
        has_letter = np.zeros(len(padded), bool)
        has_letter[
            text_ids[
                np.isin(letters[:, 1], unique_points[categories == "L"])[trigram_ids]
            ]
        ] = True
        return cls(letters, trigram_ids, text_ids, np.frexp(counts)[1], has_letter)

    def bundle(
        self, group_ids: np.ndarray, num_groups: int, dimensions: int
    ) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each of ``num_groups`` groups."""
        sums = np.zeros((num_groups, dimensions))
        for start in range(0, len(self.letters), _TRIGRAM_BATCH_SIZE):
            vectors = _bind_trigrams(
                self.letters[start : start + _TRIGRAM_BATCH_SIZE], dimensions
            )
            span = slice(*np.searchsorted(self.trigram, (start, start + len(vectors))))
            flat_indices = group_ids[span] * len(vectors) + (self.trigram[span] - start)
            weights = np.bincount(
                flat_indices, self.weight[span], num_groups * len(vectors)
            )
            sums += weights.astype(np.float32).reshape(num_groups, -1) @ vectors
        return sums


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the vector for each code point, derived from a hash so that any script is supported."""
    counters = np.arange(-(-dimensions // 64), dtype=np.uint64)
    hashes = mix64(
        ((code_points.astype(np.uint64)[:, None] << np.uint64(32)) + counters)
        * GOLDEN_GAMMA
    )
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1, count=dimensions)
    return 1 - 2 * bits.view(np.int8)


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    code_points, codes = np.unique(trigrams, return_inverse=True)
    vectors = letter_vectors(code_points, dimensions)
    trigram_vectors = np.roll(vectors, 2, axis=1)[codes[:, 0]]
    trigram_vectors *= np.roll(vectors, 1, axis=1)[codes[:, 1]]
    trigram_vectors *= vectors[codes[:, 2]]
    return trigram_vectors.astype(np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
