"""Test Jaccard similarity clustering against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from spanwise.llm.blocks import BLOCK_BYTES
from spanwise.llm.components import connected_components
from spanwise.llm.jaccard import (
    BUNDLE_SHINGLES,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from spanwise.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_words
from tests.support import assert_rows, configured, last_if_null


def get_shingles(text, shingle_size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_jaccard_clusters(rows, threshold=0.75, shingle_size=5):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min((rows[n][0] for n in cluster), key=last_if_null),
            len(cluster),
        )
        for (doc_id, _), shingles, cluster in zip(
            rows, shingle_sets, clusters, strict=True
        )
    ]


def generate_near_duplicates(seed):
    """Generate randomly edited texts of varying length, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 6, 8, 12, 20, 30, 45, 70, 120):
        variants = [generate_words(seed * 1000 + size, size, 60)]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 40)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng.random(), rng.randint(0, 3)
                )
            variants.append(words)
        texts += [rng.choice([" ", "\n ", "\t"]).join(words) for words in variants]
    rng.shuffle(texts)
    return [(n, text.upper() if n % 7 == 0 else text) for n, text in enumerate(texts)]


def groups(docs_df, **options):
    groups_df = similarity_groups(docs_df, **options)
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


@pytest.mark.parametrize(
    ("seed", "threshold", "words", "boundary"),
    [(1, 0.75, 5, None), (2, 0.75, 5, 0), (3, 0.75, 5, 500), (4, 0.5, 3, 15)],
)
def test_similarity_groups_match_brute_force(spark, seed, threshold, words, boundary):
    rows = generate_near_duplicates(seed) + EDGE_CASE_ROWS
    with configured(spark, {BLOCK_BYTES.name: 20_000, BUNDLE_SHINGLES.name: 50}):
        groups_df = groups(
            corpus(spark, rows), threshold=threshold, words=words, boundary=boundary
        )
        assert_rows(groups_df, brute_force_jaccard_clusters(rows, threshold, words))


def test_similar_pairs_match_brute_force(spark):
    rows = generate_near_duplicates(5)
    id_by_shingles = {}
    expected_members = [
        (n, id_by_shingles.setdefault(get_shingles(text) or n, n)) for n, text in rows
    ]
    expected_edges = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (a, id_a), (b, id_b) in combinations(id_by_shingles.items(), 2)
        if a != id_a and b != id_b and 4 * len(a & b) >= 3 * len(a | b)
    ]
    with configured(spark, {BUNDLE_SHINGLES.name: 50}):
        members_df, edges_df = similar_pairs(corpus(spark, rows))
        assert_rows(members_df, expected_members)
        assert_rows(edges_df, expected_edges)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    three_shingles, four_shingles, six_shingles = (
        " ".join("abcdefghij"[: count + 4]) for count in (3, 4, 6)
    )
    docs_df = corpus(
        spark,
        [
            (5, three_shingles),
            (2, four_shingles),
            (2, four_shingles),
            (1, six_shingles),
            (7, None),
            (8, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(2,), (1,), (7,), (8,)])


def test_handles_empty_corpus(spark):
    assert_rows(groups(corpus(spark, [])), [])


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(path[n : n + 2]), min(path[n : n + 2])) for n in range(59)]
    edges += [(200, leaf) for leaf in range(100, 130)]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges, "high long, low long")
        ),
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 130), 200]],
    )
