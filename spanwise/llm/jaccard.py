"""Near-duplicate detection using an exact, size-aware Jaccard join on word shingles.

1. Count shingles across the corpus. Prune texts with too many unique shingles to match anything,
   and deduplicate identical shingle sets.
2. Choose the lowest-cost size boundary between light and heavy sets, and add each set to the
   posting lists of its signatures (see ``overlap_search``). Only sets that share a list can match.
3. Partition sets into bounded-size bundles by their longest posting list, and self-join each one.
4. Where a posting list still spans several connected components, compare the sets outside the
   largest one with the other bundles on that list. Pairs already in the same component are skipped,
   so cost is linear in the size of a large group and no edge between two groups is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spanwise.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from spanwise.llm.blocks import Blocks
from spanwise.llm.components import connected_components
from spanwise.llm.corpus import LOCATOR, filter_and_deduplicate, with_doc_id
from spanwise.llm.overlap_search import (
    SUBSET_SIZE,
    SimilarityRule,
    Sets,
    find_spanning_links,
    find_similar_pairs,
)
from spanwise.llm.staging import stage
from spanwise.operators.lookups import broadcast_if_small, join_on_keys
from spanwise.settings import Setting

# Target number of shingles per bundle, a group of sets that one task compares in memory.
BUNDLE_SHINGLES = Setting("spark.spanwise.llm.bundleShingles", 1 << 17)

# The largest boundary considered. A light set's subset count is quadratic in its size.
MAX_BOUNDARY = 64

_MIN_PER_BUNDLE = 8
_SET_SCHEMA = (
    f"locator {LOCATOR}, size long, label long, digest binary, elements binary, "
    "subset_cost long, scan_cost long"
)


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    boundary: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking pairs with similarity >= ``threshold``.

    Each document is represented by its distinct shingles of ``words`` words; a shorter document
    forms a single shingle. Text is split on ASCII whitespace, A to Z are lowercased, and shingles
    are compared by 64-bit hash. Sets smaller than ``boundary`` are light; by default the boundary
    is chosen to minimize estimated cost.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id), ``component_size``, ``kept`` (true for the group's canonical row) and ``locator``.
    Null, empty or blank text matches nothing. Identical rows are each counted and get the same
    result, rows that only share an id are separate documents, and a null id is chosen only if the
    group has no other id.
    """
    tables = _prepare_join(docs, threshold, words, boundary)
    return with_doc_id(
        _assign_group_ids(tables.rows, _relabel(tables.classes, _components(tables)))
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of classes, where a class is the documents with the same shingle set.

    Returns the members, one row per input row with ``doc_id`` and ``class_id`` (its class's
    smallest id), and the pairs: ``class_id``, a larger ``other_id`` and their ``similarity``. Edge
    cases are handled as in ``similarity_groups``. Prefer that function if groups may be very large,
    because the number of pairs is quadratic in the group size.
    """
    tables = _prepare_join(docs, threshold, words, boundary)
    postings = tables.postings.join(tables.homes, "label")
    # Mark every set as an outsider in its own component so all bundles sharing a list are paired.
    singletons = postings.withColumns(
        {"component": col("label"), "outsider": lit(True)}
    )
    self_tiles = tables.homes.select("bundle", col("bundle").alias("host")).distinct()
    rule = tables.rule

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            tile for batch in batches for tile in zip(*batch.columns, strict=True)
        ):
            for matches in batched(
                find_similar_pairs(rule, *[Sets.of(side.values) for side in tile]),
                10_000,
            ):
                yield pa.record_batch(
                    list(zip(*matches, strict=True)), ["high", "low", "similarity"]
                )

    tile_members = _join_tile_members(
        _build_tiles(singletons).union(self_tiles), tables.members, tables.members
    )
    edges = tile_members.mapInArrow(
        compare_sets, "high long, low long, similarity double"
    )
    canonical = tables.rows.groupBy("digest").agg(F.min("locator").alias("first"))
    canonical = stage(canonical.join(tables.classes, "digest").select("label", "first"))
    pairs = edges.join(canonical.toDF("high", "a"), "high").join(
        canonical.toDF("low", "b"), "low"
    )
    members = with_doc_id(_assign_group_ids(tables.rows, tables.classes))
    return members.select(
        "doc_id", col("component_id").alias("class_id")
    ), pairs.select(
        least("a", "b")["doc_id"].alias("class_id"),
        greatest("a", "b")["doc_id"].alias("other_id"),
        "similarity",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``similarity_groups``."""
    return filter_and_deduplicate(
        docs, similarity_groups(docs, threshold, words), col("kept")
    )


class _JoinTables(NamedTuple):
    """Intermediate tables of the similarity join, built before any sets are compared."""

    rule: SimilarityRule
    rows: DataFrame
    classes: DataFrame
    postings: DataFrame
    homes: DataFrame
    members: DataFrame


def _prepare_join(
    docs: DataFrame, threshold: float, words: int, boundary: int | None
) -> _JoinTables:
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError("threshold must be in (0, 1] and words at least 1")
    rule = SimilarityRule(Fraction(threshold).limit_denominator(1_000_000))
    rows = stage(
        Blocks.of(docs).map_with_counts(
            partial(_compute_shingles, words),
            partial(_build_set_rows, rule),
            _SET_SCHEMA,
        )
    )
    candidates = rows.where("elements IS NOT NULL")
    classes = stage(candidates.groupBy("digest").agg(F.min("label").alias("label")))
    representatives = broadcast_if_small(classes.select("label"))
    sets = stage(
        candidates.join(representatives, "label", "left_semi").drop("locator", "digest")
    )
    rule = SimilarityRule(
        rule.threshold, _cheapest_boundary(sets, rule) if boundary is None else boundary
    )
    postings = _candidate_postings(sets, rule)
    assignments = _assign_bundles(postings)
    members = stage(
        sets.drop("subset_cost", "scan_cost").join(
            broadcast_if_small(assignments), "label"
        )
    )
    return _JoinTables(
        rule,
        rows.select("locator", "size", "digest"),
        classes,
        postings,
        assignments,
        members,
    )


class _Shingles(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, and the offsets that delimit them."""

    hashes: np.ndarray
    offsets: np.ndarray


def _compute_shingles(width: int, texts: pa.Array) -> _Shingles:
    words, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so shingles never span two texts and a short text still yields one shingle.
    starts = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words
    rolling_hash = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hash *= GOLDEN_GAMMA
        rolling_hash += padded[shift : shift - width]
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix64(rolling_hash[concat_ranges(starts[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return _Shingles(hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets])


def _build_set_rows(
    rule: SimilarityRule,
    block: int,
    rows: pa.RecordBatch,
    shingles: _Shingles,
    counts: np.ndarray,
) -> pa.Table:
    """Build a set row per text. Elements are emitted once per block, only if the set can match."""
    hashes, offsets = shingles
    sizes, is_shared = np.diff(offsets), counts > 1
    shared_counts = np.diff(sizes_to_offsets(is_shared)[offsets])
    overlap_slack = shared_counts - rule.least_overlap(sizes)
    digests = [None] * len(rows)
    elements = [None] * len(rows)
    seen = set()
    for index in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)):
        span = slice(offsets[index], offsets[index + 1])
        digests[index] = digest = xxhash.xxh3_128_digest(hashes[span])
        if digest not in seen:
            seen.add(digest)
            rarest_first = np.argsort(counts[span], kind="stable")[
                -shared_counts[index] :
            ]
            elements[index] = hashes[span][rarest_first].astype("<u8").tobytes()
    prefix_lengths = np.clip(overlap_slack + SUBSET_SIZE, 0, shared_counts)
    return pa.table(
        {
            "locator": rows["locator"],
            "size": sizes,
            "label": block + np.arange(len(rows)),
            "digest": pa.array(digests, pa.binary()),
            "elements": pa.array(elements, pa.binary()),
            "subset_cost": prefix_lengths * (prefix_lengths - 1) // 2,
            "scan_cost": np.diff(sizes_to_offsets(counts * is_shared)[offsets]),
        }
    )


def _cheapest_boundary(sets: DataFrame, rule: SimilarityRule) -> int:
    """Return the boundary that minimizes subsets enumerated plus postings scanned."""
    costs_by_size = (
        sets.where(col("size") < MAX_BOUNDARY)
        .groupBy("size")
        .agg(
            *[F.sum(col(name).cast("double")) for name in ("subset_cost", "scan_cost")]
        )
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        candidate_rule = SimilarityRule(rule.threshold, boundary)
        return sum(
            subset_cost * candidate_rule.enumerates(size)
            + scan_cost * candidate_rule.scans(size)
            for size, subset_cost, scan_cost in costs_by_size
        )

    return min(range(MAX_BOUNDARY + 1), key=estimate_cost)


def _components(tables: _JoinTables) -> DataFrame:
    """Return the label (``node``) and connected component ``root`` of linked sets."""
    rule, members = tables.rule, tables.members
    replicated = members.withColumn(
        "bundle", explode(array_distinct(array("bundle", "second")))
    )
    local_roots = connected_components(
        _find_links(_collect_members(replicated, "hosts"), rule)
    )

    unresolved = _unresolved_postings(tables.postings, tables.homes, local_roots)
    if unresolved.isEmpty():
        return local_roots
    tiles = stage(_build_tiles(unresolved))
    probe_sets = members.join(unresolved.where("outsider"), "label", "left_semi")
    build_sets = members.join(
        tiles.select(col("host").alias("bundle")), "bundle", "left_semi"
    )
    tile_members = _join_tile_members(
        tiles, _relabel(build_sets, local_roots), _relabel(probe_sets, local_roots)
    )
    merged_roots = connected_components(_find_links(tile_members, rule))
    return (
        _relabel(local_roots.toDF("member", "label"), merged_roots)
        .toDF("node", "root")
        .union(merged_roots)
    )


def _candidate_postings(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the postings that share a list with another set and pass the size filter."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch_sets = Sets.of(batch.to_struct_array())
            signatures = [
                rule.signatures(*batch_sets.member(index))
                for index in range(len(batch))
            ]
            counts = [len(keys) for keys, _ in signatures]
            yield pa.record_batch(
                {
                    "signature": np.concatenate([keys for keys, _ in signatures]).view(
                        np.int64
                    ),
                    "reach": np.concatenate([max_sizes for _, max_sizes in signatures]),
                    "label": np.repeat(batch_sets.labels, counts),
                    "size": np.repeat(batch_sets.sizes, counts),
                }
            )

    postings = sets.mapInArrow(
        emit_postings, "signature long, reach long, label long, size long"
    )
    list_stats = postings.groupBy("signature").agg(
        count("*").alias("length"), *_size_bound_aggs()
    )
    size_filter = expr("reach >= smallest AND size <= farthest")
    candidates = join_on_keys(
        postings, list_stats.where("length > 1"), ["signature"], "inner", size_filter
    )
    return stage(candidates.drop("smallest", "farthest"))


def _size_bound_aggs() -> list[Column]:
    return [F.min("size").alias("smallest"), F.max("reach").alias("farthest")]


def _assign_bundles(postings: DataFrame) -> DataFrame:
    """Assign each set a ``bundle``, plus a ``second`` one to connect the bundles of a long list."""
    sort_key = shiftleft(least("length", lit((1 << 21) - 1)), 42) + shiftrightunsigned(
        "signature", 22
    )
    longest_lists = postings.groupBy("label", "size").agg(F.max(sort_key).alias("hub"))
    bundles_needed = ceil(F.sum("size") / BUNDLE_SHINGLES.of(postings.sparkSession))
    num_bundles = least(bundles_needed, ceil(count("*") / _MIN_PER_BUNDLE)).alias(
        "shares"
    )
    longest_lists = join_on_keys(
        longest_lists, longest_lists.groupBy("hub").agg(num_bundles), ["hub"], "inner"
    )
    salted_keys = [
        xxhash64("hub", pmod(xxhash64("label", lit(name)), col("shares"))).alias(name)
        for name in ("bundle", "second")
    ]
    return stage(longest_lists.select("label", *salted_keys))


def _collect_members(members: DataFrame, output_col: str) -> DataFrame:
    """Collect each bundle's sets, sorted so that a retried task produces the same edges."""
    sorted_members = sort_array(collect_list(struct("label", "size", "elements")))
    return members.groupBy("bundle").agg(sorted_members.alias(output_col))


def _join_tile_members(
    tiles: DataFrame, build_sets: DataFrame, probe_sets: DataFrame
) -> DataFrame:
    """Join each tile to its ``guests``, then ``hosts``, so replicated hosts aren't shuffled."""
    probe_side = join_on_keys(
        tiles, _collect_members(probe_sets, "guests"), ["bundle"], "inner"
    )
    build_side = _collect_members(build_sets, "hosts").withColumnRenamed(
        "bundle", "host"
    )
    return join_on_keys(probe_side, build_side, ["host"], "inner").select(
        "hosts", "guests"
    )


def _find_links(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Find edges between each row's ``hosts`` and ``guests``, or self-join hosts if no guests."""
    sides = [name for name in ("hosts", "guests") if name in tiles.columns]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for tile in zip(*batch.columns, strict=True):
                edges += find_spanning_links(
                    rule, *[Sets.of(side.values) for side in tile]
                )
            high, low = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"high": high, "low": low})

    return tiles.select(*sides).mapInArrow(find_edges, "high long, low long")


def _unresolved_postings(
    postings: DataFrame, assignments: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the postings of lists that span multiple bundles and multiple components."""
    membership = _relabel(
        assignments.select(col("label").alias("own"), "bundle", "label"), roots
    )
    membership = membership.toDF("label", "bundle", "component")
    sizes = membership.groupBy("component").agg(count("*").alias("weight"))
    entries = postings.join(
        join_on_keys(membership, sizes, ["component"], "inner"), "label"
    )
    is_split = (F.min("component") < F.max("component")) & (
        F.min("bundle") < F.max("bundle")
    )
    list_stats = entries.groupBy("signature").agg(
        is_split.alias("split"), max_by("component", "weight").alias("largest")
    )
    # max_by breaks ties arbitrarily, so stage the result to give all postings the same component.
    entries = entries.join(stage(list_stats.where("split")), "signature")
    outside_largest = (col("component") != col("largest")).alias("outsider")
    return stage(
        entries.select(
            "signature",
            "label",
            "size",
            "reach",
            "bundle",
            "component",
            outside_largest,
        )
    )


def _build_tiles(unresolved: DataFrame) -> DataFrame:
    """Pair each ``bundle`` with every ``host`` bundle its ``outsider`` sets may newly link to."""
    sole_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("component")
    probe_side, build_side = (
        rows.groupBy("signature", "bundle")
        .agg(sole_component, *_size_bound_aggs())
        .alias(name)
        for name, rows in (
            ("guest", unresolved.where("outsider")),
            ("host", unresolved),
        )
    )
    join_condition = expr(
        "guest.signature = host.signature AND guest.bundle != host.bundle"
        " AND (guest.component = host.component) IS NOT TRUE"
        " AND guest.smallest <= host.farthest AND host.smallest <= guest.farthest"
    )
    pairs = probe_side.join(build_side, join_condition).select(
        "guest.bundle", "host.bundle"
    )
    return pairs.toDF("bundle", "host").distinct()


def _relabel(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component root, if it has one."""
    joined = rows.join(roots.toDF("label", "_root"), "label", "left")
    return joined.withColumn("label", coalesce("_root", "label")).select(*rows.columns)


def _assign_group_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labeled = join_on_keys(
        rows.where("digest IS NOT NULL"), labels, ["digest"], "inner"
    )
    groups = labeled.groupBy("label").agg(
        F.min("locator").alias("first"), count("*").alias("component_size")
    )
    singletons = rows.where("digest IS NULL").withColumns(
        {"first": col("locator"), "component_size": lit(1).cast("long")}
    )
    return (
        join_on_keys(labeled, groups, ["label"], "inner")
        .drop("label")
        .unionByName(singletons)
        .select(
            "locator",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            "component_size",
            (col("locator") == col("first")).alias("kept"),
        )
    )
