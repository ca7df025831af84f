"""The two search strategies of a size-aware set similarity join (Deng, Tao and Li, 2018).

A *small* set enumerates pairs of its rarest elements, and any set sharing a pair is a candidate.
A *large* set has too many pairs to enumerate, so it scans its elements' posting lists instead.

Each set is represented by its size and the elements it shares with other sets, rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spanwise.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

SUBSET_SIZE = 2


@dataclass(frozen=True)
class SimilarityRule:
    """A Jaccard threshold and the minimum size at which a set counts as large."""

    threshold: Fraction
    boundary: int = 0

    def least_overlap(self, size):
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def reach(self, size, overlap):
        """Return the maximum size of a similar set, given this set's size and their overlap."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return overlap * (numerator + denominator) // numerator - size

    def enumerates(self, size):
        """Return whether a set of this size is small enough for subset enumeration."""
        return size < self.boundary

    def scans(self, size):
        """Return whether a set is large, may match a large set, or may match without a shared pair."""
        may_match_large = size >= self.least_overlap(self.boundary)
        return may_match_large | (self.least_overlap(size) < SUBSET_SIZE)

    def prefix(self, size: int, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix filter elements and the maximum candidate size for each.

        The prefix contains every element that could be the rarest one shared with a similar set.
        """
        prefix_len = len(elements) - self.least_overlap(size) + 1
        return elements[:prefix_len], self.reach(
            size, len(elements) - np.arange(prefix_len)
        )

    def subsets(self, size: int, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return element pair hashes and the maximum candidate size for each.

        Only pairs that could be the two rarest elements shared with a similar set are included.
        """
        prefix_len = min(
            len(elements), len(elements) - self.least_overlap(size) + SUBSET_SIZE
        )
        first, second = np.triu_indices(prefix_len, 1)
        overlap = len(elements) - second + SUBSET_SIZE - 1
        return mix64(elements[first] * GOLDEN_GAMMA + elements[second]), self.reach(
            size, overlap
        )

    def signatures(
        self, size: int, elements: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's posting list keys and the maximum candidate size for each.

        Any two similar sets share at least one key on which they satisfy the size bounds.
        """
        strategies = [(self.prefix, self.scans), (self.subsets, self.enumerates)]
        results = [
            strategy(size, elements)
            for strategy, applies in strategies
            if applies(size)
        ]
        return tuple(np.concatenate(values) for values in zip(*results, strict=True))


class Sets(NamedTuple):
    """The sets processed by one task, each labeled with its known connected component."""

    labels: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "Sets":
        """Build from Arrow rows with ``label``, ``size`` and packed ``elements`` fields."""
        data, offsets = byte_view(rows.field("elements"))
        labels = rows.field("label").to_numpy()
        sizes = rows.field("size").to_numpy()
        return cls(labels, sizes, data.view("<u8"), offsets // 8)

    def member(self, index: int) -> tuple[int, np.ndarray]:
        """Return the size and elements of the set at ``index``."""
        return (
            int(self.sizes[index]),
            self.elements[self.offsets[index] : self.offsets[index + 1]],
        )


def find_spanning_links(
    rule: SimilarityRule, indexed: Sets, queries: Sets | None = None
) -> list[tuple[int, int]]:
    """Return spanning edges that connect each query set to all similar indexed sets.

    Edges are (larger label, smaller label). If ``queries`` is omitted, self-join ``indexed``.
    """
    index = _OverlapIndex(rule, indexed)
    n_indexed = len(indexed.labels)
    probes = indexed if queries is None else queries
    labels = (
        indexed.labels.copy()
        if queries is None
        else np.append(indexed.labels, queries.labels)
    )
    probe_offset = len(labels) - len(probes.labels)
    edges, majority_idx = [], None
    for probe_idx in range(len(probes.labels)):
        probe_label = labels[probe_offset + probe_idx]
        # One component can safely be skipped because every set outside it probes the index.
        if majority_idx is not None and probe_label == labels[majority_idx]:
            continue
        in_other_component = labels[:n_indexed] != probe_label
        if not in_other_component.any():
            continue
        is_similar = (
            index.overlaps(*probes.member(probe_idx)) > 0
        ) & in_other_component
        root, *other_labels = sorted(
            {int(probe_label), *labels[:n_indexed][is_similar].tolist()}
        )
        if other_labels:
            edges += [(label, root) for label in other_labels]
            labels[np.isin(labels, other_labels)] = root
            if queries is None and 2 * np.count_nonzero(labels == root) > n_indexed:
                majority_idx = probe_idx
    return edges


def find_similar_pairs(
    rule: SimilarityRule, indexed: Sets, queries: Sets
) -> Iterator[tuple[int, int, float]]:
    """Yield (query label, indexed label, similarity) for matches with a smaller indexed label."""
    index = _OverlapIndex(rule, indexed)
    for query_idx, label in enumerate(queries.labels.tolist()):
        size, elements = queries.member(query_idx)
        overlap = index.overlaps(size, elements) * (indexed.labels < label)
        for match_idx in np.flatnonzero(overlap):
            union_size = size + indexed.sizes[match_idx] - overlap[match_idx]
            yield label, indexed.labels[match_idx], overlap[match_idx] / union_size


class _PostingLists:
    """Inverted index from each key to the sets that contain it."""

    def __init__(self, set_ids: np.ndarray, keys: list[np.ndarray]) -> None:
        flat_keys = np.concatenate([np.empty(0, np.uint64), *keys])
        order = np.argsort(flat_keys)
        self._keys = flat_keys[order]
        self._members = np.repeat(set_ids, [len(set_keys) for set_keys in keys])[order]

    def scan(self, keys: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._keys, keys)
        return self._members[
            concat_ranges(starts, np.searchsorted(self._keys, keys, "right") - starts)
        ]


class _OverlapIndex:
    def __init__(self, rule: SimilarityRule, sets: Sets) -> None:
        self._rule, self._sets = rule, sets
        scan_ids = np.flatnonzero(rule.scans(sets.sizes))
        small_ids = np.flatnonzero(rule.enumerates(sets.sizes))
        self._by_element = _PostingLists(
            scan_ids, [sets.member(i)[1] for i in scan_ids]
        )
        self._by_subset = _PostingLists(
            small_ids, [rule.subsets(*sets.member(i))[0] for i in small_ids]
        )

    def overlaps(self, size: int, elements: np.ndarray) -> np.ndarray:
        """Return the intersection size with each indexed set, or 0 if it is not similar."""
        rule, sets = self._rule, self._sets
        overlap = np.zeros(len(sets.sizes), np.int64)
        if rule.scans(size):
            overlap = np.bincount(
                self._by_element.scan(elements), minlength=len(overlap)
            )
        if rule.enumerates(size):
            candidates = np.flatnonzero(
                np.bincount(self._by_subset.scan(rule.subsets(size, elements)[0]))
            )
            counts = sets.offsets[candidates + 1] - sets.offsets[candidates]
            is_shared = np.isin(
                sets.elements[concat_ranges(sets.offsets[candidates], counts)], elements
            )
            overlap[candidates] = np.add.reduceat(
                is_shared, sizes_to_offsets(counts)[:-1], dtype=np.int64
            )
        return overlap * (sets.sizes <= rule.reach(size, overlap))
