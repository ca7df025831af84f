"""Exact substring deduplication across documents using suffix sorting.

A suffix array of the whole corpus is too large for a single task, so the corpus is partitioned
into many small collections such that equal substrings always land in the same one:

1. Every window of ``min_length`` bytes has a *minimizer*, the minimum hash of its k-grams.
   Consecutive windows with the same minimizer form a *segment*.
2. Minimizers are counted across the corpus. A segment with a unique minimizer has no duplicates
   and is not shuffled; the others are shuffled to their minimizer's bucket.
3. Each bucket builds the Burrows-Wheeler transform and LCP array of its segments column by column.
   Each LCP interval of depth ``min_length`` holds all occurrences of one substring. Occurrences
   outside the document with the lowest id are sent back to their source block for removal.

Byte-identical documents are deduplicated first, so a large group of copies is sorted only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from spanwise.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    byte_view,
    chunk_bounds,
    hash_spans,
    list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    true_runs,
)
from spanwise.llm.blocks import (
    PAYLOAD_SCHEMA,
    Blocks,
    pack_by_block,
    pack_by_bucket,
    unpack,
)
from spanwise.llm.collection_bwt import END_MARKER, prefix_classes, transform
from spanwise.llm.corpus import (
    LOCATOR,
    texts_with_locator,
    exclude_by_locators,
    with_doc_id,
)
from spanwise.llm.shared_files import Folder, Tape, shared_uri
from spanwise.llm.staging import stage
from spanwise.operators.lookups import join_on_keys
from spanwise.sources.scratch import scratch_location

_RESULT_SCHEMA = f"locator {LOCATOR}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# A run of windows to remove. If ``twin`` is nonzero, each window is removed only if the identical
# window ``twin`` bytes earlier is also removed.
_REMOVAL_DTYPE = np.dtype([("start", "<u4"), ("windows", "u1"), ("twin", "<u4")])

_NO_ID = np.iinfo(np.int64).max
_COLLECTION_SEGMENTS = 40_000
_HASH_BATCH_SIZE = 1 << 15
_SHUFFLE_BATCH_SIZE = 1 << 19


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, max_group: int = 50_000
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a lower ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges
    (end-exclusive), the ``kept`` bytes and the row's ``locator``. Substrings are matched on the
    input's UTF-8 bytes, never span documents, and may start or end inside a character.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. To limit skew, the windows of a
    minimizer that occurs more than ``max_group`` times are spread across all buckets; this does
    not affect the result.
    """
    if not 2 <= min_length <= 200:
        raise ValueError("min_length must be between 2 and 200")
    duplicates = _find_full_duplicates(docs, min_length)
    spark = docs.sparkSession
    blocks = Blocks.of(exclude_by_locators(docs, duplicates))
    scratch_uri = shared_uri(spark, scratch_location(spark, "suffixes"))
    search = _SubstringSearch(min_length, max_group, blocks.buckets, scratch_uri)
    segments = blocks.map_with_counts(search.segments, search.ship, PAYLOAD_SCHEMA)
    removals = blocks.map_buckets(segments, search.judge)
    full_span = struct(lit(0).cast("long").alias("start"), col("n_bytes").alias("end"))
    fully_removed = duplicates.withColumns(
        {"removed": array(full_span), "kept": lit(b"")}
    )
    return with_doc_id(
        blocks.map_with_parcels(removals, search.cut_out, _RESULT_SCHEMA).unionByName(
            fully_removed
        )
    )


def _find_full_duplicates(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``locator`` and ``n_bytes`` of exact duplicates of a document with a lower id.

    Texts shorter than ``min_length`` bytes are ignored.
    """
    n_bytes = octet_length("text").cast("long")
    digest = unhex(sha2("text", 256))
    digests = texts_with_locator(docs).select(
        "locator", n_bytes.alias("n_bytes"), digest.alias("digest")
    )
    digests = stage(digests).where(col("n_bytes") >= min_length)
    min_doc_ids = digests.groupBy("digest").agg(
        F.min("locator.doc_id").alias("earliest")
    )
    has_higher_id = col("earliest") < coalesce("locator.doc_id", lit(_NO_ID))
    duplicates = join_on_keys(
        digests, min_doc_ids, ["digest"], "left_semi", has_higher_id
    )
    return stage(duplicates.drop("digest"))


class _Segments(NamedTuple):
    """Runs of windows in a block, each with a partitioning hash, start offset and window count."""

    hashes: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "_Segments":
        return _Segments(*[values[selector] for values in self])


@dataclass(frozen=True)
class _SubstringSearch:
    length: int
    max_group: int
    buckets: int
    scratch: str

    @property
    def grams(self) -> int:
        """Number of k-grams per window, which is also the maximum number of windows per segment."""
        return min(self.length // 2, 25)

    @property
    def width(self) -> int:
        return self.length + self.grams - 1

    @property
    def layout(self) -> np.dtype:
        """Record dtype of a shuffled segment, whose bytes are padded with ``END_MARKER``."""
        return np.dtype(
            [
                ("key", "<u4"),
                ("owner", "<i8"),
                ("start", "<u4"),
                ("bytes", "u1", self.width),
            ]
        )

    def segments(self, texts: pa.Array) -> _Segments:
        """Group all windows of a block's texts into segments."""
        data, offsets = byte_view(texts)
        window_counts = np.diff(offsets) - self.length + 1
        doc_starts = offsets[:-1][window_counts > 0]
        doc_stops = (offsets[:-1] + window_counts)[window_counts > 0]
        minimizers = np.zeros(len(data), np.uint64)
        for low in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            batch_minimizers = self._minimizers(
                data[low : low + _HASH_BATCH_SIZE + self.length - 1]
            )
            minimizers[low : low + len(batch_minimizers)] = batch_minimizers
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[doc_starts] = is_boundary[doc_stops] = True
        bounds = np.flatnonzero(is_boundary)
        starts, sizes = bounds[:-1], np.diff(bounds)
        within_doc = np.searchsorted(doc_starts, starts, "right") > np.searchsorted(
            doc_stops, starts, "right"
        )
        starts = starts[within_doc]
        sizes = sizes[within_doc]
        # Split long runs: in periodic text, any number of windows can share one minimizer.
        split_counts = -(-sizes // self.grams)
        split_offsets = concat_ranges(0, split_counts) * self.grams
        starts = np.repeat(starts, split_counts) + split_offsets
        windows = np.minimum(np.repeat(sizes, split_counts) - split_offsets, self.grams)
        return _Segments(mix64(minimizers[starts]), starts, windows)

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum k-gram hash, computing hashes and minima by doubling."""
        hashes = data.astype(np.uint64)
        for step in _doubling_steps(self.length - self.grams + 1):
            hashes = (
                hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
            ) * GOLDEN_GAMMA + hashes[step:]
        for step in _doubling_steps(self.grams):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        return hashes

    def ship(
        self, block: int, rows: pa.RecordBatch, segments: _Segments, counts: np.ndarray
    ) -> pa.Table:
        """Pack the segments that may contain duplicates into shuffle payloads."""
        source = _SegmentSource(rows, self)
        candidates = segments.pick((counts > 1) & (counts <= self.max_group))
        skewed, removals = source.combine(segments.pick(counts > self.max_group))
        payloads = [source.parcels(block, candidates)]
        local_removals = [removals]
        for low, high in chunk_bounds(
            skewed.windows, _SHUFFLE_BATCH_SIZE, _SHUFFLE_BATCH_SIZE
        ):
            windows, removals = source.combine(
                source.single_windows(skewed.pick(slice(low, high)))
            )
            payloads.append(source.parcels(block, windows))
            local_removals.append(removals)
        payloads += [
            pack_by_bucket(block, np.full(len(removals), -1 - block), removals)
            for removals in local_removals
        ]
        return pa.concat_tables(payloads)

    def judge(self, payloads: pa.Table) -> pa.Table:
        """Compute the removals for a bucket's segments. Negative buckets already hold removals."""
        bucket = payloads["bucket"][0].as_py()
        if bucket < 0:
            return payloads
        records, sizes = unpack(payloads, self.layout)
        source_blocks = np.repeat(payloads["block"].to_numpy(), sizes)
        blocks = [source_blocks[:0]]
        removals = [np.empty(0, _REMOVAL_DTYPE)]
        for batch_indices in _batch_shared_segments(records["key"], records["owner"]):
            segment_indices, batch_removals = self._repeats(records.take(batch_indices))
            blocks.append(source_blocks[batch_indices[segment_indices]])
            removals.append(batch_removals)
        return pack_by_block(bucket, np.concatenate(blocks), np.concatenate(removals))

    def _repeats(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find duplicate windows in one collection and return their segment indices and removals."""
        strings, string_indices = _distinct_rows(records["bytes"])
        lengths = np.count_nonzero(strings != END_MARKER, axis=1)
        order = np.argsort(-lengths, kind="stable")
        with Tape(Folder.at(self.scratch)) as tape:
            bwt, lcp = transform(strings[order], lengths[order], tape)
        classes = prefix_classes(bwt, lcp, lengths[order], self.length)
        classes = classes[np.argsort(order)[string_indices]]
        doc_ranks = np.unique(records["owner"], return_inverse=True)[1].astype(np.int32)
        doc_ranks = np.repeat(doc_ranks, classes.shape[1])
        min_ranks = np.full(len(bwt) + 1, len(records), np.int32)
        np.minimum.at(min_ranks, classes.ravel(), doc_ranks)
        min_ranks[0] = len(records)
        segment_bounds = np.arange(len(records)) * classes.shape[1]
        starts, ends = true_runs(min_ranks[classes.ravel()] < doc_ranks, segment_bounds)
        segment_indices, offsets = np.divmod(starts, classes.shape[1])
        fields = [
            records["start"][segment_indices] + offsets,
            ends - starts,
            np.zeros_like(starts),
        ]
        return segment_indices, np.rec.fromarrays(fields, dtype=_REMOVAL_DTYPE)

    def cut_out(self, block: int, rows: pa.RecordBatch, payloads: pa.Table) -> pa.Table:
        """Apply a block's removals to its texts."""
        data, offsets = byte_view(rows["text"])
        run_starts, run_stops = true_runs(
            _repeated_windows(unpack(payloads, _REMOVAL_DTYPE)[0], len(data)), offsets
        )
        removal_ends = np.zeros(len(data), np.uint32)
        removal_ends[run_starts] = run_stops + self.length - 1
        is_removed = np.maximum.accumulate(removal_ends) > np.arange(
            len(data), dtype=np.uint32
        )
        starts, ends = true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_bytes = binary_array(
            data[~is_removed], offsets - sizes_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            [
                rows["locator"],
                np.diff(offsets),
                list_array(spans, span_offsets),
                kept_bytes,
            ],
            ["locator", "n_bytes", "removed", "kept"],
        )


class _SegmentSource:
    """Builds segment records from a block's bytes and document ids."""

    def __init__(self, rows: pa.RecordBatch, search: _SubstringSearch) -> None:
        data, self._offsets = byte_view(rows["text"])
        self._data = np.append(data, np.full(search.width, END_MARKER, np.uint8))
        self._ids = pc.fill_null(rows["locator"].field("doc_id"), _NO_ID).to_numpy()
        self._search = search

    def parcels(self, block: int, segments: _Segments) -> pa.Table:
        buckets = (segments.hashes >> np.uint64(32)) % np.uint64(self._search.buckets)
        return pack_by_bucket(block, buckets, self._records(segments))

    def combine(self, segments: _Segments) -> tuple[_Segments, np.ndarray]:
        """Deduplicate segments within the block.

        Returns the canonical segments (the first occurrence under the lowest document id) and
        removals for the rest.
        """
        records = self._records(segments)
        _, string_indices = _distinct_rows(records["bytes"])
        order = np.lexsort([records["start"], records["owner"], string_indices])
        canonical = records[order[run_bounds(string_indices[order])[:-1]]][
            ["start", "owner"]
        ][string_indices]
        distances = (segments.starts - canonical["start"]) * (
            records["owner"] == canonical["owner"]
        )
        removals = np.rec.fromarrays(
            [segments.starts, segments.windows, distances], dtype=_REMOVAL_DTYPE
        )
        is_canonical = segments.starts == canonical["start"]
        return segments.pick(is_canonical), removals[~is_canonical]

    def single_windows(self, segments: _Segments) -> _Segments:
        """Split segments into single windows, each partitioned by a hash of all its bytes."""
        starts = concat_ranges(segments.starts, segments.windows)
        hashes = hash_spans(self._data.tobytes(), starts, starts + self._search.length)
        return _Segments(hashes, starts, np.ones_like(starts))

    def _records(self, segments: _Segments) -> np.ndarray:
        search = self._search
        content = sliding_window_view(self._data, search.width)[segments.starts]
        content[
            np.arange(search.width) >= (segments.windows + search.length - 1)[:, None]
        ] = END_MARKER
        records = np.empty(len(content), search.layout)
        records["key"], records["start"] = segments.hashes, segments.starts
        records["owner"] = self._ids[
            np.searchsorted(self._offsets, segments.starts, "right") - 1
        ]
        records["bytes"] = content
        return records


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``width``, at most doubling it each time."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix and each input row's index into them."""
    n_rows, width = matrix.shape
    encoded = binary_array(
        matrix.ravel(), np.arange(n_rows + 1) * width
    ).dictionary_encode()
    return (
        byte_view(encoded.dictionary)[0].reshape(-1, width),
        encoded.indices.to_numpy(),
    )


def _batch_shared_segments(
    keys: np.ndarray, doc_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of indices of the segments whose key occurs in multiple documents.

    A key is never split across batches.
    """
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    starts = bounds[:-1][is_shared]
    sizes = np.diff(bounds)[is_shared]
    for low, high in chunk_bounds(sizes, _COLLECTION_SEGMENTS, _COLLECTION_SEGMENTS):
        yield order[concat_ranges(starts[low:high], sizes[low:high])]


def _repeated_windows(removals: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return a mask over a block's bytes that marks the start of each window to remove."""
    unconditional = removals[removals["twin"] == 0]
    conditional = removals[removals["twin"] > 0]
    is_repeated = np.zeros(n_bytes, bool)
    is_repeated[concat_ranges(unconditional["start"], unconditional["windows"])] = True
    positions = concat_ranges(conditional["start"], conditional["windows"])
    canonical_positions = positions - np.repeat(
        conditional["twin"], conditional["windows"]
    )
    # Deduplication runs on segments and then on their windows, so references can be two deep.
    for _ in range(2):
        is_repeated[positions] = is_repeated[canonical_positions]
    return is_repeated
