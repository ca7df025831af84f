"""Store a corpus in compressed blocks and count hashed features across all blocks.

A text has about as many features as words, so one Spark row per feature would be many times the
size of the corpus. Features are instead shuffled as packed arrays, with one payload (the ``parcel``
column) per block and bucket. Each block pre-aggregates its counts, so a feature that occurs in
every text adds only one entry per block to its bucket.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from spanwise.llm.arrays import (
    binary_array,
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    text_slices,
)
from spanwise.llm.corpus import texts_with_locator
from spanwise.llm.memory import release_free_memory
from spanwise.settings import Setting
from spanwise.sources.scratch import materialize

# Target bytes of text per block. Each bucket holds about two blocks' worth of features.
BLOCK_BYTES = Setting("spark.spanwise.llm.blockBytes", 4 * 1024 * 1024)

PAYLOAD_SCHEMA = "block long, bucket long, parcel binary, compressed boolean"

# Payloads shrink as the corpus grows. Below this average record count, compressing each one isn't
# worth the call overhead.
_COMPRESSION_THRESHOLD = 64
_MAX_TASKS_PER_BLOCK = 16

_PARTIAL_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("count", "<u4")])
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


class Blocks(NamedTuple):
    """A table of ``block`` and ``content``, with bucket and task counts scaled to its size.

    A block id plus a row's index within the block is unique across the corpus.
    """

    table: DataFrame
    buckets: int
    tasks: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Pack a corpus into blocks. Materializing them in shared storage keeps their ids stable."""
        spark = docs.sparkSession
        block_bytes = BLOCK_BYTES.of(spark)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 5), use_threads=False
            )
            block_id = TaskContext.get().partitionId() << 36
            for batch in text_slices(batches, block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                content = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"block": [block_id], "bytes": [batch.nbytes], "content": [content]}
                )
                block_id += len(batch)

        packed = texts_with_locator(docs).mapInArrow(
            serialize_blocks, "block long, bytes long, content binary"
        )
        table = materialize(packed)
        total_bytes = table.agg(F.sum("bytes")).first()[0] or 1
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = min(
            shuffle_partitions,
            math.ceil(total_bytes * _MAX_TASKS_PER_BLOCK / block_bytes),
        )
        return cls(
            table.drop("bytes"),
            tasks * math.ceil(total_bytes / (2 * block_bytes * tasks)),
            tasks,
        )

    def map_buckets(
        self, parcels: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``func`` to each bucket's payloads, distributing buckets evenly across tasks."""

        def process_bucket(payloads: pa.Table) -> pa.Table:
            return func(payloads.drop_columns("task"))

        with_task_id = parcels.withColumn(
            "task", pmod("bucket", lit(self.tasks)).cast("int")
        )
        by_bucket = with_task_id.repartitionById(self.tasks, "task").groupBy(
            "task", "bucket"
        )
        return by_bucket.applyInArrow(process_bucket, PAYLOAD_SCHEMA)

    def map_with_parcels(
        self,
        parcels: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func(block_id, rows, payloads)`` per block; ``rows`` has its locators and texts."""

        def process_block(block: pa.Table, payloads: pa.Table) -> pa.Table:
            return func(block["block"][0].as_py(), _rows(block["content"][0]), payloads)

        cogrouped = self.table.groupBy("block").cogroup(parcels.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def map_with_counts(
        self, extract_features: Callable, func: Callable, schema: str
    ) -> DataFrame:
        """Call ``func(block_id, rows, features, counts)`` for each block.

        ``extract_features(texts)`` returns the features with their 64-bit ``hashes``, and ``counts``
        holds each feature's corpus-wide frequency. Rare hash collisions make a count an upper bound,
        but it is the same for every occurrence of a feature. A count of 1 guarantees uniqueness.
        """
        num_buckets = np.uint64(self.buckets)

        def to_bucketed_keys(hashes: np.ndarray) -> np.ndarray:
            return (((hashes >> _HALF_BITS) * num_buckets) & ~_LOW_HALF_MASK) | (
                hashes & _LOW_HALF_MASK
            )

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"], batch["content"], strict=True
                ):
                    features = extract_features(_rows(content)["text"])
                    keys, counts = np.unique(
                        to_bucketed_keys(features.hashes), return_counts=True
                    )
                    records = np.rec.fromarrays(
                        [keys & _LOW_HALF_MASK, counts], dtype=_PARTIAL_COUNT_DTYPE
                    )
                    yield from pack_by_bucket(
                        block_id.as_py(), keys >> _HALF_BITS, records
                    ).to_batches()

        def apply_with_counts(
            block_id: int, rows: pa.RecordBatch, totals: pa.Table
        ) -> pa.Table:
            features = extract_features(rows["text"])
            _, inverse = np.unique(
                to_bucketed_keys(features.hashes), return_inverse=True
            )
            counts = unpack(totals.sort_by("bucket"), _TOTAL_COUNT_DTYPE)[0]["count"]
            return func(block_id, rows, features, counts[inverse])

        totals = self.map_buckets(
            self.table.mapInArrow(count_features, PAYLOAD_SCHEMA), _sum_partial_counts
        )
        return self.map_with_parcels(totals, apply_with_counts, schema)


def pack_by_bucket(
    block_id: int, bucket_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a block's records into one payload per target bucket."""
    targets, payload_columns = _pack_by_target(bucket_ids, records)
    return pa.table(
        {"block": np.full(len(targets), block_id), "bucket": targets} | payload_columns
    )


def pack_by_block(
    bucket_id: int, block_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a bucket's records into one payload per target block."""
    targets, payload_columns = _pack_by_target(block_ids, records)
    return pa.table(
        {"block": targets, "bucket": np.full(len(targets), bucket_id)} | payload_columns
    )


def unpack(parcels: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize payloads, returning all records in order and the record count of each payload."""
    is_compressed = parcels["compressed"].to_numpy()
    frames = parcels["parcel"].filter(is_compressed).to_pylist()
    raw_bytes, raw_offsets = byte_view(
        parcels["parcel"].filter(~is_compressed).combine_chunks()
    )
    sizes = np.empty(len(parcels), np.int64)
    sizes[is_compressed] = [zstandard.frame_content_size(frame) for frame in frames]
    sizes[~is_compressed] = np.diff(raw_offsets)
    sizes //= dtype.itemsize
    records = np.empty(sizes.sum(), dtype)
    bounds = sizes_to_offsets(sizes)
    records[concat_ranges(bounds[:-1][~is_compressed], sizes[~is_compressed])] = (
        raw_bytes.view(dtype)
    )
    planes = _byte_planes(records)
    decompressor = zstandard.ZstdDecompressor()
    for frame, index in zip(frames, np.flatnonzero(is_compressed), strict=True):
        start, stop = bounds[index : index + 2]
        data = np.frombuffer(decompressor.decompress(frame), np.uint8)
        for plane in planes:
            target = plane[start:stop]
            target[:], data = (
                data[: target.size].reshape(target.shape),
                data[target.size :],
            )
    return records, sizes


def _rows(content: pa.BinaryScalar) -> pa.RecordBatch:
    release_free_memory()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()


def _byte_planes(records: np.ndarray) -> list[np.ndarray]:
    """Split records into views for better compression: one per scalar byte and per array field."""
    byte_matrix = np.asarray(records).view(np.uint8).reshape(-1, records.itemsize)
    planes = []
    for field_dtype, offset in records.dtype.fields.values():
        field = byte_matrix[:, offset : offset + field_dtype.itemsize]
        planes += [field] if field_dtype.shape else list(field.T)
    return planes


def _pack(records: np.ndarray, bounds: np.ndarray) -> dict:
    """Serialize records, split at ``bounds``, into the ``parcel`` and ``compressed`` columns."""
    num_payloads = len(bounds) - 1
    if len(records) < _COMPRESSION_THRESHOLD * num_payloads:
        data = np.asarray(records).view(np.uint8)
        payloads = binary_array(data, bounds * records.itemsize)
        return {"parcel": payloads, "compressed": np.zeros(num_payloads, bool)}
    compressor = zstandard.ZstdCompressor(level=1)
    planes = _byte_planes(records)
    payloads = []
    for start, stop in pairwise(bounds.tolist()):
        stream = compressor.compressobj(size=(stop - start) * records.itemsize)
        parts = [
            stream.compress(plane[start:stop].tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        payloads.append(b"".join([*parts, stream.flush()]))
    return {
        "parcel": pa.array(payloads, pa.binary()),
        "compressed": np.ones(num_payloads, bool),
    }


def _pack_by_target(
    targets: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, dict]:
    order = np.argsort(targets, kind="stable")
    targets = targets[order].astype(np.int64)
    bounds = run_bounds(targets)
    return targets[bounds[:-1]], _pack(records.take(order), bounds)


def _sum_partial_counts(parcels: pa.Table) -> pa.Table:
    """Replace each block's partial counts with the bucket's totals, preserving record order."""
    partial_counts, sizes = unpack(parcels, _PARTIAL_COUNT_DTYPE)
    order = np.argsort(partial_counts["tag"])
    bounds = run_bounds(partial_counts["tag"][order])
    sums = np.add.reduceat(partial_counts["count"][order], bounds[:-1], dtype=np.uint64)
    totals = np.empty(len(partial_counts), _TOTAL_COUNT_DTYPE)
    totals["count"][order] = np.repeat(
        np.minimum(sums, _LOW_HALF_MASK), np.diff(bounds)
    )
    key_columns = {"block": parcels["block"], "bucket": parcels["bucket"]}
    return pa.table(key_columns | _pack(totals, sizes_to_offsets(sizes)))
