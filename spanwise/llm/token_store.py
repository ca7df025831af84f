"""On-disk token store that compresses each document separately with a shared Zstandard dictionary.

Short documents compress poorly on their own, and compressing them together prevents random access.
A dictionary trained on serialized id arrays allows both good compression and random access::

    <location>/dictionary.zdict
    <location>/shards/*.tok    a header, then one Zstandard frame per document in id order
    <location>/index/          Parquet: doc_id, start, n_tokens, file, offset, length

The header is ``SPANTOK1``, the bytes per id (2 or 4, little-endian) and the SHA-256 of the
dictionary. Each task attempt writes a uniquely named file. The index is written last and
references only the files of successful attempts.
"""

import hashlib
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit, pmod, xxhash64, zeroifnull
from tokenizers import Tokenizer

from spanwise.llm.arrays import sizes_to_offsets, text_slices
from spanwise.llm.corpus import texts_with_locator, select_texts
from spanwise.llm.pieces import (
    Encoded,
    PieceEncoder,
    id_column,
    id_type,
    is_plain_byte_level,
    cache_per_worker,
    read_tokenizer,
)
from spanwise.llm.shared_files import (
    Folder,
    partition_by_file,
    read_byte_ranges,
    shared_uri,
)
from spanwise.sources.scratch import materialize

_DICTIONARY = "dictionary.zdict"
_HEADER = "<8sB32s"
_MAGIC = b"SPANTOK1"
_SLICE_BYTES = 2 * 1024 * 1024
_SAMPLE_CHARACTERS = 2000
_WRITE_RESULT_SCHEMA = "doc_id long, shard long, start long, n_tokens long, file string, offset long, length long"


def write_tokens(
    docs: DataFrame,
    location: str,
    end_id: int,
    tokenizer: str | None = None,
    sample_documents: int = 1000,
    dictionary_bytes: int = 64 * 1024,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write a new store and return its index.

    ``start`` is the total token count of all preceding documents. The dictionary is trained on
    prefixes of at most ``sample_documents`` texts and affects only file size.

    Null text is treated as empty and still gets ``end_id``. Every row is stored, including
    duplicates, and null ids sort last. An empty corpus produces an empty store. A completed store
    is never overwritten.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer)
    uri = shared_uri(spark, location)
    folder = Folder.at(uri).make()
    if folder.has("index/_SUCCESS"):
        raise FileExistsError(f"{location} already holds a token store")
    hf_tokenizer = Tokenizer.from_str(definition)
    id_width = 2 if max(end_id, *hf_tokenizer.get_vocab().values()) < 1 << 16 else 4
    samples = _serialize(
        _build_encoder(definition)(_sample_texts(docs, sample_documents)),
        end_id,
        id_width,
    )
    dictionary = _train_dictionary(samples, dictionary_bytes)
    with folder.create(_DICTIONARY) as file:
        file.write(dictionary)
    header = struct.pack(_HEADER, _MAGIC, id_width, hashlib.sha256(dictionary).digest())
    get_encoder = cache_per_worker(spark, definition, _build_encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, _SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"{shard:06d}-{uuid4().hex}.tok"
        offset = len(header)
        start = 0
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with Folder.at(f"{uri}/shards").make().create(file_name) as file:
            file.write(header)
            for batch in chain([first_slice], slices):
                arrays = _serialize(get_encoder()(batch["text"]), end_id, id_width)
                frames = [compressor.compress(array) for array in arrays]
                file.write(b"".join(frames))
                starts = start + sizes_to_offsets(
                    [len(array) // id_width for array in arrays]
                )
                offsets = offset + sizes_to_offsets([len(frame) for frame in frames])
                start, offset = starts[-1], offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["locator"].field("doc_id"),
                        "shard": np.full(len(batch), shard),
                        "start": starts[:-1],
                        "n_tokens": np.diff(starts),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )

    sorted_docs = (
        texts_with_locator(docs)
        .repartitionByRange("locator")
        .sortWithinPartitions("locator")
    )
    index_entries = materialize(
        sorted_docs.mapInArrow(write_shard, _WRITE_RESULT_SCHEMA)
    )
    _with_global_starts(index_entries).write.parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: ``doc_id``, ``start``, ``n_tokens``, ``file``, ``offset`` and ``length``."""
    return spark.read.parquet(f"{location}/index")


def read_tokens(
    spark: SparkSession,
    location: str,
    where: Column | str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a token store.

    ``where`` filters the index, and only the matching frames are read. ``packed`` returns the ids
    as a binary column of little-endian unsigned 32-bit integers. Reading fails on a corrupt frame
    or a shard written with a different dictionary.
    """
    uri = shared_uri(spark, location)
    index = read_index(spark, location)
    dictionary = Folder.at(uri).read(_DICTIONARY)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_folder = Folder.at(f"{uri}/shards")
        id_widths = {}
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for rows, frames in read_byte_ranges(batches, shard_folder):
            file_name = rows["file"][0].as_py()
            if file_name not in id_widths:
                id_widths[file_name] = _id_width(shard_folder, file_name, dictionary)
            arrays = [decompressor.decompress(frame) for frame in frames]
            ids = np.frombuffer(b"".join(arrays), f"<u{id_widths[file_name]}")
            offsets = (
                sizes_to_offsets([len(array) for array in arrays])
                // id_widths[file_name]
            )
            yield pa.record_batch(
                [
                    rows["doc_id"],
                    rows["start"],
                    np.diff(offsets),
                    id_column(ids, offsets, packed),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    schema = f"doc_id long, start long, n_tokens long, ids {id_type(packed)}"
    return partition_by_file(index if where is None else index.where(where)).mapInArrow(
        read_partition, schema
    )


def _build_encoder(definition: str) -> Callable[[pa.Array], Encoded]:
    hf_tokenizer = Tokenizer.from_str(definition)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode(strings: list[str]) -> Encoded:
        token_ids = [
            e.ids
            for e in hf_tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(token_ids), "<u4"), sizes_to_offsets(
            list(map(len, token_ids))
        )

    if is_plain_byte_level(definition):
        return partial(PieceEncoder(definition).encode, encode_new=encode)
    return lambda strings: encode(strings.to_pylist())


def _serialize(encoded: Encoded, end_id: int, id_width: int) -> list[bytes]:
    ids, offsets = encoded
    data = ids.astype(f"<u{id_width}").tobytes()
    end_bytes = end_id.to_bytes(id_width, "little")
    return [
        data[start:stop] + end_bytes
        for start, stop in pairwise((offsets * id_width).tolist())
    ]


def _sample_texts(docs: DataFrame, sample_size: int) -> pa.Array:
    """Sample text prefixes by a hash of ``doc_id``, so that a rerun trains the same dictionary."""
    sampled = select_texts(docs, col("doc_id")).where(
        pmod(xxhash64("doc_id"), lit(max(1, docs.count() // max(sample_size, 1)))) == 0
    )
    prefixes = sampled.select(left("text", lit(_SAMPLE_CHARACTERS)).alias("text"))
    return (
        prefixes.orderBy(xxhash64("text"))
        .limit(sample_size)
        .toArrow()["text"]
        .combine_chunks()
    )


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(samples))[:max_bytes]


def _with_global_starts(index_entries: DataFrame) -> DataFrame:
    """Add the token count of all preceding shards to each shard-local ``start``.

    The unpartitioned window processes only one row per write task.
    """
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = index_entries.groupBy("shard").agg(
        F.sum(F.sum("n_tokens")).over(preceding_shards).alias("before")
    )
    global_start = col("start") + zeroifnull("before")
    index = index_entries.join(broadcast(shard_offsets), "shard").withColumn(
        "start", global_start
    )
    return index.drop("shard", "before")


def _id_width(shard_folder: Folder, file_name: str, dictionary: bytes) -> int:
    with shard_folder.open(file_name) as file:
        magic, id_width, digest = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
    if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError(f"{file_name} was not written with this store's dictionary")
    return id_width
