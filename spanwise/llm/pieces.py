"""Cache byte-level BPE encodings to avoid re-encoding repeated words.

A byte-level BPE tokenizer splits text with a fixed regex and encodes the pieces independently.
This module splits wherever two adjacent bytes guarantee that the regex would also split, and
caches each piece's token ids per worker. The output is identical to encoding the whole text.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from spanwise.llm.arrays import binary_array, byte_view, list_array

# Concatenated token ids (little-endian uint32) and per-text offsets.
Encoded = tuple[np.ndarray, np.ndarray]

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_MEMORY_BYTES = 32 * 1024 * 1024
_PIECES_AT_ONCE = 8192


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def cache_per_worker[T](
    spark: SparkSession, definition: str, build: Callable[[str], T]
):
    """Return a getter for ``build(definition)`` that caches it across tasks on each worker."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["definition"])
        return cache["built"]

    return get_or_build


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return each text's token ids as a list, or as little-endian uint32 bytes if ``packed``."""
    ids = ids.astype("<u4", copy=False)
    return (
        binary_array(ids, offsets) if packed else list_array(ids.view("<i4"), offsets)
    )


def id_type(packed: bool) -> str:
    """Return the Spark SQL type of an ``id_column``."""
    return "binary" if packed else "array<int>"


def is_plain_byte_level(definition: str) -> bool:
    """Return whether a tokenizer is BPE with standard byte-level splitting and no extra options."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extra_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in extra_options)
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


class PieceEncoder:
    """Splits texts into pieces and caches their token ids."""

    def __init__(self, definition: str) -> None:
        added_tokens = [
            token["content"].encode()
            for token in json.loads(definition)["added_tokens"]
        ]
        self._cuts = _build_split_table(added_tokens)
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array, encode_new: Callable[[list[str]], Encoded]
    ) -> Encoded:
        """Return each text's token ids, calling ``encode_new`` only for cache misses."""
        data, offsets = byte_view(texts)
        bounds = self._bounds(data, offsets)
        pieces = binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = byte_view(
            self._look_up(pieces.dictionary, encode_new).take(pieces.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(bounds, offsets)] // 4

    def _bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, np.uint8)
        if len(data) > 1:
            flags = self._cuts[np.ndarray(len(data) - 1, "<u2", data, strides=(1,))]
            split_mask[1:-1] = flags & 1
            split_mask[:-2] |= flags >> 1
        split_mask[offsets] = 1
        return np.flatnonzero(split_mask.view(bool))

    def _look_up(
        self, pieces: pa.Array, encode_new: Callable[[list[str]], Encoded]
    ) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            n_retained = len(self._pieces) * 7 // 8
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = pieces.take(misses)
            batches = batched(new_pieces.cast(pa.string()).to_pylist(), _PIECES_AT_ONCE)
            ids = [binary_array(*encode_new(list(batch))) for batch in batches]
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, *ids])
            pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)


def _build_split_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build split flags per byte pair: bit 0 allows a split between them, bit 1 before them."""
    letters = list(string.ascii_letters.encode())
    visible_ascii = range(0x21, 0x7F)
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(letters, [byte for byte in range(0x80) if byte not in letters])] = 1
    table[np.ix_(visible_ascii, list(string.whitespace.encode()))] = 1
    ambiguous_bytes = _WHITE_SPACE_LEADS + bytes(token[0] for token in added_tokens)
    table[
        ord(" "), [byte for byte in range(0x21, 0x100) if byte not in ambiguous_bytes]
    ] = 2
    for token in added_tokens:
        table[list(token[:-1]), list(token[1:])] = 0
    return table.T.ravel()
