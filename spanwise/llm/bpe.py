"""Byte-level BPE encoding and decoding that matches the output of ``tokenizers``.

Merges are applied by ``merge_tree``. Only pre-tokenization is delegated to the library, so that
both agree on which characters are letters. Texts are processed within their partitions, without a
shuffle. ``tokenizer`` is the path to a ``tokenizers`` JSON file and defaults to the byte-level
tokenizer in ``TOKENIZER_DIR``.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from spanwise.llm.arrays import binary_array, byte_view, sizes_to_offsets, text_slices
from spanwise.llm.corpus import select_texts
from spanwise.llm.merge_tree import Merges, merge_words
from spanwise.llm.pieces import (
    Encoded,
    PieceEncoder,
    id_column,
    id_type,
    is_plain_byte_level,
    cache_per_worker,
    read_tokenizer,
)

_SLICE_BYTES = 2 * 1024 * 1024

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_ALPHABET_UPPER_BOUND = 0x200


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``packed`` returns the ids as a binary of little-endian unsigned 32-bit integers, and ``decoded``
    adds the decoded text. No special tokens are added, but any that appear literally in a text are
    encoded to their ids. Null text is treated as empty, and document ids are only passed through.
    """
    get_codec = _cached_codec(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            ids, offsets = get_codec().encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": id_column(ids, offsets, packed),
            }
            if decoded:
                columns["decoded"] = get_codec().decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = f"doc_id long, n_tokens long, ids {id_type(packed)}"
    input_df = select_texts(docs, col("doc_id").cast("long"))
    return input_df.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decoded else schema
    )


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode the ``ids`` array of each row, returning ``doc_id`` and ``text``.

    Special tokens are included in the text. Unknown and null ids are skipped, a null array is
    treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _cached_codec(encoded.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy().view("<u4")
            offsets = sizes_to_offsets(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(ids, offsets)}
            )

    input_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")


class Codec:
    """Batch encoder and decoder for a byte-level BPE vocabulary."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = Merges(np.array(rules, np.int64).reshape(-1, 3))

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }
        # Represent each added token as a one-symbol word, using a placeholder outside the alphabet.
        self._stand_ins = {
            token: chr(_ALPHABET_UPPER_BOUND + n)
            for n, token in enumerate(added_tokens)
        }
        self._symbol_of = np.array(
            [0] * _ALPHABET_UPPER_BOUND + list(added_tokens.values())
        )
        self._symbol_of[[ord(char) for char in char_to_byte]] = [
            vocabulary[c] for c in char_to_byte
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

        id_to_bytes = {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        self._bytes = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._pieces = PieceEncoder(definition)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode each text into token ids."""
        return self._pieces.encode(texts, self._encode_pieces)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, delimited by ``offsets``, into text."""
        data, byte_offsets = byte_view(
            self._bytes.take(np.minimum(ids, len(self._bytes) - 1))
        )
        text_bytes = binary_array(data, byte_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [raw.decode(errors="replace") for raw in text_bytes.to_pylist()]
            )

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        words, piece_offsets = [], [0]
        for piece in pieces:
            for part in self._added.split(piece):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                else:
                    words += [word for word, _ in self._split(part)]
            piece_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets([len(word) for word in words])
        ids, offsets = merge_words(self._symbol_of[code_points], offsets, self._merges)
        return ids.astype("<u4"), offsets[piece_offsets]


def _cached_codec(spark: SparkSession, tokenizer: str | None):
    definition = read_tokenizer(tokenizer)
    if not is_plain_byte_level(definition):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    return cache_per_worker(spark, definition, Codec)
