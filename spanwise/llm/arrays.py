"""Arrow and NumPy helpers for tasks, which work on many texts at once."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanwise.llm.memory import release_free_memory

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def chunk_bounds(
    sizes: np.ndarray, max_total: int, max_items: int
) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive chunks within both limits. An oversized item stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1
        stop = max(start + 1, min(fitting, start + max_items))
        yield start, stop
        start = stop


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose ``text`` column is about as large as can be worked on in one go."""
    release_free_memory()
    rest = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*rest, batch])
        bounds = chunk_bounds(
            pc.binary_length(rows["text"]).to_numpy(), max_bytes, max_rows
        )
        *full, last = [rows.slice(start, stop - start) for start, stop in bounds]
        yield from full
        rest = [last]
    yield from rest
    release_free_memory()


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets that delimit each value."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each delimited stretch of an array."""
    bounds = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each delimited stretch of an array."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), items)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where stretches of these sizes begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = np.cumsum(sizes, dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The offsets that delimit the runs of equal neighbors."""
    opens = np.ones(len(values) + 1, bool)
    opens[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def true_runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags. No run crosses an offset."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[offsets] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``, which is read eight bytes at a time."""
    sizes = ends - starts
    cells = (sizes + 7) >> 3
    bounds = sizes_to_offsets(cells)
    ordinal = concat_ranges(0, cells)
    every_cell = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    values = every_cell[np.repeat(starts, cells) + 8 * ordinal]
    values[bounds[1:] - 1] <<= ((-sizes & 7) << 3).view(np.uint64)
    values += (ordinal + 1).view(np.uint64) * GOLDEN_GAMMA
    return mix64(np.add.reduceat(mix64(values), bounds[:-1]) + sizes.view(np.uint64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the offsets that delimit each text's words.

    Words are separated by ASCII white space, and A to Z count as their lower case.
    """
    data, offsets = byte_view(texts)
    starts, ends = true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    return hash_spans(data.tobytes().lower(), starts, ends), np.searchsorted(
        starts, offsets
    )
