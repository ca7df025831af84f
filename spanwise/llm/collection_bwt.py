"""Build the Burrows-Wheeler transform (BWT) and LCP array of many short strings, column by column.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each iteration reads one more
symbol from every string, right to left, and inserts the suffixes that start there. Both arrays are
stored in a file that is read and written once per iteration, page by page, so an iteration keeps
only a few values per string in memory.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spanwise.llm.arrays import sizes_to_offsets
from spanwise.llm.shared_files import Tape

# Sentinel BWT symbol for a suffix that spans its whole string. This byte never occurs in UTF-8.
END_MARKER = 0xFF

_PAGE_ROWS = 1 << 18


class _Suffixes(NamedTuple):
    """Suffixes to insert: their row indices and their LCP values with the rows above and below."""

    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def transform(
    strings: np.ndarray, lengths: np.ndarray, tape: Tape, page_rows: int = _PAGE_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and LCP array of a byte matrix's rows, which must be sorted longest first.

    The first rows of the result are the strings' empty suffixes, in input order.
    """
    columns = np.ascontiguousarray(strings.T)
    string_ids, num_rows = np.empty(0, np.int64), 0
    suffixes = _Suffixes(string_ids, np.empty(0, np.uint8), np.empty(0, np.uint8))
    for column in range(int(lengths[0]), -1, -1):
        new_string_ids = np.arange(len(string_ids), np.count_nonzero(lengths >= column))
        zero_lcp = np.zeros(len(new_string_ids), np.uint8)
        string_ids = np.concatenate([new_string_ids, string_ids])
        suffixes = _Suffixes(
            np.concatenate([new_string_ids, suffixes.row + len(string_ids)]),
            np.concatenate([zero_lcp, suffixes.above]),
            np.concatenate([zero_lcp, suffixes.below]),
        )
        symbols = (
            columns[column - 1].take(string_ids)
            if column
            else np.full(len(string_ids), END_MARKER, "u1")
        )
        num_rows += len(string_ids)
        with tape.rewrite() as (source, sink):
            extender = _SuffixExtender(len(string_ids))
            for low in range(0, num_rows, page_rows):
                page, first_id, positions = _merge(
                    source, low, min(low + page_rows, num_rows), suffixes, symbols
                )
                sink.write(page)
                extender.scan(page, first_id, positions)
        order = np.argsort(symbols, kind="stable")
        string_ids = string_ids.take(order)
        suffixes = _Suffixes(
            *[values.take(order) for values in extender.result(symbols)]
        )
    interleaved = np.frombuffer(tape.read(), np.uint8)
    return interleaved[0::2].copy(), interleaved[1::2].copy()


def prefix_classes(
    bwt: np.ndarray, lcp: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Assign each string and offset an equivalence class id based on the next ``depth`` bytes.

    The id is 0 where fewer bytes remain. The suffix array is recovered by following the LF mapping.
    """
    count = len(lengths)
    lf_mapping = np.zeros(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")[:-count]] = np.arange(
        count, len(bwt), dtype=np.int32
    )
    interval_ids = np.cumsum(lcp < depth, dtype=np.int32)
    classes = np.zeros((count, lengths[0] - depth + 1), np.int32)
    rows = np.arange(count)
    for length in range(1, int(lengths[0]) + 1):
        num_active = np.count_nonzero(lengths >= length)
        rows = lf_mapping.take(rows[:num_active])
        if length >= depth:
            classes[np.arange(num_active), lengths[:num_active] - length] = (
                interval_ids.take(rows)
            )
    return classes


def _merge(
    source: pa.NativeFile, low: int, high: int, suffixes: _Suffixes, symbols: np.ndarray
) -> tuple[np.ndarray, int, np.ndarray]:
    """Merge existing rows and new suffixes into one page.

    Returns the page, the id of its first new suffix, and the positions of the new suffixes in it.
    Each row is two bytes: the symbol preceding the suffix, then the LCP with the row above.
    """
    first_id, stop_id = np.searchsorted(suffixes.row, (low, high))
    positions = suffixes.row[first_id:stop_id] - low
    is_existing = np.ones(high - low, bool)
    is_existing[positions] = False
    page = np.empty(high - low, "<u2")
    page[is_existing] = np.frombuffer(
        source.read(2 * (high - low - len(positions))), "<u2"
    )
    bwt = page.view(np.uint8)[0::2]
    lcp = page.view(np.uint8)[1::2]
    preceding = slice(*np.searchsorted(suffixes.row, (low - 1, high - 1)))
    lcp[suffixes.row[preceding] + (1 - low)] = suffixes.below[preceding]
    bwt[positions], lcp[positions] = (
        symbols[first_id:stop_id],
        suffixes.above[first_id:stop_id],
    )
    return page, first_id, positions


class _SuffixExtender:
    """Computes, page by page, the row and LCP values of each new suffix extended by one symbol.

    The row is derived from the rank of the symbol. The extended suffix's neighbors come from the
    nearest rows with the same symbol, and each LCP is one more than the minimum between those rows.
    """

    def __init__(self, count: int) -> None:
        self._rank = np.zeros(count, np.int64)
        self._above = np.zeros(count, np.uint8)
        self._below = np.zeros(count, np.uint8)
        self._seen = np.zeros(256, np.int64)
        # Earlier pages are reduced to the last row of each symbol, with the minimum LCP since the
        # previous retained row. New suffixes among these rows still need their LCP below.
        self._past_symbol = self._past_lcp = np.empty(0, np.uint8)
        self._waiting_place = self._waiting = np.empty(0, np.int64)

    def scan(self, page: np.ndarray, first_id: int, positions: np.ndarray) -> None:
        """Process the next page, whose new suffixes have ids starting at ``first_id``."""
        bwt = np.concatenate([self._past_symbol, page.astype(np.uint8)])
        lcp = np.concatenate(
            [self._past_lcp, (page >> 8).astype(np.uint8), np.zeros(1, np.uint8)]
        )
        suffix_ids = np.concatenate(
            [self._waiting, np.arange(first_id, first_id + len(positions))]
        )
        positions = np.concatenate(
            [self._waiting_place, positions + len(self._past_symbol)]
        )
        is_new = np.zeros(len(bwt), bool)
        id_by_row = np.empty(len(bwt), np.int64)
        is_new[positions], id_by_row[positions] = True, suffix_ids

        order = np.argsort(bwt, kind="stable")
        starts = np.searchsorted(bwt, np.arange(256, dtype=np.uint8), sorter=order)
        stops = np.append(starts[1:], len(bwt))
        sorted_pos = np.flatnonzero(is_new.take(order))
        rows = order.take(sorted_pos)
        sorted_ids = id_by_row.take(rows)
        symbols = bwt.take(rows).astype(np.intp)
        self._seen[self._past_symbol] -= 1
        self._rank[sorted_ids] = sorted_pos + (self._seen - starts).take(symbols)
        self._seen += stops - starts

        has_above = sorted_pos > starts.take(symbols)
        has_below = sorted_pos + 1 < stops.take(symbols)
        bounds = np.column_stack(
            [
                order.take(sorted_pos - has_above),
                rows,
                order.take(sorted_pos + has_below),
            ]
        )
        extended_lcp = np.minimum.reduceat(lcp[1:], bounds.ravel()) + np.uint8(1)
        self._above[sorted_ids] |= extended_lcp[0::3] * has_above
        self._below[sorted_ids] = extended_lcp[1::3] * has_below

        last_rows = np.sort(order.take(stops[stops > starts] - 1))
        self._past_symbol = bwt.take(last_rows)
        self._past_lcp = np.minimum.reduceat(lcp[:-1], np.append(0, last_rows[:-1] + 1))
        self._waiting_place = np.flatnonzero(is_new.take(last_rows))
        self._waiting = id_by_row.take(last_rows[self._waiting_place])

    def result(self, symbols: np.ndarray) -> _Suffixes:
        """Return the extended suffixes, with rows relative to the end of the empty suffixes."""
        rows = sizes_to_offsets(self._seen).take(symbols) + self._rank
        return _Suffixes(rows, self._above, self._below)
