"""Apply BPE merges in rank order using a segment tree over adjacent symbol pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into the low bits. Each
internal node stores the minimum of its children, so the root is the leftmost lowest-rank merge.
A merge updates three leaves, each in logarithmic time, so n symbols take O(n log n).
"""

import numpy as np

from spanwise.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_TOMBSTONE = -1

# Words up to this length are merged in vectorized batches, one tree per matrix row. Longer words
# are too rare to amortize the NumPy call overhead.
_VECTORIZED_LENGTH = 64
_VECTORIZED_LEAVES = 1 << 16


class Merges:
    """BPE merge table built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        self.never = len(rules)
        self.merged = rules[:, 2]
        pairs = (rules[:, 0] << 32) | rules[:, 1]
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs.tolist())}
        # Mirror the mapping in an open-addressing hash table for vectorized lookups.
        hash_bits = (8 * len(rules) + 1).bit_length()
        self._shift = np.uint64(64 - hash_bits)
        self._pairs = np.append(pairs, 0)
        slots = [self.never] * ((1 << hash_bits) + len(rules))
        initial_slots = self._homes(pairs).tolist()
        for rank in self.rank_of.values():
            slots[slots.index(self.never, initial_slots[rank])] = rank
        self._slots = np.array(slots, np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or the ``never`` sentinel if it has no merge rule."""
        pairs = (left << 32) | right
        slots = self._homes(pairs)
        ranks = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero(
            (ranks != self.never) & (self._pairs.take(ranks) != pairs)
        )
        while len(pending):
            slots[pending] += 1
            ranks[pending] = probed = self._slots.take(slots[pending])
            pending = pending[
                (probed != self.never) & (self._pairs.take(probed) != pairs[pending])
            ]
        return ranks

    def _homes(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * GOLDEN_GAMMA) >> self._shift).view(np.int64)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs within each word until no rule applies; return the new symbols and offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    n_leaves = 2
    while n_leaves <= _VECTORIZED_LENGTH:
        word_indices = np.flatnonzero((lengths > n_leaves // 2) & (lengths <= n_leaves))
        for start in range(0, len(word_indices), _VECTORIZED_LEAVES // n_leaves):
            batch = word_indices[start : start + _VECTORIZED_LEAVES // n_leaves]
            indices = concat_ranges(offsets[batch], lengths[batch])
            symbols[indices] = _merge_vectorized(
                symbols[indices], lengths[batch], n_leaves, merges
            )
        n_leaves *= 2
    for word_idx in np.flatnonzero(lengths > _VECTORIZED_LENGTH):
        word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
        symbols[word_slice] = _merge_single_word(symbols[word_slice].tolist(), merges)
    keep_mask = symbols != _TOMBSTONE
    return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]


def _merge_single_word(symbols: list[int], merges: Merges) -> list[int]:
    """Merge one word, leaving ``_TOMBSTONE`` for each symbol merged into its left neighbor."""
    n_symbols = len(symbols)
    symbols = [*symbols, _TOMBSTONE]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))

    def compute_leaf(pos: int) -> int:
        pair = (symbols[pos] << 32) | symbols[next_pos[pos]]
        return (merges.rank_of.get(pair, merges.never) << _POSITION_BITS) | pos

    tree = [0] * n_symbols + [compute_leaf(pos) for pos in range(n_symbols)]
    for node in range(n_symbols - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while (rank := tree[1] >> _POSITION_BITS) != merges.never:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = int(merges.merged[rank]), _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (max(prev_pos[left], 0), left, right):
            node = n_symbols + pos
            tree[node] = compute_leaf(pos)
            while node > 1:
                tree[node >> 1] = min(tree[node], tree[node ^ 1])
                node >>= 1
    return symbols[:n_symbols]


def _merge_vectorized(
    input_symbols: np.ndarray, lengths: np.ndarray, n_leaves: int, merges: Merges
) -> np.ndarray:
    """Vectorized ``_merge_single_word``. Each word uses ``2 * n_leaves`` cells per array."""
    row_starts = np.arange(len(lengths)) * 2 * n_leaves
    cells = np.arange(len(lengths) * 2 * n_leaves)
    symbol_positions = concat_ranges(row_starts, lengths)
    symbols = np.full(len(cells), _TOMBSTONE)
    symbols[symbol_positions] = input_symbols
    next_pos, prev_pos = cells + 1, cells - 1

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        ranks = merges.ranks(
            symbols.take(positions), symbols.take(next_pos.take(positions))
        )
        return (ranks << _POSITION_BITS) | positions

    tree = np.full(len(cells), merges.never << _POSITION_BITS)
    tree[symbol_positions + n_leaves] = compute_leaves(symbol_positions)
    word_trees = tree.reshape(-1, 2 * n_leaves)
    width = n_leaves
    while width > 1:
        children = word_trees[:, width : 2 * width]
        word_trees[:, width // 2 : width] = np.minimum(
            children[:, 0::2], children[:, 1::2]
        )
        width //= 2
    while len(
        row_starts := row_starts[
            (tree.take(row_starts + 1) >> _POSITION_BITS) != merges.never
        ]
    ):
        roots = tree.take(row_starts + 1)
        left = roots & _POSITION_MASK
        right = next_pos.take(left)
        symbols[left], symbols[right] = (
            merges.merged.take(roots >> _POSITION_BITS),
            _TOMBSTONE,
        )
        next_pos[left] = successors = next_pos.take(right)
        prev_pos[successors] = left
        for positions in (np.maximum(prev_pos.take(left), row_starts), left, right):
            nodes = positions - row_starts + n_leaves
            min_values = compute_leaves(positions)
            for _ in range(n_leaves.bit_length() - 1):
                tree[row_starts + nodes] = min_values
                min_values = np.minimum(min_values, tree.take(row_starts + (nodes ^ 1)))
                nodes >>= 1
            tree[row_starts + 1] = min_values
    return symbols[symbol_positions]
