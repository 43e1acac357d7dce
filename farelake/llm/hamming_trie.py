"""A binary trie over sorted 64-bit keys, for self-joins within a Hamming distance."""

import numpy as np

_PAIR_BATCH_SIZE = 1 << 16


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values ^ values >> np.uint64(1)


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's groups (union-find). `roots` maps an index to its group's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


class HammingTrie:
    """Path-compressed tries over slices of sorted, distinct keys. Node n is the root of slice n.

    Each node covers a range of keys. Its `_fixed` mask marks the bits on which they all agree: the
    common prefix, plus any other shared bits, which only allow earlier pruning.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray) -> None:
        self._n_keys = len(keys)
        self._n_roots = len(offsets) - 1
        adjacent_xor = np.append(keys[1:] ^ keys[:-1], np.uint64(0))
        levels, n_nodes = [], 0
        first, last = offsets[:-1], offsets[1:] - 1
        while len(first):
            is_internal = first < last
            varying_bits = np.bitwise_or.reduceat(
                adjacent_xor, np.column_stack([first, last]).ravel()
            )[::2]
            varying_bits[~is_internal] = 0
            n_nodes += len(first)
            children = np.where(
                is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), 0
            )
            levels.append((first, last, ~varying_bits, children))
            suffix_mask = _highest_bit(varying_bits[is_internal]) - np.uint64(1)
            split = np.searchsorted(keys, keys[last[is_internal]] & ~suffix_mask)
            first = np.column_stack([first[is_internal], split]).ravel()
            last = np.column_stack([split - 1, last[is_internal]]).ravel()
        self._first, self._last, self._fixed, self._child = map(
            np.concatenate, zip(*levels)
        )
        self._bits = keys[self._first]
        self._width = self._last - self._first

    def groups_within(self, max_distance: int) -> np.ndarray:
        """Self-join each trie and return the lowest index in each key's connected component.

        Two keys diverge at exactly one node, so it is enough to join each node's two children.
        """
        children = self._child[self._width > 0]
        return self._join(children, children + 1, max_distance)

    def groups_between(
        self, left_root: int, right_root: int, max_distance: int
    ) -> np.ndarray:
        """Like `groups_within`, but link only keys of one trie with keys of another."""
        return self._join(np.array([left_root]), np.array([right_root]), max_distance)

    def _join(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Traverse node pairs depth-first, pruning those that cannot be within `max_distance`.

        A pair is also skipped once all its keys are in the same component, so a dense cluster is
        connected without visiting all its pairs.
        """
        roots = run_ids = np.arange(self._n_keys)
        stack = [(left_nodes, right_nodes)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIR_BATCH_SIZE:
                stack.append((a[:-_PAIR_BATCH_SIZE], b[:-_PAIR_BATCH_SIZE]))
                a = a[-_PAIR_BATCH_SIZE:]
                b = b[-_PAIR_BATCH_SIZE:]
            differing_bits = (
                (self._bits[a] ^ self._bits[b]) & self._fixed[a] & self._fixed[b]
            )
            in_range = np.bitwise_count(differing_bits) <= max_distance
            a, b = a[in_range], b[in_range]
            connected = roots[self._first[a]] == roots[self._first[b]]
            for nodes in (a, b):
                connected &= run_ids[self._first[nodes]] == run_ids[self._last[nodes]]
            a, b = a[~connected], b[~connected]
            a_is_wider = self._width[a] >= self._width[b]
            wider = np.where(a_is_wider, a, b)
            narrower = np.where(a_is_wider, b, a)
            is_leaf = self._width[wider] == 0
            if is_leaf.any():
                roots = _union_groups(
                    roots.copy(), self._first[a[is_leaf]], self._first[b[is_leaf]]
                )
                run_ids = np.cumsum(np.append(0, roots[1:] != roots[:-1]))
            if not is_leaf.all():
                child = self._child[wider[~is_leaf]]
                other_node = narrower[~is_leaf]
                stack.append(
                    (np.concatenate([child, child + 1]), np.tile(other_node, 2))
                )
        return roots
