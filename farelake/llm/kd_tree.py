"""A kd-tree over low-dimensional points, with incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits at the median of the widest axis until each leaf has at most `leaf_size` points.

    The leaf bounding boxes partition the whole space, so unseen points also map to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._points = points
        # |p - q|^2 is the dot product of (p, |p|^2, 1) and (-2q, 1, |q|^2).
        self._expanded = np.column_stack(
            [points, (points**2).sum(axis=1), np.ones(len(points))]
        )
        self._leaves: list[np.ndarray] = []
        self._boxes: list[np.ndarray] = []
        root_box = np.outer([-np.inf, np.inf], np.ones(points.shape[1]))
        self._root = self._grow(np.arange(len(points)), root_box, max(leaf_size, 1))
        self._lower, self._upper = np.stack(self._boxes, axis=1)

    def _grow(self, rows: np.ndarray, box: np.ndarray, leaf_size: int) -> int | tuple:
        """Build a subtree and return a leaf index or (axis, split value, left node, right node).

        The left node covers values below the split value, and the right node covers the rest.
        """
        if len(rows) <= leaf_size:
            self._leaves.append(rows)
            self._boxes.append(box)
            return len(self._leaves) - 1
        axis = int(np.ptp(self._points[rows], axis=0).argmax())
        mid = len(rows) // 2
        rows = rows[np.argpartition(self._points[rows, axis], mid)]
        split_value = self._points[rows[mid], axis]
        left_box, right_box = box.copy(), box.copy()
        left_box[1, axis] = right_box[0, axis] = split_value
        children = (rows[:mid], left_box), (rows[mid:], right_box)
        return axis, split_value, *(self._grow(*child, leaf_size) for child in children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaves[rows] = node
            elif len(rows):
                axis, split_value, left, right = node
                is_left = points[rows, axis] < split_value
                stack += [(left, rows[is_left]), (right, rows[~is_left])]
        return leaves

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        deltas = np.clip(point, self._lower, self._upper) - point
        return np.einsum("ij,ij->i", deltas, deltas)

    def nearest_first(
        self, point: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all row indices and squared distances, nearest first, up to `batch_size` at a time.

        Leaves are visited lazily in order of distance, doubling in number each round. A row is
        emitted once no unvisited leaf can contain a closer one.
        """
        box_dists = self.leaf_distances(point)
        order = np.argsort(box_dists)
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        expanded_query = np.append(-2 * point, [1, point @ point])
        visited = 0
        while visited < len(order):
            new_rows = np.concatenate(
                [self._leaves[i] for i in order[visited : 2 * visited + 1]]
            )
            visited = 2 * visited + 1
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances, self._expanded.take(new_rows, axis=0) @ expanded_query
            )
            can_emit = distances <= (
                box_dists[order[visited]] if visited < len(order) else np.inf
            )
            emit_indices = np.flatnonzero(can_emit)[np.argsort(distances[can_emit])]
            for start in range(0, len(emit_indices), batch_size):
                batch = emit_indices[start : start + batch_size]
                yield rows[batch], distances[batch]
            rows = rows[~can_emit]
            distances = distances[~can_emit]
