"""Per-task operations for growing one level of a regression tree: building residual histograms and finding splits."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np


class Binning(NamedTuple):
    """Cardinalities of categorical features and upper bin bounds of numeric ones. Unseen levels get a separate bin."""

    n_levels: Sequence[int]
    bounds: Sequence[np.ndarray]

    @property
    def width(self) -> int:
        return 1 + max([*self.n_levels, *map(len, self.bounds)])

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Convert a matrix of tree inputs to bin indices of shape ``(n_features, n_rows)``."""
        categorical, numeric = np.split(inputs.T, [len(self.n_levels)])
        bins = [
            np.where((0 <= codes) & (codes < n), codes, n)
            for codes, n in zip(categorical, self.n_levels, strict=True)
        ]
        return np.array(
            [*bins, *map(np.searchsorted, self.bounds, numeric)],
            np.min_scalar_type(self.width),
        )


class Tree(NamedTuple):
    """A tree stored as arrays indexed by node. ``open`` lists the nodes that can still be split.

    ``goes_right`` is a bitmask with one bit per bin. A right child's index is ``left + 1``, and a leaf's
    ``left`` points to itself.
    """

    feature: np.ndarray
    goes_right: np.ndarray
    left: np.ndarray
    value: np.ndarray
    open: np.ndarray
    depth: int

    @classmethod
    def root(cls, n_bins: int) -> Self:
        zero_idx = np.zeros(1, np.intp)
        return cls(
            zero_idx,
            np.packbits(np.zeros((1, n_bins), bool), axis=1),
            zero_idx,
            np.zeros(1),
            zero_idx,
            0,
        )

    def nodes(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row in ``row_indices``."""
        children = self.left[:, None] + np.unpackbits(self.goes_right, axis=1)
        feature_offsets = self.feature * bins.shape[1]
        node_idx = np.zeros(len(row_indices), np.intp)
        for _ in range(self.depth):
            flat_idx = _take_flat(feature_offsets, node_idx)
            flat_idx += row_indices
            node_idx *= children.shape[1]
            node_idx += _take_flat(bins, flat_idx)
            node_idx = _take_flat(children, node_idx)
        return node_idx

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return _take_flat(self.value, self.nodes(bins, np.arange(bins.shape[1])))


class TreeLevel(NamedTuple):
    """The next tree level to grow. ``subsets`` has a column of candidate features per open node, or is None for all."""

    tree: Tree
    subsets: np.ndarray | None
    binning: Binning

    @property
    def n_cells(self) -> int:
        n_features = (
            sum(map(len, self.binning)) if self.subsets is None else len(self.subsets)
        )
        return n_features * len(self.tree.open) * self.binning.width

    def histogram(
        self, bins: np.ndarray, row_indices: np.ndarray, row_stats: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Count the selected rows and sum each array in ``row_stats``, grouped by feature, open node and bin."""
        n_open = len(self.tree.open)
        n_bins = self.binning.width
        # Rows in closed nodes go to an overflow slot, which is sliced off below.
        node_slots = np.full(len(self.tree.left), n_open)
        node_slots[self.tree.open] = np.arange(n_open)
        row_slots = _take_flat(node_slots, self.tree.nodes(bins, row_indices))
        if self.subsets is not None:
            bins = [
                _take_flat(bins, _take_flat(offsets, row_slots) + row_indices)
                for offsets in self.subsets * bins.shape[1]
            ]
        elif len(row_indices) < bins.shape[1]:
            bins = [_take_flat(feature_bins, row_indices) for feature_bins in bins]
        cell_offsets = row_slots * n_bins
        cell_idx = np.empty_like(row_slots)
        n_cells = n_open * n_bins
        hist = np.empty((1 + len(row_stats), len(bins), n_cells))
        for feature_idx, feature_bins in enumerate(bins):
            np.add(cell_offsets, feature_bins, out=cell_idx)
            for stat_idx, weights in enumerate([None, *row_stats]):
                hist[stat_idx, feature_idx] = np.bincount(cell_idx, weights, n_cells)[
                    :n_cells
                ]
        return hist.reshape(-1, len(bins), n_open, n_bins)

    def split(self, hist: np.ndarray, tolerance: float) -> Tree:
        """Return a new tree with each open node split to maximize variance reduction, using the first split on ties.

        Categorical levels are sorted by their mean before splitting. If ``hist`` includes sums of squares, children
        with variance at most ``tolerance`` become leaves immediately and do not consume a feature subset.
        """
        tree = self.tree
        n_bins = self.binning.width
        n_categorical = len(self.binning.n_levels)
        features = (
            np.indices(hist.shape[1:3])[0] if self.subsets is None else self.subsets
        )
        is_categorical = features < n_categorical
        count, total = hist[:2, is_categorical]
        level_order = np.argsort(
            np.where(count > 0, total / np.maximum(count, 1), np.inf), kind="stable"
        )
        left_stats = hist.cumsum(axis=-1)
        left_stats[:, is_categorical] = np.take_along_axis(
            hist[:, is_categorical], level_order[None], axis=-1
        ).cumsum(axis=-1)
        right_stats = left_stats[..., -1:] - left_stats
        gain = (
            left_stats[0]
            * right_stats[0]
            * (_mean(left_stats) - _mean(right_stats)) ** 2
        )

        best_gain = gain.max(axis=-1)
        split_slots = np.flatnonzero(best_gain.max(axis=0) > 0)
        best_idx = best_gain.argmax(axis=0)[split_slots]
        split_feature = features[best_idx, split_slots]
        split_bin = gain[best_idx, split_slots].argmax(axis=-1)
        goes_right = np.arange(n_bins) > split_bin[:, None]
        cat_splits = np.flatnonzero(split_feature < n_categorical)
        split_level_order = level_order[
            is_categorical.cumsum().reshape(features.shape)[best_idx, split_slots][
                cat_splits
            ]
            - 1
        ]
        goes_right[cat_splits] = (
            split_level_order.argsort() > split_bin[cat_splits, None]
        )
        n_levels = np.array(self.binning.n_levels, np.intp)[split_feature[cat_splits]]
        goes_right[cat_splits, n_levels] = split_bin[cat_splits] < n_levels // 2

        child_stats = np.stack(
            [
                left_stats[:, best_idx, split_slots, split_bin],
                right_stats[:, best_idx, split_slots, split_bin],
            ],
            axis=-1,
        ).reshape(len(hist), -1)
        parents = tree.open[split_slots]
        children = len(tree.left) + np.arange(2 * len(split_slots))
        is_splittable = (
            child_stats[2] / child_stats[0] - _mean(child_stats) ** 2 > tolerance
            if len(child_stats) > 2
            else child_stats[0] > 1
        )
        new_tree = Tree(
            np.pad(tree.feature, (0, len(children))),
            np.pad(tree.goes_right, ((0, len(children)), (0, 0))),
            np.concatenate([tree.left, children]),
            np.concatenate([tree.value, _mean(child_stats)]),
            # MLlib assigns feature subsets to the most recently created nodes first.
            children[is_splittable][::-1],
            tree.depth + 1,
        )
        new_tree.value[tree.open] = _mean(left_stats[:, 0, :, -1])
        new_tree.feature[parents], new_tree.left[parents] = split_feature, children[::2]
        new_tree.goes_right[parents] = np.packbits(goes_right, axis=1)
        return new_tree


def _take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into the flattened array. Wrap mode is much faster than NumPy's bounds checking."""
    return values.take(indices, mode="wrap")


def _mean(stats: np.ndarray) -> np.ndarray:
    return stats[1] / np.maximum(stats[0], 1)
