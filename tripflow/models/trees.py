"""Regression trees over binned features: task-local histograms, split finding and traversal.

A histogram holds the row count and target sum for each node and feature bin. Targets are integer
multiples of ``1 / LABEL_SCALE``, so the sums are exact and the fitted tree does not depend on how
the rows are partitioned.

``codes`` is always a matrix of bin indices with shape (features, rows).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tripflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

LABEL_SCALE = 2.0**16
MAX_BINS = 255
HISTOGRAM_CELLS = 2**19
# With at least this many rows, whole-column comparisons beat per-row lookups for the top nodes.
LARGE_ROW_THRESHOLD = 4096
TOP_NODES = 63
# With at least this many rows per node, features with few bins are counted jointly as one byte.
JOINT_COUNT_ROW_THRESHOLD = 512
# With at most this many rows, a histogram is mostly empty and scanning sorted rows is faster.
FEW_ROWS = 256
SORTED_ROWS_PER_BATCH = 4096

# Rows whose ``feature`` bin is greater than ``cut`` go to node ``left + 1``, the rest to ``left``.
# A leaf has ``cut == MAX_BINS`` and its ``left`` points to itself.
NODE = np.dtype([("feature", "<i4"), ("cut", "u1"), ("left", "<i4"), ("value", "<i4")])


def _make_leaves(first_id: int, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODE)
    nodes["cut"], nodes["left"] = MAX_BINS, first_id + np.arange(len(values))
    nodes["value"] = np.rint(values)
    return nodes


def _sampling_threshold(probability: float) -> int:
    """Return the smallest integer that is at least ``probability * 2**64`` when cast to float."""
    limit = math.ceil(probability * 2.0**64)
    midpoint = (int(math.nextafter(limit, 0)) + limit) // 2
    return midpoint if float(midpoint) >= limit else midpoint + 1


def _byte_groups(bins: np.ndarray) -> list[list[int]]:
    """Group the active features so that each group's joint bin index fits in one byte."""
    groups, sizes = [], bins.tolist()
    for feature in sorted(
        np.flatnonzero(bins).tolist(), key=sizes.__getitem__, reverse=True
    ):
        for group in groups:
            if (
                sizes[feature] > 1
                and math.prod(sizes[i] for i in (*group, feature)) <= 256
            ):
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def _compute_histograms_jointly(
    codes, bins: list[int], entries, hist_idx, nodes: int
) -> Iterator[np.ndarray]:
    """Yield each feature's histograms as the marginals of a single joint histogram."""
    joint_codes = codes[0]
    for feature_codes, num_bins in zip(codes[1:], bins[1:]):
        joint_codes = joint_codes * num_bins + feature_codes
    joint_hist = np.zeros(nodes * math.prod(bins), complex)
    np.add.at(
        joint_hist,
        hist_idx * math.prod(bins) + joint_codes if nodes > 1 else joint_codes,
        entries,
    )
    for num_bins in bins:
        joint_hist = joint_hist.reshape(nodes, num_bins, -1)
        yield joint_hist.sum(axis=2)
        joint_hist = joint_hist.sum(axis=1)


def _pack_entries(entries: np.ndarray, count_bits: int) -> np.ndarray:
    """Pack entries into int64, halving their size, with the count in the lowest ``count_bits``."""
    return entries.imag.astype(np.int64) << count_bits | entries.real.astype(np.int64)


def _unpack_totals(packed: np.ndarray, count_bits: int) -> np.ndarray:
    return (packed & 2**count_bits - 1) + 1j * (packed >> count_bits)


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices must be valid: wrap mode skips bounds errors for speed."""
    return values.take(places, -1, mode="wrap")


@dataclass
class Tree:
    nodes: np.ndarray

    @classmethod
    def constant(cls, value: float) -> "Tree":
        return cls(_make_leaves(0, np.array([value])))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Tree":
        return cls(np.frombuffer(data, NODE))

    def _route_top(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's path through the top nodes (one bit per level) and each path's end node.

        Node membership is stored as a bitmap, so only the comparison needs a full byte per row.
        """
        num_rows = codes.shape[1]
        end_nodes = np.zeros(256, np.intp)
        right_masks = {}
        frontier = {0: (np.uint8(255), 0, 0)}
        top_nodes = self.nodes[: TOP_NODES if num_rows >= LARGE_ROW_THRESHOLD else 0]
        for node_id, (feature, cut, left, _) in enumerate(top_nodes.tolist()):
            if cut < MAX_BINS and node_id in frontier:
                node_mask, level, path = frontier.pop(node_id)
                right_mask = np.packbits(codes[feature] > cut) & node_mask
                right_path = path | 1 << level
                right_masks[level] = (
                    right_masks[level] | right_mask
                    if level in right_masks
                    else right_mask
                )
                end_nodes[path], end_nodes[right_path] = left, left + 1
                if level < 7:
                    frontier[left] = node_mask ^ right_mask, level + 1, path
                    frontier[left + 1] = right_mask, level + 1, right_path
        paths = np.zeros(num_rows, np.uint8)
        for level, right_mask in right_masks.items():
            paths += np.unpackbits(right_mask, count=num_rows) * (1 << level)
        return paths, end_nodes

    def _descend(self, codes: np.ndarray, node: np.ndarray) -> np.ndarray:
        rows = np.arange(len(node))
        flat_codes = codes.ravel()
        offset = self.nodes["feature"].astype(np.intp) * len(node)
        cut = self.nodes["cut"].copy()
        left = self.nodes["left"].astype(np.intp)
        while (threshold := pick(cut, node)).min(initial=MAX_BINS) < MAX_BINS:
            node = pick(left, node) + (
                pick(flat_codes, pick(offset, node) + rows) > threshold
            )
        return node

    def look_up(self, codes: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Return the element of ``node_values`` for the leaf that each row reaches."""
        paths, end_nodes = self._route_top(codes)
        if 2 * np.count_nonzero(end_nodes[1:]) + 1 == len(self.nodes):
            return pick(node_values[end_nodes], paths)
        return pick(node_values, self._descend(codes, pick(end_nodes, paths)))

    def route(self, codes: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
        """Return each row's leaf ID, traversing from the root or from the row's ``start`` node."""
        if start is None:
            return self.look_up(codes, np.arange(len(self.nodes)))
        return self._descend(codes, start)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.look_up(codes, self.nodes["value"].astype(float))

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["cut"] == MAX_BINS)

    def branch(self, parents, features, cuts, child_values: np.ndarray) -> np.ndarray:
        """Split each parent into two new leaves and return their IDs, alternating left and right."""
        first_id = len(self.nodes)
        # NumPy copies raw bytes much faster than structured arrays.
        parts = self.nodes.view(np.uint8), _make_leaves(first_id, child_values).view(
            np.uint8
        )
        self.nodes = np.concatenate(parts).view(NODE)
        children = np.arange(first_id, len(self.nodes))
        self.nodes["feature"][parents], self.nodes["cut"][parents] = features, cuts
        self.nodes["left"][parents] = children[::2]
        return children

    def grafted(self, subtrees: dict[int, "Tree"]) -> "Tree":
        """Return a copy of this tree with the given leaves replaced by subtrees."""
        parts = [self.nodes.copy()]
        num_nodes = len(self.nodes)
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = subtree.nodes.copy()
            reindexed["left"] += num_nodes - 1 if len(reindexed) > 1 else leaf
            parts[0][leaf] = reindexed[0]
            parts.append(reindexed[1:])
            num_nodes += len(reindexed) - 1
        return Tree(np.concatenate(parts))


@dataclass(frozen=True)
class TreePlan:
    """Hyperparameters and feature and row sampling settings for a single tree.

    ``bins`` is the number of bins per feature, or 0 for an excluded feature. ``draw_chances`` holds
    the cumulative probabilities of sampling a row 0, 1, 2... times; the draw is determined by the
    row's key and the odd multiplier ``shuffler``. Leaf values are regularized by ``l1`` and ``l2``
    and scaled by the learning ``rate``.
    """

    bins: np.ndarray
    draw_chances: np.ndarray
    shuffler: np.uint64
    max_depth: int
    min_leaf_rows: int
    l1: float = 0.0
    l2: float = 0.0
    rate: float = 1.0

    def copies(self, keys: np.ndarray) -> np.ndarray:
        """Return each row's sample weight: the number of times it is drawn."""
        draws = keys * self.shuffler
        weights = np.zeros(len(keys), np.uint8)
        for probability in self.draw_chances.tolist():
            weights += (draws >= _sampling_threshold(probability)).view(np.uint8)
        return weights

    def entries(self, keys: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Encode each row's sample weight (real part) and weighted target (imaginary part).

        A single complex addition then updates both a bin's row count and its target sum.
        """
        entries = self.copies(keys).astype(complex)
        np.multiply(entries.real, target, out=entries.imag)
        return entries

    def _shrunk(self, sums: np.ndarray) -> np.ndarray:
        l1_penalty = self.l1 * LABEL_SCALE
        return sums - np.clip(sums, -l1_penalty, l1_penalty) if l1_penalty else sums

    def values(self, totals: np.ndarray) -> np.ndarray:
        return (
            self.rate * self._shrunk(totals.imag) / np.maximum(totals.real + self.l2, 1)
        )

    def _explained(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return a leaf's reduction in regularized squared error, or NaN if it has too few rows."""
        weight = np.where(rows < self.min_leaf_rows, np.nan, rows + self.l2)
        return np.square(self._shrunk(sums)) / weight

    @cached_property
    def _groups(self) -> list[list[int]]:
        return _byte_groups(self.bins)

    def count(self, codes, entries, hist_idx, hists: np.ndarray) -> None:
        """Accumulate each row into ``hists`` at its ``hist_idx``. ``hists`` must be contiguous."""
        (num_nodes, total_bins), bin_offsets = (
            hists.shape,
            np.cumsum(self.bins) - self.bins,
        )
        is_dense = len(entries) >= JOINT_COUNT_ROW_THRESHOLD * num_nodes
        node_offsets = hist_idx * total_bins
        for group in self._groups if is_dense else np.argwhere(self.bins).tolist():
            if len(group) == 1:
                cells = (
                    node_offsets + codes[group[0]] if num_nodes > 1 else codes[group[0]]
                )
                np.add.at(hists.ravel()[bin_offsets[group[0]] :], cells, entries)
                continue
            marginals = _compute_histograms_jointly(
                codes[group], self.bins[group].tolist(), entries, hist_idx, num_nodes
            )
            for offset, marginal in zip(bin_offsets[group], marginals):
                hists[:, offset : offset + marginal.shape[1]] += marginal

    def histograms(
        self, codes, entries, node, parents
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (node IDs, histograms) for ``parents``, which must be in ascending order."""
        node_to_hist = np.zeros(
            max(node.max(initial=0), parents.max(initial=0)) + 1, np.intp
        )
        total_bins = self.bins.sum()
        is_sampled = entries.real > 0
        batch_size = max(HISTOGRAM_CELLS // total_bins, 1)
        for start in range(0, len(parents), batch_size):
            batch = parents[start : start + batch_size]
            node_to_hist[:] = -1
            node_to_hist[batch] = np.arange(len(batch))
            inputs = codes, entries, (hist_idx := pick(node_to_hist, node))
            if len(rows := np.flatnonzero((hist_idx >= 0) & is_sampled)) < len(node):
                inputs = (pick(values, rows) for values in inputs)
            self.count(*inputs, hists := np.zeros((len(batch), total_bins), complex))
            yield batch, hists

    def best_splits(self, hists: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the best split for each histogram, omitting those where no split reduces the error.

        Returns the histogram indices, split features, cut points and child totals (alternating left
        and right). Overwrites ``hists``.
        """
        bins = self.bins
        bin_to_feature = np.repeat(np.arange(len(bins)), bins)
        bin_offsets = np.cumsum(bins) - bins
        totals = hists[:, : bins[bin_to_feature[0]]].sum(axis=1, keepdims=True)
        # Each feature's bins sum to the node total, so this resets the cumulative sum per feature.
        hists[:, bin_offsets[bins > 0][1:]] -= totals
        left = np.cumsum(hists, axis=1, out=hists)
        gain = self._explained(left.real, left.imag)
        gain += self._explained(totals.real - left.real, totals.imag - left.imag)
        best = np.fmax(gain, 0, out=gain).argmax(axis=1)
        parent_gain = self._explained(totals.real, totals.imag).ravel()
        to_split = np.flatnonzero(gain[np.arange(len(best)), best] > parent_gain)
        best = best[to_split]
        child_totals = np.column_stack(
            [left[to_split, best], totals[to_split, 0] - left[to_split, best]]
        ).ravel()
        return (
            to_split,
            bin_to_feature[best],
            best - bin_offsets[bin_to_feature[best]],
            child_totals,
        )

    def _best_sorted_splits(
        self, bins, packed, starts, sizes
    ) -> tuple[np.ndarray, ...]:
        """Find splits like ``best_splits``, using each feature's rows ordered by node and bin.

        Only evaluates cut points that leave enough rows in both children. Overwrites ``packed``,
        whose entries hold the count in their lowest 16 bits.
        """
        packed_totals = np.add.reduceat(packed[0], starts)
        num_rows = bins.shape[1]
        packed[:, starts[1:]] -= packed_totals[:-1]
        cum_totals = np.cumsum(packed, axis=1, out=packed)
        node, left_counts = np.repeat(np.arange(len(sizes)), sizes), cum_totals.astype(
            np.uint16
        )
        is_valid = (
            np.minimum(
                left_counts, pick(packed_totals.astype(np.uint16), node) - left_counts
            )
            >= self.min_leaf_rows
        )
        is_valid[:, :-1] &= bins[:, :-1] != bins[:, 1:]
        candidates = np.flatnonzero(is_valid)
        node, left = pick(node, candidates - candidates // num_rows * num_rows), pick(
            cum_totals.ravel(), candidates
        )
        gain, right_gain = (
            np.square(self._shrunk((side >> 16).astype(float)))
            / (side.astype(np.uint16) + float(self.l2))
            for side in (left, pick(packed_totals, node) - left)
        )
        max_gain = np.zeros(len(sizes))
        totals = _unpack_totals(packed_totals, 16)
        np.maximum.at(max_gain, node, np.add(gain, right_gain, out=gain))
        max_gain[~(max_gain > self._explained(totals.real, totals.imag))] = np.nan
        tied = np.flatnonzero(gain == pick(max_gain, node))
        to_split, first_idx = np.unique(node[tied], return_index=True)
        best = tied[first_idx]
        child_totals = _unpack_totals(
            np.column_stack([left[best], packed_totals[to_split] - left[best]]).ravel(),
            16,
        )
        return (
            to_split,
            candidates[best] // num_rows,
            bins.take(candidates[best]),
            child_totals,
        )

    def _grow_small(self, tree: Tree, codes, entries, node, depth) -> None:
        """Finish growing small nodes without histograms. ``node`` and ``depth`` are given per row.

        Each feature keeps its own sorted row indices, with the row's bin packed in the lowest byte.
        """
        active_features = np.flatnonzero(self.bins)
        packed = _pack_entries(entries, 16)
        ranks = np.unique(node, return_inverse=True)[1] << 8
        sort_keys = (
            ranks.astype(np.min_scalar_type(ranks.max() + 255)) | codes[active_features]
        )
        order = sort_keys.argsort(axis=1, kind="stable")
        order = order.astype(np.uint32) << 8 | np.array(
            list(map(pick, codes[active_features], order))
        )
        while order.size:
            rows = (order >> 8).astype(np.intp)
            bounds = np.flatnonzero(np.diff(node[rows[0]], prepend=-1, append=-1))
            starts = bounds[:-1]
            sizes = bounds[1:] - bounds[:-1]
            sorted_inputs = order.astype(np.uint8), pick(packed, rows)
            to_split, features, cuts, child_totals = self._best_sorted_splits(
                *sorted_inputs, starts, sizes
            )
            parents = node[rows[0, starts[to_split]]]
            children = tree.branch(
                parents, active_features[features], cuts, self.values(child_totals)
            )
            split_rows = rows[
                0, np.repeat(np.bincount(to_split, minlength=len(sizes)) > 0, sizes)
            ]
            split_idx = np.repeat(np.arange(len(to_split)), sizes[to_split])
            child_idx = 2 * split_idx + (
                codes[active_features[features][split_idx], split_rows]
                > cuts[split_idx]
            )
            node[split_rows], depth = children[child_idx], depth + 1
            is_splittable = (child_totals.real >= 2 * self.min_leaf_rows)[child_idx]
            is_splittable &= depth[split_rows] < self.max_depth
            directions = np.zeros(len(node), np.uint8)
            directions[split_rows] = is_splittable * (1 + child_idx % 2)
            sorted_directions = pick(directions, rows)
            halves = (
                pick(order.ravel(), np.flatnonzero(sorted_directions == side))
                for side in (1, 2)
            )
            order = np.hstack(
                [half.reshape(len(active_features), -1) for half in halves]
            )

    def _level(
        self, codes, entries, node, parents, pairs, pair_hists
    ) -> Iterable[tuple]:
        """Build one level's histograms like ``histograms``, using histogram subtraction if possible.

        For each (smaller, larger) sibling pair in ``pairs``, only the smaller node is counted. The
        larger one is derived by subtraction from their combined histogram in ``pair_hists``.
        """
        if not len(pairs) or len(parents) * self.bins.sum() > HISTOGRAM_CELLS:
            return self.histograms(codes, entries, node, parents)
        smaller, larger = parents.searchsorted(pairs.T)
        ((batch, batch_hists),) = self.histograms(
            codes, entries, node, np.delete(parents, larger)
        )
        hists = np.empty((len(parents), batch_hists.shape[1]), complex)
        hists[parents.searchsorted(batch)] = batch_hists
        hists[larger] = pair_hists - hists[smaller]
        return [(parents, hists)]

    def grow(self, codes: np.ndarray, entries: np.ndarray, depth: int = 0) -> Tree:
        """Grow the subtree of a node at ``depth`` whose rows are all in local memory."""
        sampled = np.flatnonzero(entries.real)
        codes = pick(codes, sampled)
        entries = entries[sampled]
        node = np.zeros(len(sampled), np.intp)
        tree = Tree.constant(self.values(entries.sum()))
        parents = np.zeros(1, np.intp)
        small_node_depths = np.zeros(1, np.intp)
        pairs = ()
        pair_hists = ()
        while len(parents) and (depth := depth + 1) <= self.max_depth:
            next_parents = []
            for batch, hists in self._level(
                codes, entries, node, parents, pairs, pair_hists
            ):
                to_split, features, cuts, child_totals = self.best_splits(hists.copy())
                children = tree.branch(
                    batch[to_split], features, cuts, self.values(child_totals)
                )
                is_splittable = (child_totals.real >= 2 * self.min_leaf_rows) & (
                    depth < self.max_depth
                )
                is_large = is_splittable & (child_totals.real > FEW_ROWS)
                next_parents.append(children[is_large])
                small_node_depths = np.append(
                    small_node_depths, depth * (is_splittable & ~is_large)
                )
                both_large = is_large[::2] & is_large[1::2]
                size_order = child_totals.reshape(-1, 2).argsort()
                pairs = (children[::2, None] + size_order)[both_large]
                pair_hists = hists[to_split[both_large]]
            parents = np.concatenate(next_parents)
            node = tree.route(codes, node) if depth < self.max_depth else node
        rows = np.flatnonzero(small_node_depths[node])
        batch_ids = (
            np.bincount(node[rows]).cumsum()[node[rows]] // SORTED_ROWS_PER_BATCH
        )
        for idx in (rows[batch_ids == batch_id] for batch_id in np.unique(batch_ids)):
            self._grow_small(
                tree,
                codes.take(idx, 1),
                entries[idx],
                node[idx],
                small_node_depths[node[idx]],
            )
        return tree


def predict_ensemble(trees: Iterable[Tree], codes: np.ndarray) -> np.ndarray:
    return sum((tree.predict(codes) for tree in trees), np.zeros(codes.shape[1]))


def to_bin_codes(vectors: pa.ListArray, edges: list[np.ndarray]) -> np.ndarray:
    columns = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges)).T
    return np.array(
        [cuts.searchsorted(column) for cuts, column in zip(edges, columns)], np.uint8
    )
