"""K2-treap (Brisaboa, de Bernardo, Konow, Navarro and Seco, 2016) with top-k column search over weighted row sums.

A K2-treap is a quadtree over a sparse grid of impacts. Each node stores the highest-impact point in its region and
passes the rest to its four quadrants, so its impact is an upper bound for its subtree. A serialized node consists of a
4-bit child mask, its point's offset within the region, and its impact rank as a delta from its parent's.
"""

import io
from dataclasses import dataclass

import numpy as np

from recorte.llm.batches import lengths_to_offsets

# Each step expands the top half of a query's ranges by upper bound, but at least this many.
MIN_RANGES_PER_STEP = 4
# Shifts and masks for Morton encoding: they move bit i of a 32-bit integer to bit 2i.
BIT_SPREAD = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _spread_bits(values: np.ndarray) -> np.ndarray:
    for shift, mask in BIT_SPREAD:
        values = (values | values << shift) & mask
    return values


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def pack_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> bytes:
    """Build a treap from one or more distinct points with non-negative impacts and serialize it in level order."""
    height = int(max(rows.max(), columns.max())).bit_length()
    distinct_impacts = np.flatnonzero(np.bincount(impacts))
    ranks = np.zeros(distinct_impacts[-1] + 1, np.int64)
    ranks[distinct_impacts] = np.arange(len(distinct_impacts))
    spread_table = _spread_bits(np.arange(1 << height))
    morton_codes = spread_table[rows] << 1 | spread_table[columns]
    order = np.argsort(morton_codes)
    # In Morton order each node's points are contiguous, and their maximum key identifies the highest-impact one.
    morton_codes = morton_codes[order]
    ranks = ranks[impacts[order]]
    is_unassigned = np.ones(len(order), bool)
    keys = ranks << 32 | np.arange(len(order))

    packed = io.BytesIO()
    np.save(packed, _downcast(np.append(height, distinct_impacts)))
    parents = np.zeros(1, np.int64)
    parent_ranks = np.array([len(distinct_impacts)])
    for shift in range(height, -1, -1):
        if not len(nodes := morton_codes[is_unassigned] >> 2 * shift):
            break
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        nodes = nodes[starts]
        max_idx = np.maximum.reduceat(keys[is_unassigned], starts) & 0xFFFFFFFF
        parent_idx = np.searchsorted(parents, nodes >> 2)
        point_idx = order[max_idx]
        offset_mask = (1 << shift) - 1
        child_mask = np.zeros(4 * len(parents), bool)
        child_mask[4 * parent_idx + (nodes & 3)] = True
        rank_deltas = parent_ranks[parent_idx] - ranks[max_idx]
        for part in (
            np.packbits(child_mask),
            rank_deltas,
            rows[point_idx] & offset_mask,
            columns[point_idx] & offset_mask,
        ):
            np.save(packed, _downcast(part))
        parents, parent_ranks, is_unassigned[max_idx] = nodes, ranks[max_idx], False
    return packed.getvalue()


@dataclass
class _Frontier:
    """Unexpanded column ranges of a batch of queries, each with the traversal paths of its query's rows.

    A range starts at column `first` and spans 2^`shift` columns; `bound` is an upper bound on their scores.
    A path pairs a query `term` with the `band` (the upper or lower half of a node) that contains the term's row.
    """

    query: np.ndarray
    first: np.ndarray
    shift: np.ndarray
    bound: np.ndarray
    paths: np.ndarray
    term: np.ndarray
    band: np.ndarray

    def only(self, mask: np.ndarray) -> "_Frontier":
        *range_fields, term, band = vars(self).values()
        path_mask = np.repeat(mask, self.paths)
        range_idx = np.flatnonzero(mask)
        return _Frontier(
            *(values[range_idx] for values in range_fields),
            term[path_mask],
            band[path_mask],
        )

    @staticmethod
    def joined(*frontiers: "_Frontier") -> "_Frontier":
        return _Frontier(
            *map(
                np.concatenate,
                zip(*(vars(frontier).values() for frontier in frontiers), strict=True),
            )
        )


class Treap:
    """A treap deserialized for searching. Node 0 is an empty sentinel whose first quadrant is the whole grid."""

    def __init__(self, packed: bytes):
        stream = io.BytesIO(packed)
        header = np.load(stream).astype(np.int32)
        self.height = int(header[0])
        impact_by_rank = np.append(header[1:], np.int32(0))
        levels = [np.array([[0], [0], [len(impact_by_rank) - 1]], np.int32)]
        child_masks, shift = [], self.height
        while stream.tell() < len(packed):
            child_bits, rank_deltas, rows, columns = (np.load(stream) for _ in range(4))
            child_masks.append(
                np.unpackbits(child_bits, count=4 * levels[-1].shape[1]).view(bool)
            )
            quadrants = np.flatnonzero(child_masks[-1]).astype(np.int32)
            parent_row, parent_column, parent_rank = levels[-1].take(
                quadrants >> 2, axis=1
            )
            rows = (parent_row >> shift & ~1 | quadrants >> 1 & 1) << shift | rows
            columns = (parent_column >> shift & ~1 | quadrants & 1) << shift | columns
            levels.append(
                np.array([rows, columns, parent_rank - rank_deltas], np.int32)
            )
            shift -= 1
        self.rows, self.columns, ranks = np.hstack(levels)
        self.impacts = impact_by_rank[ranks]

        quadrants = np.zeros(4 * len(ranks), np.int32)
        quadrants[np.flatnonzero(np.concatenate(child_masks))] = np.arange(
            1, len(ranks)
        )
        # For each band, store its left and right child nodes and the maximum of their impacts.
        self._sides = quadrants[0::2].copy(), quadrants[1::2].copy()
        self._ceilings = np.maximum(*(self.impacts[side] for side in self._sides))
        self.cells_visited = 0

    def best_columns(
        self,
        lengths: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        prior_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a query-by-column score matrix. A query is `lengths` consecutive `rows` with non-negative `weights`.

        `prior_scores` holds k previously found scores per query, or zeros. A score is exact if it is in the combined
        top k of prior and new scores, including ties. Any other score is below the k-th best and may be underestimated.
        """
        num_queries = len(lengths)
        width = int(self.columns.max()) + 1
        scores = np.hstack([np.zeros((num_queries, width), np.int64), prior_scores])
        thresholds = np.maximum(prior_scores.min(axis=1), 1)
        roots = (
            np.arange(num_queries),
            np.zeros(num_queries, np.int64),
            np.full(num_queries, self.height + 1, np.int32),
        )
        frontier = _Frontier(
            *roots,
            thresholds,
            lengths,
            np.arange(len(rows)),
            np.zeros(len(rows), np.int32),
        )
        rows = rows.astype(np.int32)
        while len(frontier.query):
            is_candidate = frontier.bound >= thresholds[frontier.query]
            is_selected = is_candidate & _select_top_ranges(
                frontier.query, frontier.bound, is_candidate
            )
            selected = frontier.only(is_selected)
            halves = [
                self._descend(selected, side, rows, weights, scores, width)
                for side in (0, 1)
            ]
            frontier = _Frontier.joined(
                frontier.only(is_candidate & ~is_selected), *halves
            )
            # A threshold (the k-th best score) only needs updating if k scores exceed it and its query has ranges left.
            active_queries = np.flatnonzero(np.bincount(frontier.query))
            num_above_threshold = (scores > thresholds[:, None])[active_queries].sum(
                axis=1, dtype=np.int32
            )
            to_update = active_queries[num_above_threshold >= prior_scores.shape[1]]
            thresholds[to_update] = np.partition(scores[to_update], width, axis=1)[
                :, width
            ]
        return scores[:, :width]

    def _descend(
        self,
        ranges: _Frontier,
        side: int,
        rows: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
        width: int,
    ) -> _Frontier:
        """Return the left or right halves of `ranges`, adding visited points in each path's row to `scores`."""
        node = self._sides[side].take(ranges.band)
        valid_idx = np.flatnonzero(node > 0)
        node = node.take(valid_idx).astype(np.intp)
        term = ranges.term.take(valid_idx)
        offsets = np.searchsorted(valid_idx, lengths_to_offsets(ranges.paths))
        row = rows.take(term)
        shift = ranges.shift - 1
        path_counts = np.diff(offsets)
        self.cells_visited += len(node)

        match_idx = np.flatnonzero(self.rows.take(node) == row)
        base = ranges.query * scores.shape[1]
        weight = weights.take(term)
        matched_node = node.take(match_idx)
        score_idx = np.repeat(base, path_counts).take(match_idx) + self.columns.take(
            matched_node
        )
        np.add.at(
            scores.reshape(-1),
            score_idx,
            weight.take(match_idx) * self.impacts.take(matched_node),
        )

        band = 2 * node + (row >> np.repeat(np.maximum(shift - 1, 0), path_counts) & 1)
        max_gain = np.diff(
            lengths_to_offsets(weight * self._ceilings.take(band))[offsets]
        )
        start = ranges.first + (side << shift)
        bound = np.zeros_like(max_gain)
        active = max_gain > 0
        stop = np.minimum(start + (1 << shift), width)
        bound[active] = max_gain[active] + _range_maxima(
            scores.reshape(-1), (base + start)[active], (base + stop)[active]
        )
        return _Frontier(ranges.query, start, shift, bound, path_counts, term, band)


def _select_top_ranges(
    query: np.ndarray, bound: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return a mask selecting the top half of each query's candidate ranges by `bound`."""
    order = np.lexsort([-bound, query])
    sorted_position = np.empty(len(query), np.int64)
    sorted_position[order] = np.arange(len(query))
    quota = np.maximum(np.bincount(query, is_candidate) // 2, MIN_RANGES_PER_STEP)
    return (
        sorted_position < (lengths_to_offsets(np.bincount(query))[:-1] + quota)[query]
    )


def _range_maxima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the maximum of each slice of `values`. Slices must be disjoint, non-empty and exclude the last element."""
    order = np.argsort(starts)
    maxima = np.empty(len(starts), values.dtype)
    maxima[order] = np.maximum.reduceat(
        values, np.column_stack([starts[order], stops[order]]).ravel()
    )[::2]
    return maxima
