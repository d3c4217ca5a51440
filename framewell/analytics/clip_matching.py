"""NumPy version of `framewell.analytics.reassociation` for clips processed within a single task.

The arithmetic exactly mirrors that module's joins, so both implementations assign the same ids.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from framewell.operators.batches import (
    Batches,
    slice_by_size,
    ranges,
    rebatch_by_group,
    xxhash64,
)
from framewell.operators.components import compute_star_edges

# Match cost is the position error normalized by box size, plus the absolute changes in log width
# and log height, plus a small penalty per skipped frame. Pairs above the limit are not matched.
MAX_MATCH_COST = 1.5
COST_PER_SKIPPED_FRAME = 0.05

_PAIRS_PER_BATCH = 32_768

# Offset clips by this many frames on a shared timeline so that matches never cross clips.
_CLIP_SPACING = 2**34


class _Boxes(NamedTuple):
    """Distinct boxes in ascending order of `node`."""

    node: np.ndarray
    frame: np.ndarray
    x: np.ndarray
    y: np.ndarray
    log_width: np.ndarray
    log_height: np.ndarray
    vx: np.ndarray
    vy: np.ndarray

    def at(self, indices: np.ndarray) -> "_Boxes":
        return _Boxes(*(column[indices] for column in self))

    def coming_from(self, origins: "_Boxes") -> "_Boxes":
        """Return boxes with their mean velocity since `origins`; zero if a box is its own origin."""
        frames = np.maximum(self.frame - origins.frame, 1)
        return self._replace(
            vx=(self.x - origins.x) / frames, vy=(self.y - origins.y) / frames
        )


def _argmin_by_group(group_ids: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the index of the minimum rank in each group, in ascending order of group id."""
    order = np.lexsort((rank, group_ids))
    return order[np.diff(group_ids[order], prepend=-1) > 0]


def _propose_matches(
    boxes: _Boxes, candidates: _Boxes, radius: float, max_gap: int = 0
) -> np.ndarray:
    """Match each box to its lowest-cost earlier candidate. Returns three rows: box, parent, rank."""
    frame_order = candidates.frame.argsort()
    start, end = candidates.frame[frame_order].searchsorted(
        [boxes.frame - max_gap - 1, boxes.frame]
    )
    counts = end - start
    proposals = [np.empty((3, 0), np.int64)]
    for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
        child = np.arange(chunk.start, chunk.stop).repeat(counts[chunk])
        parent = frame_order[ranges(start[chunk], counts[chunk])]
        curr = boxes.at(child)
        prev = candidates.at(parent)
        frame_delta = curr.frame - prev.frame
        dx = curr.x - (prev.x + prev.vx * frame_delta)
        dy = curr.y - (prev.y + prev.vy * frame_delta)
        position_error = np.sqrt(dx * dx + dy * dy)
        box_size = np.exp((curr.log_width + curr.log_height).astype(float) / 2)
        d_log_width = curr.log_width - prev.log_width
        d_log_height = curr.log_height - prev.log_height
        shape_cost = abs(d_log_width).astype(float) + abs(d_log_height)
        cost = (
            position_error / box_size
            + shape_cost
            + (frame_delta - 1) * COST_PER_SKIPPED_FRAME
        )
        valid = np.flatnonzero((position_error <= radius) & (cost <= MAX_MATCH_COST))
        tie_break = xxhash64(curr.node[valid], prev.node[valid]) % 2**32
        rank = ((cost[valid] * 2**24).astype(np.int64) << 32) + tie_break
        proposals.append(
            np.array([child[valid], parent[valid], rank])[
                :, _argmin_by_group(child[valid], rank)
            ]
        )
    return np.hstack(proposals)


def _resolve_chain_roots(proposals: np.ndarray, num_boxes: int) -> np.ndarray:
    """Accept the best proposal per parent and map each box to the lowest index in its chain."""
    _, parent, rank = proposals
    linked, roots = compute_star_edges(proposals[:2, _argmin_by_group(parent, rank)])
    chain_roots = np.arange(num_boxes)
    chain_roots[linked] = roots
    return chain_roots


def _assign_track_ids(boxes: _Boxes, radius: float, max_gap: int) -> np.ndarray:
    origin_idx = np.arange(len(boxes.node))
    child, parent, _ = _propose_matches(boxes, boxes, radius)
    origin_idx[child] = parent
    with_velocity = boxes.coming_from(boxes.at(origin_idx))
    chain_roots = _resolve_chain_roots(
        _propose_matches(with_velocity, with_velocity, radius), len(origin_idx)
    )

    root_ids, tracklet_idx = np.unique(boxes.node[chain_roots], return_inverse=True)
    starts = boxes.at(_argmin_by_group(tracklet_idx, boxes.frame))._replace(
        node=root_ids
    )
    ends = (
        boxes.at(_argmin_by_group(tracklet_idx, -boxes.frame))
        ._replace(node=root_ids)
        .coming_from(starts)
    )
    return root_ids[
        _resolve_chain_roots(
            _propose_matches(starts, ends, radius, max_gap), len(root_ids)
        )
    ][tracklet_idx]


def label_clips(batches: Batches, *, radius: float, max_gap: int) -> Batches:
    """Replace the last column with `rebuilt_track_id`. Each clip's rows must be contiguous.

    The last input column is a struct of `clip`, `node`, `frame_id`, `x`, `y`, `log_width` and
    `log_height`. Its `node` is null for rows without a valid box.
    """

    def find_clip_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(np.diff(batch.columns[-1].field("clip").to_numpy())) + 1

    for rows, offsets in rebatch_by_group(batches, find_clip_starts):
        last_col_idx = rows.num_columns - 1
        fields = pa.RecordBatch.from_struct_array(rows[last_col_idx])
        valid_rows = fields.append_column(
            "row", pa.array(np.arange(len(rows)))
        ).drop_null()
        _, node, frame_id, x, y, *log_dims, row_idx = (
            column.to_numpy() for column in valid_rows.columns
        )
        frame = offsets.searchsorted(row_idx, side="right") * _CLIP_SPACING + frame_id
        zero_velocity = np.zeros(len(row_idx))
        boxes = _Boxes(
            node,
            frame,
            x.astype(float),
            y.astype(float),
            *log_dims,
            zero_velocity,
            zero_velocity,
        )
        _, unique_idx, inverse_idx = np.unique(
            node, return_index=True, return_inverse=True
        )

        track_ids = fields["node"].fill_null(0).to_numpy().copy()
        track_ids[row_idx] = _assign_track_ids(boxes.at(unique_idx), radius, max_gap)[
            inverse_idx
        ]
        null_mask = fields["node"].is_null().to_numpy(zero_copy_only=False)
        yield rows.set_column(
            last_col_idx, "rebuilt_track_id", pa.array(track_ids, mask=null_mask)
        )
