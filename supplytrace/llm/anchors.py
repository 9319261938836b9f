"""Split texts into passages such that identical windows fall in passages with the same anchor.

A window's *anchor* is the minimum hash of its fixed-length substrings (winnowing: Schleimer, Wilkerson
and Aiken, 2003), so it depends only on the window's content. A *passage* covers a run of consecutive windows
with the same anchor, so every window of a text starts in exactly one passage and is fully contained in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from supplytrace.llm.arrays import GOLDEN_RATIO_64, latest, mark_run_starts

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
CHUNK_SIZE = 1 << 14
# The anchor never changes within periodic text, so runs are split after this many window lengths.
MAX_RUN_LENGTH = 4


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, start, length, anchor, and whether the anchor recurs in it."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Passages:
    """Split the concatenated texts in ``data`` into passages, using windows of ``window_size`` bytes or word hashes."""
    change_points, anchors = _find_anchor_changes(data, window_size, anchor_length)
    starts = np.sort(
        np.concatenate((change_points, offsets[:-1][np.diff(offsets) >= window_size]))
    )
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    is_valid = mark_run_starts(starts) & (starts + window_size <= offsets[text_ids + 1])
    starts = starts[is_valid]
    text_ids = text_ids[is_valid]
    start_anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    is_passage_start = mark_run_starts(start_anchors) | mark_run_starts(text_ids)
    is_passage_start |= mark_run_starts(
        (starts - starts[latest(is_passage_start)]) // (MAX_RUN_LENGTH * window_size)
    )
    anchor_recurs = (
        np.diff(np.flatnonzero(is_passage_start), append=len(is_passage_start)) > 1
    )
    starts = starts[is_passage_start]
    text_ids = text_ids[is_passage_start]
    start_anchors = start_anchors[is_passage_start]
    ends = np.minimum(
        np.append(starts, len(data))[1:] + window_size - 1, offsets[text_ids + 1]
    )
    return Passages(
        text_ids,
        starts - offsets[text_ids],
        ends - starts,
        start_anchors.view(np.int64),
        anchor_recurs,
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and anchors of windows whose anchor position differs from the previous window's."""
    empty = np.empty(0, np.int64)
    chunk_results = [(empty, empty, empty.view(np.uint64))]
    # Pack each hash's position into its low bits, so ties between equal substrings resolve to the leftmost.
    position_mask = np.uint64((1 << (CHUNK_SIZE + window_size).bit_length()) - 1)
    indices = np.arange(CHUNK_SIZE + window_size, dtype=np.uint64)
    for chunk_start in range(0, len(data) - window_size + 1, CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + CHUNK_SIZE + window_size - 1],
            anchor_length,
        )
        min_hashes = _expand_by_doubling(
            hashes & ~position_mask | indices[: len(hashes)],
            1,
            window_size - anchor_length + 1,
            np.minimum,
        )
        change_points = np.flatnonzero(mark_run_starts(min_hashes))
        anchor_positions = (min_hashes[change_points] & position_mask).astype(np.int64)
        chunk_results.append(
            (
                chunk_start + change_points,
                chunk_start + anchor_positions,
                hashes[anchor_positions],
            )
        )
    change_points, anchor_positions, anchors = map(np.concatenate, zip(*chunk_results))
    is_new_position = mark_run_starts(anchor_positions)
    return change_points[is_new_position], anchors[is_new_position]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    items_per_word = 8 // data.itemsize if length >= 8 else 1
    words = np.ndarray(
        len(data) - items_per_word + 1,
        f"<u{items_per_word * data.itemsize}",
        data,
        strides=data.itemsize,
    ).astype(np.uint64)
    return _expand_by_doubling(
        words * GOLDEN_RATIO_64,
        items_per_word,
        length,
        lambda left, right: ((left ^ (left >> 29)) + right * 3) * GOLDEN_RATIO_64,
    )


def _expand_by_doubling(
    values: np.ndarray, span: int, target_span: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``span`` to ``target_span`` elements by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
