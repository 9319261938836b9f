"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement (Holt and McMillan, 2014).

Suffixes are sorted only within a shard. The merge does not reread the text: pass ``h`` sorts the shards'
rows by their first ``h + 1`` symbols using the order by the first ``h``. The pass that first separates two
adjacent rows gives the length of their longest common prefix, or LCP (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from supplytrace.llm.arrays import (
    latest,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mark_run_starts,
    stable_argsort,
)

# A shard is raw bytes or an array of small integer IDs for longer tokens, such as words.
Shard = bytes | np.ndarray

# Value v is encoded as symbol v + 1. END_SYMBOL terminates each shard and matches nothing, not even itself.
END_SYMBOL = 0
FIRST_SORT_BITS = 45


class ShardTransforms(NamedTuple):
    """Concatenated per-shard BWTs. Each row has a shard ID, a suffix start offset and the preceding symbol."""

    shard: np.ndarray
    start: np.ndarray
    symbol: np.ndarray


class MergeResult(NamedTuple):
    """The source row at each merged position, and its LCP length with the row at the previous position."""

    interleave: np.ndarray
    common: np.ndarray


def transform(shards: Sequence[Shard]) -> ShardTransforms:
    """Compute the BWT of each shard independently."""
    sizes = np.array([len(shard) + 1 for shard in shards])
    offsets = lengths_to_offsets(sizes)
    shard_ids = lengths_to_segment_ids(sizes)
    values = np.concatenate(list(map(memoryview, shards)))
    symbols = values.astype(np.min_scalar_type(int(values.max(initial=0)) + 1)) + 1
    text = np.insert(symbols, np.cumsum(sizes - 1), END_SYMBOL)
    suffix_array = _sort_within_shards(text, shard_ids)
    return ShardTransforms(
        shard_ids, suffix_array - offsets[shard_ids], text[suffix_array - 1]
    )


def _sort_within_shards(text: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Build per-shard suffix arrays by prefix doubling, re-sorting only the suffixes that are still tied."""
    bits_per_symbol = int(text.max(initial=1)).bit_length()
    size = len(text)
    depth = FIRST_SORT_BITS // bits_per_symbol
    keys, padded = shard_ids, np.pad(text, (0, depth))
    for offset in range(depth):
        keys = keys << bits_per_symbol | padded[offset : offset + size]
    suffix_array = np.arange(size)
    positions = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(positions):
        order = np.argsort(keys)
        suffix_array[positions] = tied_suffixes = suffix_array[positions][order]
        is_run_start = mark_run_starts(keys[order])
        rank[tied_suffixes] = positions[latest(is_run_start)]
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        positions = positions[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + depth]
        depth = depth * 2
    return suffix_array


def merge_transforms(
    transforms: ShardTransforms, shard_groups: np.ndarray, max_depth: int
) -> MergeResult:
    """Merge the BWTs within each group, ordering suffixes by their first ``max_depth`` symbols.

    ``shard_groups`` holds each shard's group ID, in ascending order. All groups are refined together, and
    ``transforms.symbol[interleave]`` is their merged BWT. LCP lengths are capped at ``max_depth``.
    """
    size = len(transforms.symbol)
    symbol_order = _argsort_within_groups(transforms.shard, transforms.symbol)
    first_symbol = transforms.symbol[symbol_order]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size)

    group_ids = shard_groups[transforms.shard]
    interleave = _argsort_within_groups(group_ids, first_symbol)
    is_block_start = (
        mark_run_starts(group_ids)
        | mark_run_starts(first_symbol[interleave])
        | (first_symbol[interleave] == END_SYMBOL)
    )
    lcp = np.where(is_block_start, 0, max_depth)
    # Rows that are still tied form a block, identified by its start position.
    block_ids = np.empty(size, np.int64)
    block_ids[interleave] = latest(is_block_start)

    # The block for prefix "cw" can only split one pass after the block for "w" does, so skip all other blocks.
    split_rows = interleave
    for depth in range(1, max_depth):
        prev_symbols = transforms.symbol[split_rows]
        tail_rows = split_rows[
            np.argsort(prev_symbols, kind="stable")[
                np.count_nonzero(prev_symbols == END_SYMBOL) :
            ]
        ]
        rows = lf_mapping[tail_rows]
        is_block_start = mark_run_starts(block_ids[rows])
        is_split_point = mark_run_starts(block_ids[tail_rows]) & ~is_block_start
        if not is_split_point.any():
            break
        members = _find_split_block_members(is_block_start, is_split_point)
        split_rows = rows[members]
        is_block_start = is_block_start[members]
        is_split_point = is_split_point[members]
        positions = (
            block_ids[split_rows] + np.arange(len(members)) - latest(is_block_start)
        )
        interleave[positions] = split_rows
        lcp[positions[is_split_point]] = depth
        block_ids[split_rows] = positions[latest(is_block_start | is_split_point)]
    return MergeResult(interleave, lcp)


def _argsort_within_groups(group_ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by group and then symbol, for any alphabet size."""
    symbol_order = np.argsort(symbols, kind="stable")
    return symbol_order[stable_argsort(group_ids[symbol_order])]


def _find_split_block_members(
    is_block_start: np.ndarray, is_split_point: np.ndarray
) -> np.ndarray:
    block_ids = np.cumsum(is_block_start)
    has_split = np.zeros(block_ids[-1] + 1, bool)
    has_split[block_ids[is_split_point]] = True
    return np.flatnonzero(has_split[block_ids])


def find_repeated_ranges(
    shards: Sequence[Shard],
    copy_counts: np.ndarray,
    shard_groups: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard ID, start and end of each range covered by repeated windows of ``window_size`` symbols.

    A window is repeated if it occurs at least twice in its group, with each shard weighted by ``copy_counts``.
    The ranges are sorted and may overlap.
    """
    transforms = transform(shards)
    interleave, lcp = merge_transforms(transforms, shard_groups, window_size)
    shard_ids = transforms.shard[interleave]
    starts = transforms.start[interleave]
    interval_ids = np.cumsum(lcp < window_size)
    lengths = np.array([len(shard) for shard in shards])
    is_repeated = (
        np.bincount(interval_ids, copy_counts[shard_ids])[interval_ids] > 1
    ) & (starts + window_size <= lengths[shard_ids])

    offsets = lengths_to_offsets(lengths + 1)
    is_repeat_start = np.zeros(offsets[-1], np.int8)
    is_repeat_start[(offsets[shard_ids] + starts)[is_repeated]] = 1
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=0)).reshape(-1, 2).T
    )
    run_shards = transforms.shard[run_starts]
    return (
        run_shards,
        run_starts - offsets[run_shards],
        run_ends - offsets[run_shards] + window_size - 1,
    )
