"""Sum-of-squares online bin packing (Csirik et al., 2006).

A histogram counts the partially filled windows at each fill level. Each item is placed to minimize the sum of
squared counts. This keeps windows available at every level, so later items are likely to find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous span of ``tokens`` from document ``owner``, beginning at token offset ``start``."""

    owner: Any
    start: int
    tokens: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(tokens=self.tokens[:length]), Piece(
            self.owner, self.start + length, self.tokens[length:]
        )


Window = list[Piece]


class BinPacker:
    """Packs a stream of pieces into fixed-capacity windows, tracking the open windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the highest fill level at which adding a piece minimizes the sum of squares. 0 means a new window."""
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are excluded from the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece of any length and yield the windows that it fills."""
        while len(piece.tokens) > self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        level = self.best_level(len(piece.tokens))
        # Copy the tokens so that an open window does not keep their source batch in memory.
        window = [
            *(self._take(level) if level else ()),
            piece._replace(tokens=piece.tokens.copy()),
        ]
        level += len(piece.tokens)
        if level == self.capacity:
            yield window
        else:
            self._open[level].append(window)
            self.counts[level] += 1

    def close(self, max_gap: int) -> Iterator[Window]:
        """Flush open windows, fullest first, filling gaps over ``max_gap`` with pieces split from the emptiest."""
        windows = deque(
            self._take(level)
            for level in np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        )
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.tokens) for piece in window)
            while gap > max_gap and windows:
                moved_piece, remainder = windows[0].pop().cut(gap)
                window.append(moved_piece)
                gap -= len(moved_piece.tokens)
                if len(remainder.tokens):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._open[level].pop()
