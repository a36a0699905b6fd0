"""Choose a few anchors in each text so that equal windows of it always share one.

A window is a run of units (bytes or words) of fixed length. Of the short
grams inside a window the one with the lowest hash is its anchor. Equal windows
have equal anchors wherever they occur, and neighbouring windows mostly share
theirs, so comparing anchors finds all repeated windows at a fraction of the
cost of comparing the windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

PRIME = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all runs of ``gram`` units, built from runs of doubling length.

    Of bytes, ``gram`` is a multiple of 8 or less than that.
    """
    n = len(units) - gram + 1
    if units.dtype == np.uint8 and gram >= 8:  # eight bytes are read as one number
        run, size = np.empty(len(units) - 7, dtype=np.uint64), 8
        for offset in range(8):
            whole = units[offset:offset + (len(units) - offset) // 8 * 8]
            run[offset::8] = np.frombuffer(whole, dtype="<u8")
        run *= PRIME
    else:
        run, size = units.astype(np.uint64) * PRIME, 1
    run ^= run >> np.uint64(32)
    total, at = None, 0
    while True:
        if gram & size:
            part = run[at:at + n]
            total = part.copy() if total is None else (total * PRIME) ^ part
            at += size
        if 2 * size > gram:
            break
        run = (run[:-size] * PRIME) ^ run[size:]
        run ^= run >> np.uint64(29)
        size *= 2
    total *= PRIME
    total ^= total >> np.uint64(32)
    return total


class Anchors(NamedTuple):
    """The anchors of a text: gram hash, and first and last start of the windows that each one stands for.

    A window reaches far beyond its anchor on at least one side. ``left`` and
    ``right`` are hashes of the anchor with what lies on that side of it, where
    one of its windows holds as much; equal windows have one of them in common.
    ``leftmost`` and ``rightmost`` bound the windows that hold no such side.
    ``grams`` are the hashes of all grams of the text.
    """

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    has_left: np.ndarray
    has_right: np.ndarray
    rightmost: np.ndarray
    leftmost: np.ndarray
    grams: np.ndarray

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all sides, and a position in the text of each."""
        return (np.concatenate([self.left[self.has_left], self.right[self.has_right]]),
                np.concatenate([self.first[self.has_left], self.first[self.has_right]]))

    def shared(self, held: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors, first and last window starts, of those windows alone whose sides are ``held`` elsewhere too."""
        left, right = self.has_left & held(self.left), self.has_right & held(self.right)
        first = np.where(left, self.first, np.maximum(self.first, self.leftmost))
        last = np.where(right, self.last, np.minimum(self.last, self.rightmost))
        some = np.flatnonzero((left | right) & (first <= last))
        return self.hashes[some], first[some], last[some]


def anchored_windows(units: np.ndarray, window: int, gram: int, ends: Sequence[int] = ()) -> Anchors:
    """The anchors of all windows of a text, or of several that follow each other in ``units`` and end at ``ends``.

    Small texts take much less time together than one by one.
    """
    inside = np.ones(max(len(units) - window + 1, 0), dtype=bool)
    for end in ends:
        inside[max(end - window + 1, 0):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        empty = np.zeros(0, dtype=np.int64)
        hashes, never = empty.astype(np.uint64), empty.astype(bool)
        return Anchors(hashes, empty, empty, hashes, hashes, never, never, empty, empty, hashes)
    hashes = gram_hashes(units, gram)
    span = window - gram + 1
    # The position in the low bits makes the leftmost of equal grams the lowest.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= span:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < span:
        lowest = np.minimum(lowest[:size - span], lowest[span - size:])
    position = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, position[1:] != position[:-1]))
    first, last, at = starts[new], starts[np.append(new[1:], len(starts)) - 1], position[new]

    # Of a window's units beside its anchor, at least half lie on one side.
    beside = span // 2
    own = hashes[at]
    right = (own * PRIME) ^ hashes[np.minimum(at + beside, len(hashes) - 1)]
    left = (hashes[np.maximum(at - beside, 0)] * PRIME) ^ own
    left, right = ((h ^ (h >> np.uint64(29))) * PRIME for h in (left, right))
    leftmost, rightmost = at - beside + 1, at + beside - span
    return Anchors(own, first, last, left, right, first < leftmost, last > rightmost, rightmost, leftmost, hashes)


def range_hashes(grams: np.ndarray, first: np.ndarray, last: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Hashes of all that the windows from ``first`` to ``last`` of an anchor hold, made of grams that cover it."""
    end = last + window - gram
    total = (end - first).astype(np.uint64)
    for offset in range(0, 2 * window - gram, gram):
        total = (total ^ grams[np.minimum(first + offset, end)]) * PRIME
        total ^= total >> np.uint64(32)
    return total
