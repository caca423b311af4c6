"""Content-defined anchors (winnowing; Schleimer, Wilkerson and Aiken, 2003).

The anchor of a byte window is its fixed-length substring with the lowest hash, with ties going to the leftmost.
Identical windows have the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOW_BATCH_SIZE = 32_768


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are offsets into the concatenated texts."""

    text_numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> AnchoredRuns:
    """Group the windows of each text into runs that share an anchor.

    ``offsets`` delimits the texts in ``data``. Every text must be at least ``window`` bytes long.
    """
    change_points, anchors = [], []
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        window_anchors = _find_window_anchors(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            window,
            anchor,
        )
        change_indices = np.flatnonzero(
            np.r_[True, window_anchors[1:] != window_anchors[:-1]]
        )
        change_points.append(batch_start + change_indices)
        anchors.append(batch_start + window_anchors[change_indices].astype(np.int64))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    bounds = np.sort(np.concatenate([change_points, offsets, offsets[1:] - window + 1]))
    starts, lengths = bounds[:-1], np.diff(bounds)
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_indices + 1]
    run_anchors = anchors[
        np.searchsorted(change_points, starts[in_bounds], "right") - 1
    ]
    return AnchoredRuns(
        text_indices[in_bounds], starts[in_bounds], lengths[in_bounds], run_anchors
    )


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each offset in ``starts``."""
    padded = np.zeros((len(starts), -(-length // 8) * 8), np.uint8)
    padded[:, :length] = sliding_window_view(data, length)[starts]
    hashes = np.full(len(starts), length, np.uint64)
    for block in padded.view(np.uint64).T:
        hashes = (hashes ^ block) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _find_window_anchors(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    hashes = data * np.uint32(0x9E3779B1)
    for step in _doubling_steps(anchor):
        hashes = (hashes[:-step] * np.uint32(0x85EBCA6B + 2 * step)) + hashes[step:]
    indexed_hashes = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    return sliding_minimum(indexed_hashes, window - anchor + 1).astype(np.uint32)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element covers ``width`` input elements."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step
