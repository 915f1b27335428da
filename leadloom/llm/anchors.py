"""Sparse suffix sampling for finding every duplicate window in a text.

Each window of ``length`` bytes selects an *anchor* position based only on its own content
(mod-minimizers: Groot Koerkamp and Pibiri, 2024). Identical windows therefore select the same
relative position, and adjacent windows usually share an anchor: 50-byte windows yield one anchor
per 15 bytes. A window's *shift* is the byte offset of its anchor from the start of the window.

An anchor's sort key consists of the suffix starting at the anchor, limited to the bytes its windows
cover, then the preceding bytes in reverse order, then the minimum and maximum shift of its windows.
Two windows with shift ``s`` are equal if and only if their keys match on ``length - s`` bytes of
the first part and ``s`` bytes of the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadloom.llm.arrays import find_run_boundaries, mix64
from leadloom.llm.string_runs import as_byte_strings, common_prefix_lengths

MIN_LENGTH, MAX_LENGTH = 8, 500

# The anchor position, the start offsets of its first and last windows, and the index of its text.
ANCHOR_DTYPE = np.dtype([("at", "i8"), ("first", "i8"), ("last", "i8"), ("text", "i8")])

_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor selection and sort key layout for windows of ``length`` bytes."""

    length: int

    @property
    def shifts(self) -> int:
        """The number of distinct shifts."""
        return (self.length - 6) // 2

    @property
    def core(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows share."""
        return self.length - self.shifts + 1

    @property
    def width(self) -> int:
        """The sort key width in bytes."""
        return self.length + self.shifts + 2

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the anchors of windows that do not cross the text boundaries in ``offsets``."""
        words = _sliding_uint64_view(data)
        anchor_batches = [np.empty(0, ANCHOR_DTYPE)]
        num_candidates = 2 * self.shifts
        excess_bits = 8 * (8 - (self.length - num_candidates + 1))
        num_windows = len(data) - self.length + 1
        for start in range(0, num_windows, _WINDOWS_PER_STEP):
            count = min(_WINDOWS_PER_STEP, num_windows - start)
            positions = np.arange(count + num_candidates - 1, dtype=np.uint32)
            ngrams = words[start : start + len(positions)] << excess_bits
            # Pack the hash in the high 16 bits and the position in the low 16: leftmost wins ties.
            ranks = (mix64(ngrams).astype(np.uint32) & 0xFFFF0000) | positions
            min_pos = _sliding_minimum(ranks, num_candidates) & 0xFFFF
            anchor_pos = np.where(
                min_pos - positions[:count] < self.shifts,
                min_pos,
                min_pos - self.shifts,
            )
            anchor_batches.append(
                self._thinned(
                    self._within_texts(anchor_pos, start, offsets), data, words
                )
            )
        return np.concatenate(anchor_batches)

    def core_hashes(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Hash each anchor's core. Anchors of equal windows have equal hashes."""
        words = _sliding_uint64_view(data)
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in (*range(0, self.core - 8, 8), self.core - 8):
            hashes = mix64(hashes ^ words[anchors["at"] + offset])
        return hashes

    def keys(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return one sort key row per anchor, zeroing the bytes outside that anchor's windows."""
        start = anchors["first"].min(initial=len(data))
        end = anchors["last"].max(initial=0)
        padded = np.pad(data[start : end + self.length], (self.shifts, self.length))
        context = sliding_window_view(padded, self.shifts + self.length)[
            anchors["at"] - start
        ]
        min_shift = (anchors["at"] - anchors["last"]).astype(np.uint8)[:, None]
        max_shift = (anchors["at"] - anchors["first"]).astype(np.uint8)[:, None]
        positions = np.arange(self.length, dtype=np.int16)
        suffix = context[:, self.shifts :] * (positions[::-1] >= min_shift)
        reversed_prefix = context[:, self.shifts - 1 :: -1] * (
            positions[: self.shifts] < max_shift
        )
        return np.hstack([suffix, reversed_prefix, min_shift, max_shift])

    def window_classes(
        self, keys: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shift, the indices of sorted keys with a window at that shift, and class ids.

        Equivalence class ids start at 0. Two windows share an id if and only if they are equal.
        """
        suffix_lcp = common_prefix_lengths(keys)
        reversed_prefix = keys[:, self.length : -2]
        order = np.argsort(as_byte_strings(reversed_prefix), kind="stable")
        prefix_lcp = common_prefix_lengths(reversed_prefix[order])
        rank = np.argsort(order)
        for shift in range(self.shifts):
            rows = np.flatnonzero((keys[:, -2] <= shift) & (shift <= keys[:, -1]))
            suffix_id = np.cumsum(suffix_lcp < self.length - shift)[rows]
            prefix_id = np.cumsum(prefix_lcp < shift)[rank[rows]]
            yield shift, rows, np.unique(
                suffix_id * (len(keys) + 1) + prefix_id, return_inverse=True
            )[1]

    def windows(self, keys: np.ndarray, shift: int) -> np.ndarray:
        """Reconstruct the window bytes from each key for the given shift."""
        prefix = keys[:, self.length : self.length + shift][:, ::-1]
        return np.hstack([prefix, keys[:, : self.length - shift]])

    def _within_texts(
        self, anchor_pos: np.ndarray, start: int, offsets: np.ndarray
    ) -> np.ndarray:
        """Group consecutive windows by anchor, dropping those that cross a text boundary."""
        bounds = find_run_boundaries(anchor_pos)
        anchors = np.empty(len(bounds) - 1, ANCHOR_DTYPE)
        anchors["at"] = anchor_pos[bounds[:-1]].astype(np.int64) + start
        anchors["text"] = text_index = (
            np.searchsorted(offsets, anchors["at"], "right") - 1
        )
        anchors["first"] = np.maximum(start + bounds[:-1], offsets[text_index])
        anchors["last"] = np.minimum(
            start + bounds[1:] - 1, offsets[text_index + 1] - self.length
        )
        return anchors[anchors["first"] <= anchors["last"]]

    def _thinned(
        self, anchors: np.ndarray, data: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Prune redundant anchors in periodic runs like ``aaaa``, which have one anchor per period.

        An anchor is redundant if both adjacent anchors share its key, provided the remaining
        anchors are close enough for their windows to overlap.
        """
        anchor_pos = anchors["at"]
        max_gap = self.length // 2
        heads = words[anchor_pos]
        candidates = 1 + np.flatnonzero(
            (heads[:-2] == heads[1:-1]) & (heads[1:-1] == heads[2:])
        )
        if not len(candidates):
            return anchors
        previous, current, following = (
            anchors[candidates + offset] for offset in (-1, 0, 1)
        )
        is_redundant = previous["at"] // max_gap == current["at"] // max_gap
        is_redundant &= following["at"] - current["at"] <= max_gap
        for adjacent in (previous, following):
            has_same_key = (self.keys(data, adjacent) == self.keys(data, current)).all(
                1
            )
            is_redundant &= has_same_key & (adjacent["text"] == current["text"])
        return np.delete(anchors, candidates[is_redundant])


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
