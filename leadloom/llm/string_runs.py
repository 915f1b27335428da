"""Front coding and LCP-aware loser tree merging for sorted runs of byte strings.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Strings are
stored as the rows of a byte matrix. A string's *LCP* is the length of its longest common prefix
with the preceding string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View byte matrix rows as fixed-width strings that NumPy sorts and searches in byte order."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(1)


def front_encode(rows: np.ndarray) -> bytes:
    """Front-code sorted rows as LCPs and remaining suffixes, then compress with Zstandard."""
    lcps = common_prefix_lengths(rows).astype("<u2")
    suffixes = rows[np.arange(rows.shape[1], dtype=np.uint16) >= lcps[:, None]]
    return zstandard.compress(
        len(rows).to_bytes(4) + lcps.tobytes() + suffixes.tobytes()
    )


def decode_run(encoded: bytes, width: int) -> Iterator[tuple[bytes, int]]:
    """Yield each string of a front-coded run with its LCP."""
    data = zstandard.decompress(encoded)
    count = int.from_bytes(data[:4])
    string, offset = b"", 4 + 2 * count
    for lcp in np.frombuffer(data, "<u2", count, 4).tolist():
        end = offset + width - lcp
        string = string[:lcp] + data[offset:end]
        offset = end
        yield string, lcp


def merge_runs(
    runs: Iterable[Iterator[tuple[bytes, int]]], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs and return the rows, their LCPs and each row's source run index.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Along the
    path of the last emitted string, all LCPs are relative to that string, so the candidate with the
    longer LCP sorts first and no byte comparison is needed. Bytes are compared only when the LCPs
    are equal, starting after the common prefix.
    """
    runs = list(runs)
    run_count, sentinel = len(runs), (b"", -1)
    heads = [b""] * run_count
    losers = [-1] * run_count
    node_lcps = [0] * run_count
    merged = bytearray()
    merged_lcps = []
    run_indices = []
    # While the tree is being initialized, each candidate stops at its first empty ancestor.
    pending_runs = list(range(run_count))
    winner = pending_runs.pop() if run_count else -1
    while winner >= 0:
        heads[winner], winner_lcp = next(runs[winner], sentinel)
        node = (run_count + winner) >> 1
        while node:
            other, lcp = losers[node], node_lcps[node]
            if other < 0:
                losers[node], node_lcps[node] = winner, winner_lcp
                winner = pending_runs.pop()
                break
            if lcp > winner_lcp:
                losers[node], node_lcps[node], winner, winner_lcp = (
                    winner,
                    winner_lcp,
                    other,
                    lcp,
                )
            elif lcp == winner_lcp and 0 <= lcp < width:
                winner_head = heads[winner]
                other_head = heads[other]
                if winner_head[lcp] == other_head[lcp]:
                    diff_bits = int.from_bytes(winner_head[lcp:]) ^ int.from_bytes(
                        other_head[lcp:]
                    )
                    lcp = node_lcps[node] = width - (diff_bits.bit_length() + 7) // 8
                if lcp < width and other_head[lcp] < winner_head[lcp]:
                    losers[node], winner = winner, other
            node >>= 1
        else:
            if winner_lcp < 0:
                break
            merged += heads[winner]
            merged_lcps.append(winner_lcp)
            run_indices.append(winner)
    rows = np.frombuffer(merged, np.uint8).reshape(-1, width)
    return rows, np.array(merged_lcps, np.int64), np.array(run_indices, np.int64)
