"""Cuckoo filters over 16-byte digests, kept as plain arrays.

A filter is a list of layers. A layer has rows of four 16-bit fingerprints; a
digest's fingerprint lies in one of two rows. When an insertion finds no place,
the filter grows by a layer of twice the size. Unlike a Bloom filter it can
forget a digest again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOVES = 200  # fingerprints an insertion may push on before the filter grows
FIRST_ROWS = 64


def _places(digests: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both rows of digests given as (n, 2) 64-bit numbers."""
    mark = (digests[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.int64)
    first = (digests[:, 0] % np.uint64(rows)).astype(np.int64)
    return mark, first, first ^ _step(mark, rows)


def _step(mark, rows: int):
    """Distance between a fingerprint's two rows; ``rows`` is a power of two."""
    return (mark * 0x5BD1E995 >> 7) & (rows - 1)


def as_numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


class CuckooFilter:
    def __init__(self, layers: list[bytes] = ()):
        self.layers = [np.frombuffer(x, np.uint16).reshape(-1, SLOTS).copy() for x in layers]

    def dump(self) -> list[bytes]:
        return [x.tobytes() for x in self.layers]

    def __contains__(self, digest: bytes) -> bool:
        return bool(self.holds(as_numbers([digest]))[0])

    def holds(self, digests: np.ndarray) -> np.ndarray:
        """For each digest whether it may be in; never false for one that is."""
        found = np.zeros(len(digests), bool)
        for rows in self.layers:
            mark, a, b = _places(digests, len(rows))
            found |= (rows[a] == mark[:, None]).any(axis=1) | (rows[b] == mark[:, None]).any(axis=1)
        return found

    def add(self, digests: np.ndarray) -> None:
        """Insert digests, each of which must not be in yet."""
        if not self.layers:
            self._grow(len(digests))
        left = np.arange(len(digests))
        while len(left):
            mark, a, _ = _places(digests[left], len(self.layers[-1]))
            for n, (m, row) in enumerate(zip(mark.tolist(), a.tolist())):
                if not self._place(m, row):
                    self._grow(len(left) - n)
                    left = left[n:]
                    break
            else:
                return

    def discard(self, digests: np.ndarray) -> None:
        """Forget digests, each of which must have been added. Where several layers hold an
        equal fingerprint, any of them may be another digest's, so all stay: the filter
        may then still report the forgotten digest, but misses none that is in."""
        for digest in digests:
            held = []
            for rows in self.layers:
                mark, a, b = (int(x[0]) for x in _places(digest[None], len(rows)))
                at = [(r, s) for r in (a, b) for s in range(SLOTS) if rows[r, s] == mark]
                if at:
                    held.append((rows, at[0]))
            if len(held) == 1:
                rows, place = held[0]
                rows[place] = 0

    def _grow(self, wanted: int) -> None:
        least = max(FIRST_ROWS, 2 * len(self.layers[-1]) if self.layers else 0, wanted * 5 // 4 // SLOTS)
        self.layers.append(np.zeros((1 << (least - 1).bit_length(), SLOTS), np.uint16))

    def _place(self, mark: int, row: int) -> bool:
        """Put a fingerprint into one of its rows, moving others on; if there is
        no room, undo the moves."""
        rows, moved = self.layers[-1], []
        for n in range(MOVES):
            for r in (row, row ^ _step(mark, len(rows))):
                free = np.flatnonzero(rows[r] == 0)
                if len(free):
                    rows[r, free[0]] = mark
                    return True
            row, slot = row ^ _step(mark, len(rows)), n % SLOTS
            moved.append((row, slot, int(rows[row, slot])))
            mark, rows[row, slot] = int(rows[row, slot]), mark
        for r, slot, old in reversed(moved):
            rows[r, slot] = old
        return False
