"""HyperMinHash sketches of word-shingle sets, as small numpy helpers.

A set's 64-bit shingle hashes fall into ``BUCKETS`` equal ranges. Each bucket
keeps its smallest value as a 16-bit register: six bits for the count of
leading zeros, ten for the mantissa that follows the first one-bit. An empty
bucket borrows the register of a filled one, chosen by a fixed random order,
so that sets of any size can be banded.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

BUCKETS = 160
BAND_ROWS = 5
BANDS = BUCKETS // BAND_ROWS
MANTISSA_BITS = 10

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WIDTH = np.uint64(2**64 // BUCKETS + 1)
# _BORROW[i, j]: the bucket that bucket j, while empty, asks i-th for its register
_BORROW = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1).T.copy()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes of each text's ``width``-word shingles, sorted
    within the text, in one array; and the offsets at which the texts start.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words is one shingle; a text without words has none."""
    words = [t.lower().split() if t else [] for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, n_words.sum())
    hashes = np.concatenate([hashes, np.zeros(width, np.uint64)])
    starts = np.concatenate([[0], np.cumsum(n_words)])
    # a shingle starts at every word that has width - 1 more behind it in its text
    whole = _mixed(hashes[: starts[-1]] + np.uint64(width))
    for i in range(1, width):
        whole = _mixed(whole * _MIX + hashes[i : starts[-1] + i])
    sets = []
    for k, n in enumerate(n_words):
        if n >= width:
            own = np.sort(whole[starts[k] : starts[k + 1] - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            sets.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(words[k]), seed=int(n))], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), offsets


def registers(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The registers of each set, one row per set, and the bucket each came
    from. An empty set's row is zero."""
    n = len(offsets) - 1
    cell = np.repeat(np.arange(n), np.diff(offsets)) * BUCKETS + (hashes // _WIDTH).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.empty(0, np.int64)
    rest = (hashes[first] % _WIDTH).astype(np.float64) / float(_WIDTH)
    mantissa, exponent = np.frexp(np.maximum(rest, 2.0**-60))
    regs, source = np.zeros(n * BUCKETS, np.uint16), np.full(n * BUCKETS, -1, np.int16)
    regs[cell[first]] = (-exponent.astype(np.int64) << MANTISSA_BITS) | ((mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    source[cell[first]] = cell[first] % BUCKETS
    filled = source >= 0
    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, BUCKETS))
    for asked in _BORROW:
        if not len(empty):
            break
        lender = empty - empty % BUCKETS + asked[empty % BUCKETS]
        found = filled[lender]
        regs[empty[found]], source[empty[found]] = regs[lender[found]], source[lender[found]]
        empty = empty[~found]
    return regs.reshape(n, BUCKETS), source.reshape(n, BUCKETS)


def band_keys(regs: np.ndarray, source: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band of ``BAND_ROWS`` registers."""
    cell = (regs.astype(np.uint64) << np.uint64(16) | source.astype(np.uint64)).reshape(len(regs), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), cell.shape[:2])
    for i in range(BAND_ROWS):
        key = _mixed(key * _MIX + cell[:, :, i])
    return key.view(np.int64)


def _expected_collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that two unrelated buckets of sets with ``a`` and ``b`` members
    hold the same register: equal leading zeros and equal mantissa."""
    low = 2.0 ** -np.arange(1, 41)
    load_a, load_b = (np.maximum(n, BUCKETS)[:, None] / BUCKETS for n in (a, b))
    same_zeros = (np.exp(-load_a * low) - np.exp(-load_a * 2 * low)) * (np.exp(-load_b * low) - np.exp(-load_b * 2 * low))
    return same_zeros.sum(axis=1) / 2**MANTISSA_BITS


def estimate_jaccard(regs_a: np.ndarray, regs_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate per row of two register matrices: the share of equal
    registers, less what chance alone makes equal."""
    chance = _expected_collisions(size_a, size_b)
    return np.clip(((regs_a == regs_b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def is_near(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a ∩ b| >= percent * |a ∪ b|, exactly, for sorted sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
