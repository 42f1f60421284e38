"""Suffix arrays by induced sorting.

A suffix is large if it sorts after the one that starts one place later, else small.
Only small suffixes that follow a large one are sorted themselves: the substrings
from each to the next get names in their order, and neighbouring names are joined and named again,
recursively, until all differ. The order of all other suffixes is induced from theirs in two linear
passes, a bucket of suffixes with the same first value at a time."""

from __future__ import annotations

import numpy as np

VALUES_AT_ONCE = 4  # of a substring, packed into one number beside its name


def _is_large(text: np.ndarray) -> np.ndarray:
    change = np.flatnonzero(text[:-1] != text[1:])
    falls = text[change] > text[change + 1]
    return np.append(np.repeat(falls, np.diff(change, prepend=-1)), False)


def _dealt(order: np.ndarray, at: np.ndarray, found: np.ndarray, values: np.ndarray, step: int) -> None:
    """Puts suffixes into the buckets of their first values, from ``at`` on in the direction of ``step``."""
    by_value = np.argsort(values, kind="stable")
    values = values[by_value]
    counts = np.bincount(values, minlength=len(at))
    rank = np.arange(len(values)) - (np.cumsum(counts) - counts)[values]
    order[at[values] + step * rank] = found[by_value]
    at += step * counts


def _bucket_done(text, order, wanted, at, new, value, step) -> list[np.ndarray]:
    """Follows ``new``, the suffixes found in the bucket of ``value``, to the wanted suffixes before them. Those
    that belong to the same bucket join it and are followed too; the others are returned."""
    others = []
    while len(new):
        before = new[new > 0] - 1
        before = before[wanted[before]]
        own = text[before] == value
        others.append(before[~own])
        new = before[own]
        place = at[value]
        at[value] += step * len(new)
        if step > 0:
            order[place : at[value]] = new
        else:
            order[at[value] + 1 : place + 1] = new[::-1]
    return others


def _induced(text: np.ndarray, large: np.ndarray, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ends = np.cumsum(counts)
    heads = ends - counts
    order = np.zeros(len(text), np.int32)
    first_seed = np.searchsorted(text[seeds], np.arange(len(counts) + 1))
    present = np.flatnonzero(counts)
    at = heads.copy()
    for value in present:
        found = _bucket_done(text, order, large, at, order[heads[value] : at[value]], value, 1)
        own_seeds = seeds[first_seed[value] : first_seed[value + 1]]
        found = np.concatenate([*found, own_seeds[own_seeds > 0] - 1])
        _dealt(order, at, found, text[found], 1)
    large_ends, small = at, ~large
    order[0] = len(text) - 1
    at = ends - 1
    for value in present[:0:-1]:
        found = _bucket_done(text, order, small, at, order[at[value] + 1 : ends[value]][::-1], value, -1)
        found += _bucket_done(text, order, small, at, order[heads[value] : large_ends[value]][::-1], value, -1)
        found = np.concatenate(found)
        _dealt(order, at, found, text[found], -1)
    return order


def _rename(names: np.ndarray, some: np.ndarray, more: np.ndarray) -> None:
    """Parts equal names of ``some`` by ``more``. A name is the number of smaller names, so new names fit
    between old ones. ``some`` has all that share a name with one of it."""
    held = names[some]
    key = held * (int(more.max(initial=0)) + 1) + more
    by_key = np.argsort(key)
    key, held, place = key[by_key], held[by_key], np.arange(len(some))
    first = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) > 0, place, 0))
    old_first = np.maximum.accumulate(np.where(np.diff(held, prepend=-1) > 0, place, 0))
    names[some[by_key]] = held + first - old_first


def _named(text: np.ndarray, large: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the substrings from each start to the next, in their order, a few values at a time. Of equal values
    a small suffix's comes later; thus equal beginnings also end together."""
    sizes = np.diff(starts, append=starts[-1]) + 1
    values = 2 * text.astype(np.int64) + ~large
    bits = int(values.max()).bit_length()
    names, some, offset = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(some):
        more = np.zeros(len(some), np.int64)
        for _ in range(VALUES_AT_ONCE):
            held = offset < sizes[some]
            more = (more << bits) + np.where(held, values[np.where(held, starts[some] + offset, 0)], 0)
            offset += 1
        _rename(names, some, more)
        some = some[sizes[some] > offset]
    return names


def _sorted_apart(names: np.ndarray, width: int, length: int | None) -> np.ndarray:
    """The order of the suffixes of ``names``, each of which covers ``width`` substrings: names that are still
    equal are joined with the ones behind them, which makes a problem of the same kind with twice the width."""
    some = np.flatnonzero(np.bincount(names)[names] > 1)
    if not len(some) or length is not None and 2 * width > length:
        return np.argsort(names, kind="stable")
    behind = some + width
    more = np.where(behind < len(names), names[np.minimum(behind, len(names) - 1)] + 1, 0)
    _rename(names, some, more)
    return _sorted_apart(names, 2 * width, length)


def suffix_array(text: np.ndarray, length: int | None = None) -> np.ndarray:
    """The starts of all suffixes of ``text`` in sorted order, or sorted by their first ``length`` values only. The
    values of ``text`` are small integers from 0, and the last one is 0, which stands nowhere else."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    counts, large = np.bincount(text), _is_large(text)
    starts = (np.flatnonzero(large[:-1] & ~large[1:]) + 1).astype(np.int32)
    return _induced(text, large, starts[_sorted_apart(_named(text, large, starts), 1, length)], counts)


def repeats_previous(text: np.ndarray, order: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Marks suffixes that share ``length`` values with their predecessor in ``order``: of every passage, those at the first ``windows``
    places from ``first`` on. A suffix shares at most one value less than the suffix one place before it, so common
    prefixes are taken in the order of the text, in all passages at once, and no value is compared again."""
    before = np.zeros(len(text), np.int32)
    before[order[1:]] = order[:-1]
    repeats, common = np.zeros(len(text), bool), np.zeros(len(first), np.int32)
    for offset in range(int(windows.max(initial=0))):
        live = np.flatnonzero(windows > offset)
        here = first[live] + offset
        there = before[here]
        shared = np.maximum(common[live] - 1, 0)
        open_ = np.arange(len(live))
        while len(open_):
            at = shared[open_]
            open_ = open_[text[here[open_] + at] == text[there[open_] + at]]
            shared[open_] += 1
            open_ = open_[shared[open_] < length]
        common[live] = shared
        repeats[here[shared >= length]] = True
    return repeats
