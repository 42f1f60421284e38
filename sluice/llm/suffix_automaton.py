"""A generalised suffix automaton over words: every run of words of every item
is a path from the root, so the longest match that ends at each word of a text
is found in one pass over the text."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Built from (item id, words). ``window`` words in a row of an item make a
    match; a shorter item matches as a whole."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = self._extend(last, c)
        # the state of the window that ends a longer match; the items that hold it
        self.shortened = [self._shorten(s) for s in range(len(self.next))]
        self.items: list[set] = [set() for _ in self.next]
        short: dict[int, list[tuple[int, object]]] = {}
        for item, codes in coded:
            state = 0
            for i, c in enumerate(codes):
                state = self.next[state][c]
                if i + 1 >= window:
                    self.items[self.shortened[state]].add(item)
            if len(codes) < window:
                short.setdefault(state, []).append((len(codes), item))
        # short items that end where a state's words end, by way of its links
        self.short: list[tuple[tuple[int, object], ...]] = [()] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[s] = self.short[self.link[s]] + tuple(short.get(s, ()))
        self.shortest = min((min(len(codes), window) for _, codes in coded), default=window)

    def _add(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, c: int) -> int:
        there = self.next[last].get(c)
        if there is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, c, there)
        new, p = self._add(self.length[last] + 1, {}, 0), last
        while p >= 0 and c not in self.next[p]:
            self.next[p][c] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][c]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, c, q)
        return new

    def _split(self, p: int, c: int, q: int) -> int:
        twin = self._add(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = twin
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = twin
            p = self.link[p]
        return twin

    def _shorten(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window if self.link[state] >= 0 else False:
            state = self.link[state]
        return state

    def matches(self, codes: list[int], offset: int, spans: list[list[int]], found: set) -> None:
        """Feeds words that all occur in some item; adds the matched spans
        [from, to), merged where they touch, and the matched items."""
        state, length = 0, 0
        for i, c in enumerate(codes, offset + 1):
            while state and c not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(c, 0)
            length = length + 1 if state else 0
            longest = 0
            if length >= self.window:
                longest = self.window
                found |= self.items[self.shortened[state]]
            for n, item in self.short[state]:
                if length >= n:
                    longest = max(longest, n)
                    found.add(item)
            if longest:
                start = i - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])
