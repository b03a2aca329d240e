"""Double-array tries over word numbers, walked from all positions of a text at once.

A phrase is spelled as the four bytes of each of its words' numbers, the highest byte
first. The trie is two arrays: byte ``c`` leads from state ``s`` to ``t = base[s] + c``
if ``check[t] == s``. A state is a place in these arrays, so one NumPy gather moves the
states of all positions of a text one byte on, and drops those that have no way on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: No state but the root lies below this place, so that no base is negative.
FIRST = 256


@dataclass
class DoubleArray:
    """``phrase`` gives the place (from 1) of the phrase that ends in a state, or 0."""

    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray) -> DoubleArray:
        """A trie of distinct phrases of one length: a matrix of word numbers, sorted by its columns."""
        symbols = phrases.astype(">u4").view(np.uint8).reshape(len(phrases), 4 * phrases.shape[1]).astype(np.int64)
        differs = np.zeros(len(phrases), bool)
        differs[:1] = True
        slots = Slots(len(phrases))
        state = np.zeros(len(phrases), np.int64)
        for place in symbols.T:
            differs[1:] |= place[1:] != place[:-1]
            new = np.flatnonzero(differs)
            state = slots.children(state[new], place[new])[np.cumsum(differs) - 1]
        phrase = np.zeros(len(slots.base), np.int32)
        phrase[state] = np.arange(1, len(phrases) + 1)
        return cls(slots.base, slots.check, phrase)

    def walk(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase of ``length`` words starts, and the phrases' places; word 0 is in no phrase."""
        symbols = words.astype(">u4").view(np.uint8).reshape(-1, 4)
        at = np.flatnonzero(words[: max(0, len(words) - length + 1)])
        state = np.zeros(len(at), np.int32)
        for place in range(length):
            for byte in range(4):
                onward = self.base[state] + symbols[at + place, byte]
                found = self.check[onward] == state
                at, state = at[found], onward[found]
        return at, self.phrase[state]


class Slots:
    """The two arrays while a trie is built, level by level."""

    def __init__(self, expected: int):
        self.base = np.zeros(0, np.int32)
        self.check = np.zeros(0, np.int32)
        self.grow(2 * expected + 4 * FIRST)
        self.check[:FIRST] = -2
        self.low = FIRST

    def grow(self, by: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(by, np.int32)])
        self.check = np.concatenate([self.check, np.full(by, -1, np.int32)])

    def children(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Place all children of one level, given in order of their parents; returns their states.

        Parents with many children are placed first, one by one; single children fill
        the gaps together.
        """
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(begins, append=len(parents))
        bases = np.zeros(len(begins), np.int64)
        self.low = FIRST
        for row in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            wanted = symbols[begins[row] : begins[row] + sizes[row]]
            bases[row] = self.fit(wanted)
            self.check[bases[row] + wanted] = parents[begins[row]]
        single = np.flatnonzero(sizes == 1)
        while len(free := np.flatnonzero(self.check[:-FIRST] == -1)) < len(single):
            self.grow(len(single) + FIRST)
        free = free[: len(single)]
        self.check[free] = parents[begins[single]]
        bases[single] = free - symbols[begins[single]]
        self.base[parents[begins]] = bases
        return np.repeat(bases, sizes) + symbols

    def fit(self, symbols: np.ndarray, window: int = 512, tries: int = 32) -> int:
        """The first base found at which all symbols fall on free slots."""
        while True:
            if self.low + window + 2 * FIRST > len(self.check):
                self.grow(len(self.check) // 2)
            free = self.low + np.flatnonzero(self.check[self.low : self.low + window] == -1)[:tries]
            bases = free - symbols[0]
            fits = np.flatnonzero((self.check[bases[:, None] + symbols] == -1).all(axis=1))
            if len(fits):
                return int(bases[fits[0]])
            self.low = int(free[-1]) + 1 if len(free) == tries else self.low + window
