"""A minimal acyclic transducer from words to token ids, held in one flat file for memory-mapping.

Words that end alike share states.  Every arc carries a number, and the numbers
along a word's path add up to the word's place in the sorted word list, which
leads to its ids.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping, Sequence

import numpy as np


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> bytes:
    """The transducer of word -> ids as bytes that `Lexicon` reads."""
    words = sorted((w.encode("utf-8", "surrogatepass"), w) for w in entries)
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []  # (ends a word, arcs as (byte, state)), each different
    known: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]  # states of the last word, still open
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            ends, arcs = path.pop()
            key = (ends, tuple(arcs))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            path[-1][1].append((last[len(path) - 1], known[key]))

    for word, _ in words:
        shared = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))

    below, arcs_of, targets, adds = [], [], [], []
    for state, (ends, arcs) in enumerate(states):  # an arc's target always comes before its source
        count = int(ends)
        for byte, target in arcs:
            arcs_of.append(state << 8 | byte)
            targets.append(target)
            adds.append(count)
            count += below[target]
        below.append(count)
    lengths = [len(entries[w]) for _, w in words]
    parts = [arcs_of, [int(e) for e, _ in states], targets, adds, np.cumsum([0, *lengths]), [i for _, w in words for i in entries[w]]]
    arrays = [np.asarray(p, "<i8") for p in parts]
    return b"".join([np.array([*map(len, arrays)], "<i8").tobytes(), *(a.tobytes() for a in arrays)])


class Lexicon:
    """Reads a compiled transducer from a memory-mapped file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<i8")
        self._arcs, self._ends, self._targets, self._adds, self._offsets, self._ids = np.split(data[6:], np.cumsum(data[:5]))
        self._padded = np.append(self._arcs, -1)  # a search may end behind the last arc

    def find(self, words: Sequence[str]) -> np.ndarray:
        """Each word's place in the sorted word list, or -1; all words walk through the states side by side."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([*map(len, data)], "i8")
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(data), "u1")
        states, places = np.full(len(data), len(self._ends) - 1), np.zeros(len(data), "i8")
        going, step = np.flatnonzero(lengths), 0
        while len(going):
            wanted = states[going] << 8 | letters[starts[going] + step]
            arcs = np.searchsorted(self._arcs, wanted)
            fits = self._padded[arcs] == wanted
            states[going[~fits]] = -1
            going, arcs, step = going[fits], arcs[fits], step + 1
            states[going] = self._targets[arcs]
            places[going] += self._adds[arcs]
            going = going[lengths[going] > step]
        return np.where((states >= 0) & (self._ends[states] == 1), places, -1)

    def ids(self, place: int) -> list[int]:
        return self._ids[self._offsets[place]:self._offsets[place + 1]].tolist()

    def get(self, word: str) -> list[int] | None:
        """Ids of a word, or None if the lexicon doesn't hold it."""
        place = int(self.find([word])[0])
        return None if place < 0 else self.ids(place)
