"""Texts as numpy arrays of letter codes, and hashed character n-grams over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

BLOCK = 1 << 20


@cache
def letter_table() -> np.ndarray:
    """For every code point, itself if it is a letter and 0 otherwise."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def letter_blocks(texts: Iterable[str | None], overlap: int, size: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased letters of all texts, in blocks of about `size` code points.

    Yields (codes, rows): anything but a letter is 0, each text has a 0 on either
    side, and rows[i] is the position of the text that codes[i] is from.  A text
    longer than a block goes on in the next one, which repeats its last `overlap`
    codes, so that no n-gram of up to overlap + 1 letters is lost.
    """
    table, held, rows, total = letter_table(), [], [], 0
    for row, text in enumerate(texts):
        codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
        for start in range(0, max(1, len(codes) - overlap), size):
            piece = table[codes[start:start + size + overlap]]
            held.append(piece)
            rows.append(row)
            total += len(piece)
            if total >= size:
                yield np.concatenate(held), np.repeat(np.array(rows), [len(x) for x in held])
                held, rows, total = [], [], 0
    if held:
        yield np.concatenate(held), np.repeat(np.array(rows), [len(x) for x in held])


def gram_hashes(codes: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size (ascending, 3 or more), 32-bit hashes of the n-grams and their positions.

    Only n-grams within a word or reaching one blank beyond it count: a blank may
    stand first or last, never inside.
    """
    hashes, whole = codes * np.uint32(0x9E3779B1), np.ones(len(codes), bool)
    letters, mixed = codes != 0, codes * np.uint32(0x85EBCA6B)
    for n in range(2, sizes[-1] + 1):
        count = max(0, len(codes) - n + 1)
        hashes, whole = hashes[:count], whole[:count]
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x01000193) + mixed[n - 1:n - 1 + count]
        if n > 2:
            whole = whole & letters[n - 2:n - 2 + count]
        if n in sizes:
            at = np.flatnonzero(whole)
            found = hashes[at]
            found = (found ^ (found >> np.uint32(16))) * np.uint32(0x7FEB352D)
            yield found ^ (found >> np.uint32(15)), at
