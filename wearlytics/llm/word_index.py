"""An FM-index over word ids that lists phrases and windows with their counts.

The sequence is sorted by the context of each word up to ``depth`` words, once
forwards and once backwards.  A phrase is an interval in both orders.  It grows
by one word on either side: the words found before (or after) its occurrences
split the interval, and the last-to-first mapping leads to the new ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _order(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of keys from 0.  Sorting plain numbers is several times
    faster, so each key carries its place in its lowest bits where they fit."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of the pairs (first, second); equal pairs share one."""
    keys = first * (int(second.max(initial=0)) + 1) + second
    order = _order(keys)
    ranks, keys = np.empty(len(keys), dtype=np.int64), keys[order]
    ranks[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
    return ranks


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), dtype=values.dtype)])


class Side:
    """One reading direction: the word before each context, in context order."""

    def __init__(self, words: np.ndarray, depth: int):
        ranks, known = words, 1
        while known < depth:
            step = min(known, depth - known)
            ranks, known = _ranked(ranks, _shifted(ranks, step)), known + step
        order = _order(ranks)
        self.before = words[order - 1]  # the first word follows the last one, which is a boundary
        self.first = np.empty(len(words), dtype=np.int64)  # last-to-first mapping
        self.first[_order(self.before)] = np.arange(len(words))


class WordIndex:
    """Phrases of a sequence of word ids from 1; 0 is a boundary that no phrase crosses."""

    def __init__(self, words: np.ndarray, depth: int):
        words = np.concatenate([words.astype(np.int64), [0]])
        self.depth = depth
        self.sizes = np.bincount(words)
        self.forwards, self.backwards = Side(words, depth), Side(words[::-1], depth)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word ids, counts) of all phrases, by length from 1 to ``depth``."""
        for words, counts, _ in self._intervals():
            yield words, counts

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word ids, counts) of the phrases that reach from each word to the next boundary, or over ``depth`` words.

        Every word of the sequence begins exactly one of them.
        """
        ends = np.concatenate([[0], np.cumsum(self.backwards.before == 0)])
        for words, counts, mirrored in self._intervals():
            if words.shape[1] < self.depth:
                counts = ends[mirrored + counts] - ends[mirrored]  # those that a boundary follows
            yield words[counts > 0], counts[counts > 0]

    def _intervals(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word ids, counts, starts in the backwards order) of all phrases, by length."""
        ids = np.flatnonzero(self.sizes)
        ids = ids[ids > 0]
        starts = np.cumsum(self.sizes) - self.sizes
        words, counts = ids[:, None], self.sizes[ids]
        at, mirrored = starts[ids], starts[ids]
        yield words, counts, mirrored
        for length in range(2, self.depth + 1):
            # Growing in turns keeps both intervals in use; each phrase arises once.
            to_left = length % 2 == 0
            side, own, other = (self.forwards, at, mirrored) if to_left else (self.backwards, mirrored, at)
            parent, new, own, other, counts = _grown(side, own, other, counts)
            at, mirrored = (own, other) if to_left else (other, own)
            words = np.column_stack([new, words[parent]] if to_left else [words[parent], new])
            if not len(words):
                return
            yield words, counts, mirrored


def _grown(side: Side, own: np.ndarray, other: np.ndarray, counts: np.ndarray) -> tuple:
    """All phrases one word longer on ``side``: (parent, new word, both interval starts, counts)."""
    parent = np.repeat(np.arange(len(own)), counts)
    inside = np.arange(len(parent)) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.repeat(own, counts) + inside
    keys = parent * (int(side.before.max(initial=0)) + 1) + side.before[rows]
    order = _order(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    leads = rows[order[starts]]  # the first occurrence of each new word inside its interval
    new, parent = side.before[leads], parent[order[starts]]
    # In the other order, words that sort before the new one come first inside the parent's interval.
    mirrored = other[parent] + starts - (np.cumsum(counts) - counts)[parent]
    real = new > 0
    return parent[real], new[real], side.first[leads][real], mirrored[real], sizes[real]
