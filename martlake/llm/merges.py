"""Merge the symbols of many words at once by a table of ranked pairs (byte pair encoding).

The symbols of all words lie in one flat array. Each round finds the best pair
of every word, merges it wherever that is safe, and closes the gaps; words
without a pair left leave the array.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max


class Merges:
    """Pairs of symbols, what each merges to, and its rank: the lowest merges first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, made: np.ndarray, ranks: np.ndarray):
        order = np.argsort(left << 32 | right)
        self.keys = (left << 32 | right)[order]
        self.made, self.ranks = made[order], ranks[order].astype(np.int32)
        # A symbol is hasty if it can merge again before, or along with, pairs of the rank that made it.
        latest = np.full(int(max(left.max(), right.max(), made.max())) + 1, -1)
        np.maximum.at(latest, made, ranks)
        self.hasty = np.zeros(len(latest), bool)
        for part in (left, right):
            self.hasty[part[ranks <= latest[part]]] = True

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair and what it merges to."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.made[at]

    def merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word (ascending numbers) until no pair is left: (symbols, words).

        Among a word's best pairs the leftmost merges first. The others of the
        same rank merge in the same round unless what they make is hasty.
        """
        done = []
        rank, made = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        rank[:-1], made[:-1] = self.pairs(symbols[:-1], symbols[1:])
        rank[:-1][word[:-1] != word[1:]] = NONE
        while len(symbols):
            fresh = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(fresh, len(word)))
            least = np.minimum.reduceat(rank, fresh)
            going = np.repeat(least != NONE, sizes)
            if not going.all():
                done.append((symbols[~going], word[~going]))
                symbols, word, rank, made = symbols[going], word[going], rank[going], made[going]
                sizes, least = sizes[least != NONE], least[least != NONE]
                if not len(symbols):
                    break
            best = np.flatnonzero(rank == np.repeat(least, sizes))
            first = np.append(True, word[best[1:]] != word[best[:-1]])
            group = np.cumsum(first) - 1
            hasty = np.bincount(group, self.hasty[made[best]]) > 0
            # In a row of overlapping pairs every other one merges, from the left.
            run = np.append(True, np.diff(best) != 1) | first
            odd = (np.arange(len(best)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 1
            at = best[first | ~(hasty[group] | odd)]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            at -= np.arange(len(at))
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            near = np.flatnonzero(changed)
            rank[near] = NONE
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near], made[near] = self.pairs(symbols[near], symbols[near + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]
