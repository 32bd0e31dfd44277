"""Values of words that are computed once for each distinct word.

Running text repeats its words, so a classifier that sums over words looks
most of them up. The table is dropped when it has grown large; it changes
the speed only.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

#: Distinct words that are remembered in a task.
REMEMBERED = 600_000


class WordNumbers:
    """Numbers for distinct words, from 0."""

    def __init__(self, limit: int = REMEMBERED):
        self.limit = limit
        self.places: dict[str, int] = {}

    def meet(self, texts: list[list[str]]) -> tuple[bool, list[str]]:
        """Number the new words of ``texts``. Returns whether all earlier ones were
        dropped, and the new words in order."""
        words = set().union(*texts)
        new = [w for w in words if w not in self.places]
        dropped = bool(self.places) and len(self.places) + len(new) > self.limit
        if dropped:
            self.places, new = {}, list(words)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        return dropped, new

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and where each text's begin (and the last end)."""
        ends = np.cumsum([0, *map(len, texts)])
        return np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64,
                           int(ends[-1])), ends


class WordValues:
    """Rows of ``compute(words)``, an array with one row for each word."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = REMEMBERED):
        self.compute, self.numbers = compute, WordNumbers(limit)
        self.values: np.ndarray | None = None

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The values of each text's words, in their order."""
        dropped, new = self.numbers.meet(texts)
        if new or self.values is None:
            rows = self.compute(new)
            self.values = rows if dropped or self.values is None else np.concatenate((self.values, rows))
        places, ends = self.numbers.of(texts)
        found = self.values[places]
        return [found[a:b] for a, b in zip(ends[:-1], ends[1:])]
