"""Runs of words that repeat with a period, such as a sentence written many times over.

Words are appended to a text one after another or in portions. Its completed
blocks of 8, 16, 32, ... words each have a catcher, which compares the words
appended later with its block. Once a block comes again at a distance below
its catcher's limit, the words between are half of a square (a stretch
written twice in a row). Squares of one distance that touch are one run, and
an open run goes on with every word that equals the one a period before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import text_of

REPEATS = 3  # a run holds its period at least so many times
PORTION = 1 << 16  # words appended at a time


def _mixed(x: np.ndarray, level: int) -> np.ndarray:
    """Numbers that look random and depend on ``x``."""
    x = (x + np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class SquareCatcher:
    """Finds the runs of a growing sequence of word numbers.

    A run is a stretch of words with smallest period ``q``, of at least
    ``min_length`` words and ``3 * q`` words, that no neighbouring word
    continues. Of the words in it that have an equal one a period before, at
    least ``2/3 * min_length`` and ``2 * q`` stand in a row, so these hold a
    whole block of the largest size up to ``q``, or of the smallest size.
    """

    def __init__(self, min_length: int = 24):
        self.min_length = min_length
        self.words = np.empty(0, np.int64)
        # By level k: a hash of the 2**k words from each place on.
        self.windows: list[np.ndarray] = []
        self.smallest = ((2 * min_length + 2) // 3 + 1).bit_length() - 2
        # By period: stretches of words that equal the one a period before, as [first, end).
        self.stretches: dict[int, list[list[int]]] = {}

    def append(self, words: np.ndarray) -> None:
        """Add words and advance all comparisons by them."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        n = len(self.words)
        for period, found in self.stretches.items():
            if found[-1][1] == before:
                found[-1][1] = self._end(period, before)
        level, size = 0, 1
        # A block's first copy is at least its size away, or one word for the smallest blocks.
        while n >= (size + 1 if level <= self.smallest else 2 * size):
            self._extend_windows(level)
            if level >= self.smallest:
                self._catch(level, before)
            level, size = level + 1, 2 * size

    def _extend_windows(self, level: int) -> None:
        if level == len(self.windows):
            self.windows.append(np.empty(0, np.uint64))
        have = len(self.windows[level])
        if level == 0:
            new = _mixed(self.words[have:].astype(np.uint64), 0)
        else:
            half, below = 1 << (level - 1), self.windows[level - 1][have:]
            new = _mixed(below[:-half], level) + below[half:] if len(below) > half else below[:0]
        self.windows[level] = np.concatenate([self.windows[level], new])

    def _catch(self, level: int, before: int) -> None:
        """Compare every block of a level with the windows that the new words complete."""
        size, windows = 1 << level, self.windows[level]
        first = max(0, before // size - 3)
        blocks = windows[first * size :: size]
        places, periods = [], []
        # Row r holds the windows that follow block r at distances nearest to nearest + size - 1.
        for nearest in [1, size] if level == self.smallest else [size]:
            later = windows[first * size + nearest :]
            rows = -(-len(later) // size)
            # Windows beyond the end of the words equal no block.
            filler = np.repeat(~blocks[rows - 1 : rows], rows * size - len(later))
            same = np.concatenate([later, filler]).reshape(-1, size) == blocks[:rows, None]
            row, column = np.nonzero(same)
            places.append((first + row) * size + column + nearest)
            periods.append(column + nearest)
        place, period = np.concatenate(places), np.concatenate(periods)
        if not len(place):
            return
        fresh = (place + size > before) & ~self._explained(place - period, place + size, size)
        place, period = place[fresh], period[fresh]
        for p in np.unique(period).tolist():
            self._add_stretches(p, np.sort(place[period == p]), size)

    def _explained(self, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
        """Which of the stretches lie in a known one of a period up to ``size``: their own periods are its multiples."""
        known = sorted((first - p, end) for p, found in self.stretches.items() if p <= size for first, end in found)
        if not known:
            return np.zeros(len(start), bool)
        starts, ends = np.array(known).T
        at = np.searchsorted(starts, start, "right")
        return np.concatenate([[0], np.maximum.accumulate(ends)])[at] >= end

    def _add_stretches(self, period: int, places: np.ndarray, size: int) -> None:
        found = self.stretches.get(period, [])
        covered = found[-1][1] if found else 0
        at = 0
        while at < len(places):
            place = int(places[at])
            if place >= covered:
                end = self._end(period, place)
                # Different words may share a hash.
                if end >= place + size:
                    found.append([self._start(period, place), end])
                    covered = end
            at = max(at + 1, int(np.searchsorted(places, covered)))
        if found:
            self.stretches[period] = found

    def _end(self, period: int, at: int) -> int:
        """The first place from ``at`` on whose word differs from the one a period before."""
        step = 64
        while at < len(self.words):
            now = self.words[at : at + step]
            differs = now != self.words[at - period : at - period + len(now)]
            if differs.any():
                return at + int(differs.argmax())
            at, step = at + len(now), 2 * step
        return at

    def _start(self, period: int, at: int) -> int:
        """The first place of the stretch before ``at`` whose words equal those a period before."""
        step = 64
        while at > period:
            low = max(period, at - step)
            differs = self.words[low:at] != self.words[low - period : at - period]
            if differs.any():
                return at - int(differs[::-1].argmax())
            at, step = low, 2 * step
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run, by start and period."""
        smallest: dict[tuple[int, int], int] = {}
        for period in sorted(self.stretches):
            for first, end in self.stretches[period]:
                if end - first + period >= max(self.min_length, REPEATS * period):
                    smallest.setdefault((first - period, end), period)
        return sorted((start, end - start, period) for (start, end), period in smallest.items())


def find_runs(words: list, min_length: int = 24, portion: int = PORTION) -> list[tuple[int, int, int]]:
    """The runs of a list of words as ``(start, length, period)``."""
    numbers: dict = {}
    catcher = SquareCatcher(min_length)
    for at in range(0, len(words), portion):
        new = [numbers.setdefault(word, len(numbers)) for word in words[at : at + portion]]
        catcher.append(np.array(new, np.int64))
    return catcher.runs()


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_repeats(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Every document's periodic runs and its text with one period left of each.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed`` (the words that stay,
    joined by one blank). Null texts have no words, repeated rows give equal
    results, other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found, texts = [], []
                for text in part.column("text"):
                    # White space of bytes is the blank and the characters 09 to 0D.
                    words = text.as_py().split()
                    runs = find_runs(words, min_length) if len(words) >= min_length else []
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    texts.append(b" ".join(collapse(words, runs)))
                collapsed = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.record_batch([part.column("doc_id"), pa.array(found, pa.list_(RUN)), collapsed], ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
