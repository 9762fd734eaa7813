"""Periodic runs of words, found on a grammar of each text instead of the text itself.

Texts from broken pages or generators repeat a phrase over and over. Re-Pair turns such a text into a
small grammar: the most frequent pairs of neighbours become new symbols, again and again. A run lies
across the middle of the lowest symbol that covers it, so every symbol is searched once for the runs
across its middle, and what is found holds wherever the text uses the symbol.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aquifer.llm.near_duplicates import ODD, WordHashes, mixed
from aquifer.llm.tables import arrow_schema, batch_of_rows, prepare

# A run is at least so many words long and repeats its period at least so many times.
LEAST_LENGTH = 6
LEAST_REPEATS = 4

RUNS = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
    "collapsed_sha256 string, collapsed string, starts array<long>, lengths array<long>, periods array<long>"
)
BASE = np.uint64(0x9E3779B97F4A7C15)


def repeated_stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """The stretches outside which no run can lie: every three words of a run occur three times in the text."""
    windows = len(ids) - 2
    if len(ids) < LEAST_LENGTH:
        return []
    keys = mixed(sum(ids[k : k + windows] * ODD[k] for k in range(3)))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    group = np.cumsum(first) - 1
    often = np.zeros(windows + 2, dtype=np.int8)
    often[1:-1][order] = np.bincount(group)[group] >= LEAST_REPEATS - 1
    edges = np.flatnonzero(np.diff(often))
    return [(int(a), int(b) + 2) for a, b in zip(edges[::2], edges[1::2]) if b + 2 - a >= LEAST_LENGTH]


class Grammar:
    """Re-Pair over a sequence of symbols, and the runs of the sequence.

    All of the most frequent pairs that do not compete for a symbol are replaced in one step. When no
    pair is left that occurs twice, neighbours are joined until one symbol covers everything.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        _, sequence = np.unique(ids, return_inverse=True)
        sequence = sequence.astype(np.int64)
        self.n = len(ids)
        self.symbols = int(sequence.max()) + 1
        # Per new symbol: its left and right part, the length of the left one and of both.
        self.rules: list[tuple[int, int, int, int]] = []
        self.plain = self.symbols
        places = np.arange(self.n)
        lengths = np.ones(self.n, dtype=np.int64)
        random = np.random.default_rng(5)
        first: dict[int, int] = {}
        while len(sequence) > 1:
            pairs = sequence[:-1] * self.symbols + sequence[1:]
            found, pair, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            most = int(counts.max())
            if most < 2:
                chosen = np.zeros(len(pairs), dtype=bool)
                chosen[::2] = True
            else:
                # A symbol is a left or a right part in this step, never both, so no two pairs overlap.
                side = random.integers(0, 2, self.symbols, dtype=np.int8)
                chosen = (2 * counts[pair] >= most) & (side[sequence[:-1]] == 0) & (side[sequence[1:]] == 1)
                same = (sequence[:-1] == sequence[1:]) & (2 * counts[pair] >= most)
                if same.any():
                    # Of equal neighbours every second pair counts, from the first one on.
                    at = np.flatnonzero(same)
                    begin = np.concatenate([[True], np.diff(at) > 1])
                    offset = at - at[np.flatnonzero(begin)[np.cumsum(begin) - 1]]
                    doubled = at[offset % 2 == 0]
                    chosen[doubled] = True
                    chosen[doubled[doubled + 1 < len(chosen)] + 1] = False
                    chosen[doubled[doubled > 0] - 1] = False
                if not chosen.any():
                    continue
            at = np.flatnonzero(chosen)
            used, new = np.unique(pair[at], return_inverse=True)
            left, right = found[used] // self.symbols, found[used] % self.symbols
            sample = np.zeros(len(used), dtype=np.int64)
            sample[new] = at
            for k in range(len(used)):
                p = int(sample[k])
                first[self.symbols + k] = int(places[p])
                self.rules.append((int(left[k]), int(right[k]), int(lengths[p]), int(lengths[p] + lengths[p + 1])))
            sequence[at] = self.symbols + new
            lengths[at] += lengths[at + 1]
            self.symbols += len(used)
            keep = np.ones(len(sequence), dtype=bool)
            keep[at + 1] = False
            sequence, places, lengths = sequence[keep], places[keep], lengths[keep]
        self.first = first
        self.top = int(sequence[0])

    def occurrences(self) -> dict[int, np.ndarray]:
        """Where in the sequence each new symbol's text begins, all places that derive from the top."""
        places: dict[int, list[np.ndarray]] = {self.top: [np.zeros(1, dtype=np.int64)]}
        found = {}
        for symbol in range(self.symbols - 1, self.plain - 1, -1):
            at = np.concatenate(places.pop(symbol))
            found[symbol] = at
            left, right, middle, _ = self.rules[symbol - self.plain]
            if left >= self.plain:
                places.setdefault(left, []).append(at)
            if right >= self.plain:
                places.setdefault(right, []).append(at + middle)
        return found

    def runs(self) -> list[tuple[int, int, int]]:
        """``start, length, period`` of every run, by start and then period."""
        ends: dict[int, list[tuple[int, int]]] = {}
        places = self.occurrences()
        text = Text(self.ids)
        for k, (_, _, middle, size) in enumerate(self.rules):
            if size >= LEAST_LENGTH:
                begin = self.first[self.plain + k]
                for start, end, period in text.runs_across(begin, begin + middle, begin + size):
                    for at in places[self.plain + k].tolist():
                        ends.setdefault(period, []).append((at + start - begin, at + end - begin))
        merged = []
        for period, intervals in ends.items():
            intervals.sort()
            start, end = intervals[0]
            for a, b in intervals[1:]:
                # Stretches of one period that share as much as a period are one stretch.
                if a + period <= end:
                    end = max(end, b)
                else:
                    merged.append((start, end - start, period))
                    start, end = a, b
            merged.append((start, end - start, period))
        return sorted(merged, key=lambda r: (r[0], r[2]))


class Text:
    """Compares stretches of a sequence by hashes of its prefixes."""

    def __init__(self, ids: np.ndarray):
        self.n = len(ids)
        self.powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(self.n, BASE))])
        # The sum of id * BASE ** place; stretches compare after a shift to the same place.
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(ids) * self.powers[:-1])])

    def same(self, a, b, length):
        """Whether the stretches at ``a < b`` are equal, for numbers or arrays of them."""
        left, right = self.sums[a + length] - self.sums[a], self.sums[b + length] - self.sums[b]
        return left * self.powers[b - a] == right

    def forward(self, a: int, b: int, most: int) -> int:
        """How far the stretches at ``a < b`` agree, at most so far."""
        low = 0
        while low < most:
            half = (low + most + 1) // 2
            if self.same(a + low, b + low, half - low):
                low = half
            else:
                most = half - 1
        return low

    def backward(self, a: int, b: int, most: int) -> int:
        """How far the stretches that end at ``a < b`` agree."""
        low = 0
        while low < most:
            half = (low + most + 1) // 2
            if self.same(a - half, b - half, half - low):
                low = half
            else:
                most = half - 1
        return low

    def runs_across(self, begin: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        """``start, end, period`` of the runs within a stretch that lie across its middle.

        Of a run's four periods or more, two lie on one side of the middle. So a period is possible
        only if the two blocks of its length next to the middle are equal, on the left or the right.
        """
        found: dict[tuple[int, int], int] = {}
        for side in (-1, 1):
            room = middle - begin if side < 0 else end - middle
            periods = np.arange(1, min(room // 2, (end - begin) // LEAST_REPEATS) + 1)
            first = middle - 2 * periods if side < 0 else np.full(len(periods), middle)
            periods = periods[self.same(first, first + periods, periods)]
            while len(periods):
                period = int(periods[0])
                at = middle - period if side < 0 else middle
                start = at - self.backward(at, at + period, at - begin)
                stop = at + period + self.forward(at, at + period, end - at - period)
                if start < middle < stop and stop - start >= max(LEAST_LENGTH, LEAST_REPEATS * period):
                    found[start, stop] = min(period, found.get((start, stop), period))
                # Two blocks inside a stretch of a shorter period that divides theirs say nothing new.
                inside = middle - 2 * periods >= start if side < 0 else middle + 2 * periods <= stop
                periods = periods[(periods % period != 0) | ~inside]
        return [(start, stop, period) for (start, stop), period in found.items()]


def word_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every periodic run in a sequence of word hashes."""
    found = []
    with np.errstate(over="ignore"):
        for begin, end in repeated_stretches(ids):
            found += [(begin + start, length, period) for start, length, period in Grammar(ids[begin:end]).runs()]
    return sorted(found, key=lambda r: (r[0], r[2]))


def described(text: str | None, hashes: WordHashes) -> tuple:
    """The columns of RUNS after ``doc_id`` for one text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    runs = word_runs(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else None
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [word for word, kept in zip(words, keep.tolist()) if kept]
    collapsed = b" ".join(words)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (
        len(runs), *top, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest(),
        collapsed.decode("utf-8", "surrogatepass") if runs else text, *([r[k] for r in runs] for k in range(3)),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs, the one that repeats most, and the text with each run cut to one period.

    ``starts``, ``lengths`` and ``periods`` list all runs, in words from 0. ``collapsed`` is the text as
    it was where nothing repeats. Null and empty texts have no runs; repeated rows give one result each,
    and an empty table gives no rows. Each text is read where it lies, so nothing is shuffled.
    """
    prepare(docs.sparkSession)
    schema = arrow_schema(RUNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            yield batch_of_rows([(doc, *described(text, hashes)) for doc, text in zip(ids, texts)], schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, RUNS)
