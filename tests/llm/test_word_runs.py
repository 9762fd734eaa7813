"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from aquifer.llm.near_duplicates import WordHashes
from aquifer.llm.word_runs import periodic_runs, word_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start : stop + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    pick, hashes = random.Random(3), WordHashes()
    for _ in range(1500):
        letters, words = pick.choice([1, 2, 3, 50]), []
        for _ in range(pick.randint(0, 6)):
            block = [pick.randrange(letters) for _ in range(pick.randint(1, 7))]
            words += (block * 40)[: pick.randint(1, 40)]
        ids = np.asarray([hashes[str(w).encode()] for w in words], dtype=np.uint64)
        assert word_runs(ids) == plain_runs(words), words


def test_long_periodic_texts_take_little_time():
    some = np.random.default_rng(1).integers(0, 1 << 62, 20_000, dtype=np.uint64)
    for period in (1, 7, 20_000):
        assert word_runs(np.resize(some[:period], 100_000)) == [(0, 100_000, period)]


def test_texts_are_cut_to_one_period_and_odd_rows_have_results(documents):
    # Made-up texts: a phrase five times, a text without runs, nothing at all, and a repeated row.
    phrase = "see the  next page\n" * 5
    rows = [(1, "first " + phrase + "end"), (2, "a b\tc"), (3, None), (4, ""), (2, "a b\tc"), (5, " \n")]
    docs = documents([(*r, "en", "made up", 0, 9) for r in rows], ", collapsed long")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == 6
    first = found[1]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 20, 4, 5000)
    assert first.collapsed == "first see the next page end"
    assert first.runs_sha256 == hashlib.sha256(b"1,20,4\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(first.collapsed.encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2].n_runs == 0 and found[2].start is None and found[2].collapsed == "a b\tc"
    assert all(found[k].runs_sha256 == found[k].collapsed_sha256 == empty for k in (3, 4, 5))
    assert periodic_runs(docs.limit(0)).count() == 0
