"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from aquifer.llm.spelling import Acceptor, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts):
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in word)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o), default=None) for w, found in others.items()}
    forms = {w: o if o and counts[o] >= 5 * counts[w] else None for w, o in best.items()}
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(others[word]), counts[form] if form else None))
    return rows


def test_acceptor_finds_each_near_pair_once():
    pick = random.Random(1)
    for _ in range(300):
        words = sorted({"".join(pick.choices("ab", k=pick.randint(1, 7))) for _ in range(pick.randint(0, 30))})
        found = sorted(tuple(sorted(pair)) for pair in Acceptor(words).near_pairs())
        assert found == [(a, b) for a in words for b in words if a < b and near(a, b)]


def test_variants_match_a_plain_comparison(documents):
    pick = random.Random(2)
    words = ["".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(60)]
    words += [w[:k] + w[k + 1 :] for w in words for k in (0, 3, len(w) - 1)]
    # Made-up misspellings: ever rarer words, each one letter from the next.
    texts = ["harbour " * 800 + "harbor\n" * 130, "Harbor-harbr " * 20, "ÀBCDEF àbcdef " * 5, None, "", "123 !"]
    texts += [" ".join(w for w in words for _ in range(int(pick.paretovariate(0.6)) % 300)) for _ in range(4)]
    texts += [texts[-1], "z" * 30_000 + " " + ("y" * 20_000 + " ") * 5]
    found = {tuple(r) for r in spelling_variants(documents(list(enumerate(texts)))).collect()}
    assert found == plain_variants(texts)
    assert {r[0]: r[2] for r in found}["harbor"] == "harbour"


def test_no_documents_have_no_words(documents):
    assert spelling_variants(documents([])).count() == 0
