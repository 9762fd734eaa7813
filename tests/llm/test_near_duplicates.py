"""The prefix join against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

from aquifer.llm.graphs import components
from aquifer.llm.near_duplicates import distinct_documents, near_duplicate_components


def brute_force(rows):
    """(doc_id, set size, smallest linked doc_id) per row, by comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    least = [d for d, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if i != j and one and 100 * len(one & other) >= 75 * len(one | other) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return sorted((d, len(s), c) for (d, _), s, c in zip(rows, sets, least))


def edited(text: str, edits: int, draw: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


def corpus() -> list[tuple[int, str | None]]:
    draw = random.Random(5)
    prose = lambda n: " ".join(f"w{draw.randrange(400)}" for _ in range(n))
    passage = prose(60)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "One  Two\nthree", "é É", "É É"]
    for size in (12, 30, 80, 300):
        for _ in range(4):
            base = prose(size)
            texts += [base, base.upper(), *[edited(base, draw.randrange(1, 2 + size // 25), draw) for _ in range(6)]]
    # Chains of edits, and one passage that many documents share.
    chain = prose(150)
    for _ in range(12):
        chain = edited(chain, 2, draw)
        texts.append(chain)
    texts += [f"{prose(draw.randrange(4, 40))} {passage} {prose(3)}" for _ in range(40)]
    draw.shuffle(texts)
    return [(7 * k + 3, t) for k, t in enumerate(texts)]


def test_components_equal_those_of_all_pairs(documents):
    rows = corpus()
    found = near_duplicate_components(documents(rows).repartition(5)).collect()
    expected = brute_force(rows)
    assert sorted(tuple(r) for r in found) == expected
    assert len({c for _, _, c in expected}) < len(rows) - 60


def test_one_document_of_each_component_stays(documents):
    rows = [(4, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (3, "other words here"), (5, None), (6, "")]
    full = [(*r, "en", "s", 0, 1, "x") for r in rows]
    docs = documents([*full, (None, "a b c d e f", "en", "s", 0, 1, "x")], ", node int, root string")
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (2, "A b c d e f"), (3, "other words here"), (5, None), (6, ""),
    ]
    assert distinct_documents(documents([])).collect() == []


def test_long_chains_and_stars_become_one_component(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (101, 100)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}
