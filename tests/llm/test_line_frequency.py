"""Quality rules: the measures of a text, and lines that many texts of a source share."""

from __future__ import annotations

import random
import re
from collections import Counter

from aquifer.llm.line_frequency import document_rules, measures
from aquifer.llm.near_duplicates import WordHashes

NOTICE = "Please accept our 12 cookies before you read any further on this page of ours"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    inside = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_match_their_definition():
    pick, hashes = random.Random(4), WordHashes()
    for _ in range(500):
        text = "".join(pick.choices(["a", "bé", "#", "<", " ", "  ", "\n", "\t", " ", "\x1c", "ö b a "], k=pick.randint(0, 60)))
        assert measures(text, hashes) == plain_measures(text), repr(text)


def prose(pick, n):
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def test_frequent_lines_deplete_a_document(documents):
    pick = random.Random(5)
    rows = [(k, prose(pick, 60) + "\n" + NOTICE.replace("12", str(k)), "en", "a", 0) for k in range(40)]
    # Short of its source's notice this text has too few words left; elsewhere the same line is no notice.
    rows += [(100, prose(pick, 45) + "\n " + NOTICE.upper(), "en", "a", 0), (101, prose(pick, 45) + "\n" + NOTICE, "en", "b", 0)]
    # Many exact copies of one text do not make its lines frequent.
    copied = prose(pick, 30) + "\n" + prose(pick, 30)
    rows += [(200 + k, copied, "en", "a", 0) for k in range(60)]
    rows += [(300, None, "en", "a", 0), (301, "", None, None, 0), (302, "x y z " * 50, "en", None, 0), rows[0]]
    found = document_rules(documents(rows)).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[k] for k in range(40)) and all(kept[200 + k] for k in range(60))
    assert not kept[100] and kept[101]
    assert {r.n_left for r in found if r.doc_id == 0} == {60}
    assert all(r.base_failed and not r.kept for r in found if r.doc_id >= 300)


def test_no_documents_have_no_verdicts(documents):
    assert document_rules(documents([])).count() == 0
