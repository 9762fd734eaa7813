"""Surrogates keep kind, format, gender and coreference, and never collide. All data is made up."""

from __future__ import annotations

import re
import time

import pytest

from aquifer.llm import private_data as pd_
from aquifer.llm.private_data import find, luhn_ok, replaced, surrogate, with_surrogates

TEXT = (
    'Mail jo.34@mail7.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111, host 97.51.17.173, '
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962". Mr Paul Weber met Frau Weber. GB82 WEST 1234 5698 7654 32!'
)


def test_kinds_and_values():
    assert [(m.kind, m.value) for m in find(TEXT)] == [
        ("email", "jo.34@mail7.example.com"), ("phone", "+1 0175557713"), ("card", "4111111111111111"),
        ("ip", "97.51.17.173"), ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962"), ("given-m", "paul"),
        ("surname", "weber"), ("surname", "weber"), ("iban", "GB82WEST12345698765432"),
    ]


@pytest.mark.parametrize("text", ["", "In 2024, 3.14 and 1,000,000 words.", "Version 2.0. License 3.", "Then ten 12-13."])
def test_clean_text_stays(text):
    assert replaced(text, {}, "k") == text


def test_surrogates_keep_the_format():
    new = replaced(TEXT, {}, "k")
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"\d", "9", t))
    assert shape(new)[:80] == shape(TEXT)[:80]
    for mention in find(TEXT):
        assert TEXT[mention.start : mention.end] not in new
    card = next(m for m in find(new) if m.kind == "card")
    assert luhn_ok(card.value)
    names = re.search(r"Mr (\w+) (\w+) met Frau (\w+)\.", new)
    assert names[2] == names[3] and names[1][0].isupper()
    assert surrogate("given-f", "anna", 0, "k").endswith("a")
    assert re.fullmatch("[а-я]+", surrogate("surname", "иванова", 0, "k"))
    assert replaced(TEXT, {}, "other") != new


def test_capitals_and_separators_do_not_break_coreference():
    assert replaced("A@B.ORG", {}, "k") == replaced("a@b.org", {}, "k").upper()
    spaced, solid = replaced("4111-1111-1111-1111", {}, "k"), replaced("4111111111111111", {}, "k")
    assert spaced.replace("-", "") == solid


def test_colliding_surrogates_are_drawn_again(documents, monkeypatch):
    # Surrogates from a domain of ten digits only, so that first draws collide with each other
    # and with real values.
    real = {f"00{k}-00-0000" for k in range(4)}
    rows = [(k, f"Number {n} here") for k, n in enumerate(sorted(real))] + [(9, None), (None, "Number 001-00-0000 here")]
    docs = documents(rows).coalesce(1)
    mentions = pd_.written(pd_.mentions_of(docs), "test-mentions")
    assert mentions.select("value").distinct().count() == 4
    again = pd_.drawn_again(mentions, "k")
    assert again is None
    out = {r.doc_id: r.text for r in with_surrogates(docs).collect()}
    assert len({out[k] for k in range(4)}) == 4 and out[9] is None and out[None] == out[1]


def test_short_names_collide_and_stay_distinct(documents):
    letters = "abcdefghijklmnopqrstuvwxyz"
    people = [f"{a.upper()}{b}{c}" for a in letters[:10] for b in letters[:10] for c in letters[:8]]
    rows = [(k, f"Mr {name} called.", "en", "s", 0, 7, "x") for k, name in enumerate(people)]
    docs = documents(rows, ", text_key int, redrawn string")
    new = with_surrogates(docs)
    assert new.columns == docs.columns
    found = new.collect()
    made = [re.fullmatch(r"Mr (\w+) called\.", r.text)[1] for r in found]
    assert len(set(made)) == len(people) and not set(made) & set(people)
    assert {(r.text_key, r.redrawn) for r in found} == {(7, "x")}


@pytest.mark.parametrize("text", ["Password: ________", "Password\n============\nChoose one.", "token = ........"])
def test_marks_alone_are_no_secret(documents, text):
    assert [r.text for r in with_surrogates(documents([(1, text)])).collect()] == [text]


def test_entities_with_few_look_alikes_get_a_free_surrogate(documents):
    # Made-up values: numbers in other digits, a password of a letter without neighbours of its
    # case, addresses whose name is a mark, and all short numbers of one form.
    odd = ["Call +٤٤ ٢٠ ٧٩٤٦ ٠٩٥٨ now", "Password: ßßßßßßßß", *[f"Mail _@{c}.org" for c in "abcdefghijklmnop"]]
    short = [f"Call +10{k:03d} now" for k in range(1000)]
    texts = odd + short
    found = {r.doc_id: r.text for r in with_surrogates(documents(list(enumerate(texts))).coalesce(1)).collect()}
    assert len(set(found.values())) == len(texts) and not set(found.values()) & set(texts)
    assert re.fullmatch("Call \\+٤٤ [٠-٩]{2} [٠-٩]{4} [٠-٩]{4} now", found[0])


def test_a_used_up_space_is_widened():
    for kind, value in [("phone", "+1 0000"), ("secret", "½½½½½½½½"), ("email", "_@a.org"), ("surname", "王")]:
        drawn = {surrogate(kind, value, attempt, "k") for attempt in range(400)}
        assert len(drawn) > 90 and max(map(len, drawn)) > len(value)
    assert pd_.written_like("+1 00-00", "phone", "+1 123456") == "+1 12-3456"


def test_one_number_in_two_scripts_is_one_entity():
    assert find("+٤٤ ٢٠ ٧٩٤٦ ٠٩٥٨")[0].value == find("+44 20 7946 0958")[0].value


def test_names_are_replaced_throughout_a_text():
    text = "WEBER is here. Mr Paul Weber called. Weber's son and _Weber_ said Paul, not Webern, met weber@a.org. Yes, Sir. We and We."
    new = replaced(text, {}, "k")
    surname = surrogate("surname", "weber", 0, "k").capitalize()
    assert "Weber " not in new and "Paul" not in new and "WEBER" not in new and "Webern" in new
    assert new.count(surname) == 3 and new.startswith(surname.upper()) and f"{surname}'s son" in new and new.endswith("and We.")


@pytest.mark.parametrize(
    "text, values",
    [
        ("Mr O'Brien left. O’Brien's car", ["o'brien", "o'brien"]),
        ("Dr J. Smith and Dr J.R. Smith", ["j", "smith", "j", "r", "smith"]),
        ("Mrs van Dyke, Herr Otto von Stein.", ["dyke", "otto", "stein"]),
        ("Mr John F. Miller-Jones's dog", ["john", "f", "miller-jones"]),
        ("Call 555 123 4567 or 020 7946 0958 today", ["5551234567", "02079460958"]),
        ("Card 5500 0000 0000 0004", ["5500000000000004"]),
        ("In 100 200 300 or 1 000 000 cases on 01 02 2024", []),
    ],
)
def test_forms_of_names_and_national_numbers(text, values):
    assert [m.value for m in find(text)] == values
    assert not any(text[m.start : m.end] in replaced(text, {}, "k").split() for m in find(text))


def test_one_person_keeps_one_surrogate_under_any_title(documents):
    texts = [
        "Dr Anna Weber came. Frau Anna Weber left. Mr James said so, and Mr James Smith too.",
        "Prof Anna Weber wrote to Herr Smith.",
    ]
    first, second = (r.text for r in with_surrogates(documents(list(enumerate(texts)))).orderBy("doc_id").collect())
    anna, weber, anna2, weber2, james, james2, smith = re.fullmatch(
        r"Dr (\w+) (\w+) came\. Frau (\w+) (\w+) left\. Mr (\w+) said so, and Mr (\w+) (\w+) too\.", first
    ).groups()
    assert (anna, weber, james) == (anna2, weber2, james2) and anna.endswith("a")
    assert second == f"Prof {anna} {weber} wrote to Herr {smith}."


def test_surrogates_differ_across_given_names_and_surnames(documents):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"{a.upper()}{b}" for a in letters for b in letters[:12]]
    rows = [(k, f"Mrs {given} {family} called.") for k, (given, family) in enumerate(zip(names[::2], names[1::2]))]
    made = [w for r in with_surrogates(documents(rows)).collect() for w in r.text.split()[1:3]]
    assert len(set(made)) == len(names) and not set(made) & set(names)


def test_time_grows_with_the_number_of_entities():
    text = " ".join(f"host 10.{k // 65536}.{k // 256 % 256}.{k % 256}, mail u{k}@a.org;" for k in range(50_000))
    start = time.process_time()
    assert len(find(text)) == 100_000
    assert time.process_time() - start < 10


@pytest.mark.parametrize("text", ["The secret: understanding people.", "One token: Well-being. Yes"])
def test_words_of_a_sentence_are_no_secret(text):
    assert find(text) == []
    assert len(find("secret: hunter2hunter2 token=understanding Password: understanding")) == 3


def test_different_initials_stay_different():
    letters = "abcdefghijklmnopqrstuvwxyz"
    made = [surrogate("initial", c, 0, "k") for c in letters]
    assert sorted(made) == list(letters) and all(a != b for a, b in zip(made, letters))


def test_empty_table(documents):
    assert with_surrogates(documents([])).collect() == []
