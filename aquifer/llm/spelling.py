"""Spelling variants: words one letter apart, found by composing automata, and their usual form.

The vocabulary becomes an acceptor, an automaton with as few states as possible that accepts its words.
Composed with a transducer that makes exactly one edit, and with the acceptor again, it accepts the pairs
of words that are one insertion, deletion or replacement apart.

Two such words share their first half or their second half. So the work is parted by the state that the
acceptor reaches after half a word, read forwards or backwards, and each part composes its own automata.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifer.llm.tables import arrow_schema, batch_of_rows, prepare, written

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
# A near word is the form of another when it occurs so many times as often.
FORM_FACTOR = 5

# Longer runs of letters than LEAST_LETTERS only, so that all others are passed over quickly.
WORD = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

COUNTS = "word string, n long"
NEAR = "word string, n_near long, near_n long, near_word string"


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n`` of the words of six letters or more that occur five times or more in all texts.

    Only A to Z become lower case. Tasks count their own words before the shuffle, so a frequent word
    travels once a task.
    """
    schema = arrow_schema(COUNTS)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                # Bytes have lower case for A to Z alone.
                counts.update(WORD.findall((text or "").encode("utf-8", "replace").lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.selectExpr("cast(text as string) text").mapInArrow(count, COUNTS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


class Acceptor:
    """The smallest automaton that accepts the given words, which must be sorted and distinct."""

    def __init__(self, words: list[str]):
        self.final = [False]
        self.steps: list[dict[str, int]] = [{}]
        known: dict[tuple, int] = {}
        # The states of the last word that may still change, with the step that leads to each.
        open_states: list[tuple[int, str, int]] = []

        def close(depth: int) -> None:
            while len(open_states) > depth:
                state, letter, child = open_states.pop()
                self.steps[state][letter] = known.setdefault((self.final[child], *self.steps[child].items()), child)

        last = ""
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            close(shared)
            state = open_states[-1][2] if open_states else 0
            for letter in word[shared:]:
                self.final.append(False)
                self.steps.append({})
                child = len(self.steps) - 1
                self.steps[state][letter] = child
                open_states.append((state, letter, child))
                state = child
            self.final[state] = True
            last = word
        close(0)

    def common(self, p: int, q: int) -> list[str]:
        """What both states accept."""
        found, stack = [], [(p, q, "")]
        while stack:
            p, q, text = stack.pop()
            if self.final[p] and self.final[q]:
                found.append(text)
            right = self.steps[q]
            stack += [(child, right[letter], text + letter) for letter, child in self.steps[p].items() if letter in right]
        return found

    def edits(self, state: int) -> list[tuple[str, str]]:
        """The pairs of texts accepted from a state that differ by one edit of their first letter.

        A letter inserted into a row of equal ones counts as the last of them, so that every pair is
        found at one state only.
        """
        steps, found = list(self.steps[state].items()), []
        for k, (a, after_a) in enumerate(steps):
            if self.final[state] and self.final[after_a]:
                found.append((a, ""))
            for m, (b, after_b) in enumerate(steps):
                if m > k:
                    found += [(a + rest, b + rest) for rest in self.common(after_a, after_b)]
                if m != k and b in self.steps[after_a]:
                    found += [(a + b + rest, b + rest) for rest in self.common(self.steps[after_a][b], after_b)]
        return found

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each pair once."""
        edits: dict[int, list[tuple[str, str]]] = {}
        path: list[str] = []
        stack: list[tuple[int, str, int]] = [(0, "", 0)]
        while stack:
            state, letter, depth = stack.pop()
            del path[max(depth - 1, 0) :]
            path.append(letter)
            if state not in edits:
                # From a state with one way on, both texts take it.
                single = len(self.steps[state]) < 2 and not self.final[state]
                edits[state] = [] if single else self.edits(state)
            if edits[state]:
                before = "".join(path)
                yield from ((before + a, before + b) for a, b in edits[state])
            stack += [(child, step, depth + 1) for step, child in self.steps[state].items()]


def near_in_part(backwards: bool, half: int, counts: dict[str, int]) -> dict[str, tuple[int, int, str]]:
    """Per word of one part how many near words it has there, and the most frequent of them.

    The words share their first ``half`` letters, or their last if ``backwards``. A pair belongs to the
    part of half its shorter word, and to the forward one if it shares both halves.
    """
    words = sorted(w[::-1][half:] if backwards else w[half:] for w in counts)
    some = next(iter(counts))
    shared = some[::-1][:half] if backwards else some[:half]
    found: dict[str, tuple[int, int, str]] = {}
    for a, b in Acceptor(words).near_pairs():
        a, b = shared + a, shared + b
        if backwards:
            a, b = a[::-1], b[::-1]
            if a[:half] == b[:half]:
                continue
        if min(len(a), len(b)) // 2 != half:
            continue
        for word, other in ((a, b), (b, a)):
            n, least, name = found.get(word, (0, 0, ""))
            found[word] = (n + 1, *min((least, name), (-counts[other], other)))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near_word``: how many words are one edit away, and the most frequent one.

    Of equally frequent ones the first in code-point order counts. Words without near words are left
    out. A part holds only words that share half their letters, so it stays small in any vocabulary.
    """
    schema = arrow_schema(NEAR)
    halves = F.expr("array_distinct(array(int(length(word) div 2), int((length(word) - 1) div 2)))")
    parts = words.select("word", "n", F.explode(halves).alias("half"))
    parts = parts.select("word", "n", "half", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    shared = F.when(F.col("backwards"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)"))
    parts = parts.select("backwards", "half", shared.alias("shared"), "word", "n")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for (backwards, half, _), members in groupby(rows, key=lambda r: r[:3]):
            counts = {word: n for *_, word, n in members}
            if len(counts) > 1:
                out += [(w, n, -least, name) for w, (n, least, name) in near_in_part(backwards, half, counts).items()]
            if len(out) > 10_000:
                yield batch_of_rows(out, schema)
                out = []
        yield batch_of_rows(out, schema)

    key = ["backwards", "half", "shared"]
    found = parts.repartition(*key).sortWithinPartitions(*key).mapInArrow(compose, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near_word"))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", (-F.col("best.least")).alias("near_n"), F.col("best.near_word").alias("near_word"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a ``form``: the last form that one comes to.

    Forms are ever more frequent, so there are no circles. Each step doubles the way covered.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        joined = reached.join(further, "root", "left")
        reached = written(joined.select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per word of the vocabulary ``form, root, n, n_near, form_n``.

    ``form`` is its most frequent near word if that occurs five times as often, else null; ``root`` is
    where following the forms ends, the word itself if it has none. Null and empty texts hold no words,
    repeated rows count each time, and an empty table gives no rows.
    """
    prepare(docs.sparkSession)
    words = written(vocabulary(docs), "vocabulary")
    found = words.join(near_words(words), "word", "left")
    usual = F.col("near_n") >= FORM_FACTOR * F.col("n")
    found = written(
        found.select(
            "word", F.when(usual, F.col("near_word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
