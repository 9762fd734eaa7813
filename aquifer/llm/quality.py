"""Quality grades by ordinal regression: one score per text, cut by ordered thresholds.

A cumulative-link model: ``P(grade > k) = sigmoid(w . x - threshold_k)``, with one weight vector
over hashed words and word shapes for all grades. It gives each document an expected grade and the
probability of the top grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.tables import arrow_schema, batch_of_rows, frugal, prepare, read_table, release_memory

# Grades of rated documents: poor text, sound but toxic text, sound text.
POOR, TOXIC, SOUND = 0, 1, 2
GRADES = 3

# The model is fitted on so many rated documents at most, picked by a hash of their ids.
SAMPLE_DOCUMENTS = 12_000

BUCKETS = 1 << 18
# A word counts once it occurs in so many sample documents.
LEAST_OCCURRENCES = 4
STEPS = 150
RATE = 0.05
PENALTY = 2e-4
KEEP_PROBABILITY = 0.5

EDGES = re.compile(r"^\W+|\W+$")


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


class Features:
    """Hashed features of a text; what a word adds is kept for its next occurrence."""

    LONGEST, MOST = 40, 200_000

    def __init__(self):
        self.words: dict[str, tuple[int, int]] = {}

    def word(self, text: str) -> tuple[int, int]:
        """Buckets of a word and of its shape: capitals and the marks around it."""
        known = self.words.get(text)
        if known is None:
            core = EDGES.sub("", text)
            marks = text.replace(core, "_", 1) if core else text
            case = "A" if len(core) > 1 and core.isupper() else "a"
            known = bucket("word " + core.lower()), bucket(f"shape {case} {marks[:8]}")
            if len(text) <= self.LONGEST:
                if len(self.words) >= self.MOST:
                    self.words.clear()
                self.words[text] = known
        return known

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and values: 1 per distinct word, shares of word shapes, and how much repeats."""
        counts = Counter((text or "").split())
        total = sum(counts.values())
        if not total:
            return np.asarray([bucket("empty")], dtype=np.int32), np.ones(1, dtype=np.float32)
        found = [self.word(w) for w in counts]
        words = {w for w, _ in found}
        shapes: Counter = Counter()
        for (_, shape), n in zip(found, counts.values()):
            shapes[shape] += n
        repeats = bucket(f"distinct {int(10 * len(counts) / total)} of {total.bit_length()}")
        index = [repeats, *words, *shapes]
        value = [1.0] * (1 + len(words)) + [4.0 * n / total for n in shapes.values()]
        return np.asarray(index, dtype=np.int32), np.asarray(value, dtype=np.float32)


class Model:
    """Weights shared by all grades, and the thresholds between them."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold; it falls from one to the next."""
        score = float(self.weights[index] @ value)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def fit(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> Model:
    """Fit weights and ordered thresholds by gradient steps on the likelihood of the grades."""
    sizes = np.asarray([len(i) for i, _ in features])
    index = np.concatenate([i for i, _ in features])
    value = np.concatenate([v for _, v in features]).astype(np.float64)
    row = np.repeat(np.arange(len(features)), sizes)
    kept = np.bincount(index, minlength=BUCKETS)[index] >= min(LEAST_OCCURRENCES, len(features))
    index, value, row = index[kept], value[kept], row[kept]
    used, index = np.unique(index, return_inverse=True)
    n = len(features)
    # Thresholds stay ordered: the first is free, each next one adds a positive step.
    parameters = np.concatenate([np.zeros(len(used)), [-1.0], np.zeros(GRADES - 2)])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, free = parameters[: len(used)], parameters[len(used) :]
        thresholds = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
        score = np.bincount(row, weights[index] * value, minlength=n)
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))
        # P(grade = k) is the difference of neighbouring tail probabilities.
        tails = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        at = np.arange(n)
        chance = np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-9)
        slope = above * (1 - above)
        upper = np.where(grades[:, None] == np.arange(GRADES - 1)[None, :], slope, 0.0)
        lower = np.where(grades[:, None] - 1 == np.arange(GRADES - 1)[None, :], slope, 0.0)
        by_threshold = (upper - lower) / chance[:, None] / n
        by_score = by_threshold.sum(1)
        down = -by_threshold.sum(0)
        gradient = np.concatenate(
            [
                np.bincount(index, by_score[row] * value, minlength=len(used)) + PENALTY * weights,
                [down.sum()],
                [down[k:].sum() * np.exp(free[k]) for k in range(1, GRADES - 1)],
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        parameters -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = parameters[: len(used)]
    free = parameters[len(used) :]
    return Model(weights, free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))]))


def grades_of(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from ratings; a document rated more than once takes its lowest grade."""
    grade = F.when(F.col("quality") == 0, POOR).when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 1, SOUND)
    return labels.select("doc_id", grade.alias("grade")).dropna().groupBy("doc_id").agg(F.min("grade").alias("grade"))


def fit_model(docs: DataFrame, rated: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model | None:
    """Fit on a bounded sample of rated documents; None when no document with text is rated.

    The sample's ids are few by construction, so they are broadcast and no text is shuffled.
    Features are made where the documents lie, the fit runs in one task on the sample, and only
    the fitted weights reach the driver.
    """
    total = rated.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = min(1.0, 1.2 * sample_documents / max(total, 1))
    sample = rated.where(place < share * (1 << 20)).orderBy(place, "doc_id").limit(sample_documents)
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    features_schema, weights_schema = "grade int, index binary, value binary", "weights binary, thresholds binary"
    feature_rows, weight_rows = arrow_schema(features_schema), arrow_schema(weights_schema)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Features()
        for batch in batches:
            texts, grades = (batch.column(c).to_pylist() for c in ("text", "grade"))
            rows = [(g, *(a.tobytes() for a in made(t))) for t, g in zip(texts, grades)]
            yield batch_of_rows(rows, feature_rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        if rows:
            rows.sort()
            pairs = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for _, i, v in rows]
            model = fit(pairs, np.asarray([g for g, _, _ in rows]))
            yield batch_of_rows([(model.weights.tobytes(), model.thresholds.tobytes())], weight_rows)

    made = chosen.select("text", "grade").mapInArrow(frugal(features), features_schema)
    fitted = made.repartition(1).mapInArrow(frugal(learn), weights_schema).collect()
    if not fitted:
        return None
    return Model(np.frombuffer(fitted[0].weights, np.float32), np.frombuffer(fitted[0].thresholds, np.float64))


def graded(text: Column, model: Model) -> Column:
    """A struct per text: ``expected_grade`` (0 to 2), ``p_sound`` (probability of the top grade)
    and ``keep``. Null and empty texts are graded by their own feature and never kept."""

    @F.pandas_udf("expected_grade double, p_sound double, keep boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        made = Features()
        for texts in batches:
            rows = []
            for value in texts:
                above = model.above(*made(value))
                keep = bool(value and value.strip()) and above[-1] >= KEEP_PROBABILITY
                rows.append((float(above.sum()), float(above[-1]), bool(keep)))
            yield pd.DataFrame(rows, columns=["expected_grade", "p_sound", "keep"])
        made = None
        release_memory()

    return run(text)


def sound_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model keeps, with unchanged columns.

    Without any rated document there is no model, and every document with text stays.
    """
    prepare(docs.sparkSession)
    model = fit_model(docs, grades_of(labels))
    if model is None:
        return docs.where(F.trim("text") != "")
    return docs.where(graded(F.col("text"), model)["keep"])


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of sound text and the keep decision for every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_model(docs, grades_of(read_table(spark, folder, "labels")))
    if model is None:
        unknown = F.lit(None).cast("double")
        has_text = F.coalesce(F.trim("text") != "", F.lit(False))
        return docs.select("doc_id", unknown.alias("expected_grade"), unknown.alias("p_sound"), has_text.alias("keep"))
    found = docs.select("doc_id", graded(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.expected_grade", "found.p_sound", "found.keep")
