"""Language identification and quality grades on small made-up corpora, with held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aquifer.llm import language
from aquifer.llm.language import accepted_documents, fit_dictionaries, identified
from aquifer.llm.quality import fit_model, graded, grades_of, quality_grades, sound_documents

WORDS = {
    "en": "the water of this meter was read by an engineer while they were waiting outside with their tools".split(),
    "de": "das wasser dieser zähler wurde gestern abgelesen und dann nicht mehr geprüft weil niemand zuhause war".split(),
    "fr": "le compteur est relevé chaque matin par une équipe qui note les chiffres dans son carnet bleu".split(),
}


def sentences(lang: str, seed: int, n: int = 40) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=n)).capitalize() + "."


def test_held_out_languages(documents):
    learned = documents([(k, sentences(lang, k), lang, "s", 0) for lang in WORDS for k in range(20)])
    held_out = documents([(k, sentences(lang, k), lang, "s", 0) for lang in WORDS for k in range(100, 140)])
    dictionaries = fit_dictionaries(learned)
    assert set(dictionaries) == set(WORDS)
    found = held_out.select("lang", identified(F.col("text"), dictionaries).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.f.score <= 1 for r in found)
    odd = documents([(1, None), (2, ""), (3, "12 + 7!"), (4, sentences("de", 1, 50_000)), (4, "x"), (5, "½ ² ① Ⅷ")])
    rows = odd.select("doc_id", identified(F.col("text"), dictionaries).alias("f")).collect()
    assert [r.f.lang for r in rows[:4]] == ["und", "und", "und", "de"]
    assert [r.f.accepted for r in rows] == [False, False, False, True, False, False] and rows[5].f.lang == "und"


def test_a_language_with_one_text_is_learned(documents):
    learned = documents([(k, sentences("en", k), "en", "s", 0) for k in range(20)] + [(99, sentences("fr", 1), "fr", "s", 0)])
    dictionaries = fit_dictionaries(learned)
    found = documents([(1, sentences("fr", 7)), (2, sentences("en", 70))]).select(identified(F.col("text"), dictionaries).lang)
    assert [r[0] for r in found.collect()] == ["fr", "en"]


def test_copies_do_not_thin_out_the_sample(documents):
    names = [f"{a}{b}x" for a in "abcdefgh" for b in "abcdefgh"]
    texts = [*names, *["One notice."] * 5000]
    dictionary = fit_dictionaries(documents(list(enumerate(texts))))["en"].decode()
    assert set(dictionary.split()) == {*names, "one", "notice"}


def test_only_clear_documents_stay(documents):
    rows = [(k, sentences(lang, k), lang, "s", 0, True) for lang in WORDS for k in range(9)]
    docs = documents([*rows, (50, None, None, None, None, None), (51, "???", "en", "s", 3, None)], ", accepted boolean")
    kept = accepted_documents(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == set(rows)
    assert accepted_documents(documents([])).collect() == []
    assert [r.doc_id for r in accepted_documents(documents([(1, "a", None, None, 1), (2, None)])).collect()] == [1]


def rated(documents, spark, start, n):
    rows, labels = [], []
    for k in range(start, start + n):
        text, label = sentences("en", k, 60), (k, 1, 0)
        if k % 5 == 0:
            text, label = text.upper().replace(" ", "!! "), (k, 0, 0)
        elif k % 5 == 1:
            text, label = text + " You horrible nitwit.", (k, 1, 1)
        rows.append((k, text))
        labels.append(label)
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_grades(spark, documents):
    model = fit_model(rated(documents, spark, 0, 300)[0], grades_of(rated(documents, spark, 0, 300)[1]))
    assert model.thresholds[0] < model.thresholds[1]
    docs, labels = rated(documents, spark, 1000, 100)
    found = docs.select("doc_id", graded(F.col("text"), model).alias("g")).join(labels, "doc_id").collect()
    right = [r.g.keep == (r.quality == 1 and r.toxic == 0) for r in found]
    assert sum(right) >= 0.95 * len(right)
    means = [sum(r.g.expected_grade for r in found if (r.quality, r.toxic) == g) for g in ((0, 0), (1, 1))]
    assert means[0] < means[1]


def test_odd_rows_and_missing_ratings(spark, documents):
    docs, labels = rated(documents, spark, 0, 60)
    ratings = labels.union(spark.createDataFrame([(7, 1, None), (None, 0, 0), (8, None, None)], labels.schema))
    odd = documents([(1, None), (2, ""), (None, sentences("en", 3, 60)), (2, "the water of this meter")])
    kept = sound_documents(docs.union(odd), ratings.union(ratings))
    assert kept.columns == docs.columns and kept.where("text is null or text = ''").isEmpty()
    assert sound_documents(docs.union(odd), labels.limit(0)).count() == 62
    assert sound_documents(documents([]), labels).collect() == []


def test_without_ratings_only_text_is_kept(spark, documents, tmp_path):
    documents([(1, None), (2, " "), (3, "a text")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id: r.keep for r in quality_grades(spark, str(tmp_path)).collect()} == {1: False, 2: False, 3: True}


def test_only_the_latest_dictionaries_stay_in_memory():
    for number in range(3):
        # Made-up sample texts of two languages.
        assert language.sizes("the river", (b"the river %d" % number, b"la rivi %d" % number)) is not None
    assert language.compressors.cache_info().currsize == 1
