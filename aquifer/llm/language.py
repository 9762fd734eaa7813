"""Language identification by compression: the language whose sample text helps most wins.

Each language gets a dictionary of raw sample text. A document is reduced to lower-case words and
compressed once per language, in short blocks so that the dictionary matters all the way through;
the smallest total names the language, and a narrow margin to the runner-up rejects the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer.llm.tables import prepare, read_table, release_memory

UNDETERMINED = "und"

# The learning sample: so many documents per language at most, one passage of each.
SAMPLE_DOCUMENTS = 100
PASSAGE_CHARS = 400

BLOCK_BYTES = 2048
LEVEL = 6
# Odds of the better language per byte saved, as a natural logarithm.
BYTE_WEIGHT = 0.5
# A document is accepted when the best size is smaller than the second by this share at least.
LEAST_MARGIN = 0.003

NOT_LETTERS = re.compile(r"[\W\d_]+")


def words_only(text: str) -> bytes:
    """The lower-case words of a text in UTF-8, without digits and punctuation."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def fit_dictionaries(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """Sample text per language from the columns ``text`` and ``lang``, most frequent language first.

    A bounded sample: passages from the middle of ``sample_documents`` different texts per
    language, picked by a hash of the text. Rows without text or language are not used. Only
    this sample reaches the driver. A language with a single text is learned from that one.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("texts"))
    counts = counts.collect()
    known = {r.lang: r.n for r in counts}
    if not known:
        return {}
    # Four times the wanted share of each language's different texts by hash, then exactly the first
    # ones of those. Copies share a hash, so they do not count.
    share = F.create_map(*[F.lit(v) for r in counts for v in (r.lang, min(1.0, 4 * sample_documents / r.texts))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    middle = F.greatest(F.lit(1), ((F.length("text") - PASSAGE_CHARS) / 2).cast("int"))
    picked = (
        usable.where(place < share[F.col("lang")] * (1 << 20))
        .select("lang", place.alias("place"), F.substring(F.col("text"), middle, F.lit(PASSAGE_CHARS)).alias("passage"))
        .distinct()
        .withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("place", "passage")))
        .where(F.col("k") <= sample_documents)
        .collect()
    )
    ranked = sorted(known, key=lambda lang: (-known[lang], lang))
    passages = {lang: sorted((r.place, r.passage) for r in picked if r.lang == lang) for lang in ranked}
    return {lang: b" ".join(words_only(p) for _, p in found) for lang, found in passages.items() if found}


@lru_cache(maxsize=1)
def compressors(dictionaries: tuple[bytes, ...]) -> list:
    """One zstandard compressor per language, with its dictionary digested once.

    Only those of the latest dictionaries stay, as a Python worker may serve many tables.
    """
    import zstandard

    made = []
    for text in dictionaries:
        raw = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False))
    return made


def sizes(text: str | None, dictionaries: tuple[bytes, ...]) -> np.ndarray | None:
    """Compressed size of the whole text per language; None without any letter.

    Signs that stand for numbers, such as \u00bd, \u2460 or \u2167, are no letters.
    """
    if not any(map(str.isalpha, text or "")):
        return None
    words = words_only(text)
    blocks = [words[k : k + BLOCK_BYTES] for k in range(0, len(words), BLOCK_BYTES)]
    return np.asarray([sum(len(c.compress(b)) for b in blocks) for c in compressors(dictionaries)], dtype=float)


def identified(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct per text: ``lang``, ``score`` (0 to 1) and ``accepted``.

    Null texts and texts without letters are ``und`` with score 0 and not accepted. Equal sizes
    go to the language with more learning documents, with a narrow margin and so not accepted.
    A single learned language is accepted with score 1.
    """
    languages, contents = list(dictionaries), tuple(dictionaries.values())

    @F.pandas_udf("lang string, score double, accepted boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                found = sizes(value, contents) if contents else None
                if found is None:
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                best = int(found.argmin())
                odds = np.exp(BYTE_WEIGHT * (found[best] - found))
                others = np.delete(found, best)
                clear = not len(others) or others.min() - found[best] >= max(1.0, LEAST_MARGIN * others.min())
                rows.append((languages[best], float(1 / odds.sum()), bool(clear)))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])
        release_memory()

    return run(text)


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, learned from their own ``text`` and ``lang``; same columns.

    Rejects null texts, texts without letters and narrow margins. Where no row names a language
    there is nothing to tell apart, and every document with a letter stays.
    """
    prepare(docs.sparkSession)
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identified(F.col("text"), dictionaries)["accepted"])


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by a hash of doc_id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = fit_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), dictionaries).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
