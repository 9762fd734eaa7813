"""Quality rules: lines that many documents of one source repeat, and what a text holds without them.

A line that a large share of a source's documents carry, such as a notice or a menu, says nothing about
any of them. Such lines are found by counting and taken out; a document of which too little is left is
rejected, as is one that fails the plain rules on its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.near_duplicates import ODD, WordHashes, mixed
from aquifer.llm.tables import arrow_schema, batch_of_rows, prepare, read_table, written

SYMBOLS = "#*$%&|<>"
WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# A line goes when more than this share of the different texts of its source hold it, and this many.
LIMIT_SHARE = 0.05
LIMIT_TEXTS = 10
# A document stays when this share of its words is left, and no fewer words than any text needs.
LEAST_LEFT = 0.5

# Words are parted by ASCII white space, here and in the Java pattern.
SPACE = r"[\x20\x09-\x0D]+"
MEASURES = (
    "doc_id long, text_key long, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long"
)


def measures(text: str | None, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in windows that occur twice or more."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated, windows = 0, len(words) - WINDOW + 1
    if windows > 1:
        ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        keys = mixed(sum(ids[k : k + windows] * ODD[k] for k in range(WINDOW)))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        if same.any():
            starts = np.concatenate([order[1:][same], order[:-1][same]])
            inside = np.zeros(len(words), dtype=bool)
            for k in range(WINDOW):
                inside[starts + k] = True
            repeated = int(inside.sum())
    symbols = sum(map(data.count, SYMBOLS.encode())) if text else 0
    return len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), repeated


def measured(docs: DataFrame) -> DataFrame:
    """The measures of every document, with a key of its text."""
    schema = arrow_schema(MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            *names, texts = (c.to_pylist() for c in batch.columns)
            yield batch_of_rows([(*name, *measures(text, hashes)) for *name, text in zip(*names, texts)], schema)

    return keyed(docs).mapInArrow(run, MEASURES)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, source, text``; a missing source is one of its own, the empty one."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), text.alias("text")
    )


def normalised(line: Column) -> Column:
    """A line as it is compared: lower case, numbers alike, white space of any length as one blank."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), SPACE, " ")), "[0-9]+", "0")


def line_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, source, at, line, words`` for every line with words, ``line`` a hash of it."""
    key = ["doc_id", "text_key", "source", "at"]
    lines = keyed(docs).select(*key[:3], F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    lines = lines.select(*key, normalised(F.col("raw")).alias("line")).where("line != ''")
    return lines.select(
        *key, F.xxhash64("line").alias("line"),
        (F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1).cast("long").alias("words"),
    )


def frequent_lines(lines: DataFrame, share: float = LIMIT_SHARE, least: int = LIMIT_TEXTS) -> DataFrame:
    """``source, line`` of the lines above the limit of their source.

    Texts are counted, so exact copies of a document count once. Counts combine before the shuffle,
    which spreads a source over its lines and a frequent line over its texts. At most ``lines in a
    text / share`` lines of a source can exceed the limit.
    """
    texts = lines.groupBy("source").agg(F.count_distinct("text_key").alias("texts"))
    counts = lines.groupBy("source", "line").agg(F.count_distinct("text_key").alias("n")).where(F.col("n") > least)
    return counts.join(texts, "source").where(F.col("n") > share * F.col("texts")).select("source", "line")


def document_rules(docs: DataFrame) -> DataFrame:
    """Per document its measures, ``base_failed``, ``n_left`` (words outside frequent lines) and ``kept``.

    Null and empty texts have no words and fail. Rows that repeat a document get one result each. A
    null doc_id is kept as it is. An empty table gives no rows.
    """
    prepare(docs.sparkSession)
    key = ["doc_id", "text_key", "source"]
    lines = written(line_rows(docs), "lines")
    frequent = written(frequent_lines(lines), "frequent-lines")
    # Repeated rows of the table hold the same lines at the same places.
    found = lines.join(frequent, ["source", "line"]).dropDuplicates([*key, "at"])
    removed = found.groupBy(*key).agg(F.sum("words").alias("removed")).toDF("r_doc_id", "r_text_key", "r_source", "removed")
    rows = measured(docs)
    same = rows["doc_id"].eqNullSafe(removed["r_doc_id"]) & (rows["text_key"] == removed["r_text_key"]) & (rows["source"] == removed["r_source"])
    joined = rows.join(removed, same, "left")
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    enough = (left >= LEAST_WORDS) & (left >= LEAST_LEFT * F.col("n_words"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), left.alias("n_left"),
    )


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return document_rules(read_table(spark, folder, "documents"))
