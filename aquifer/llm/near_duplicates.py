"""Near duplicates by a grouped prefix join on the Jaccard similarity of word shingles.

Two sets that are similar enough share one of their first shingles when all sets are sorted by one
global order, rare shingles first. So only these prefixes are joined. Documents with identical
prefix and size form one group, groups are paired and filtered by size and position, and only then
are their members expanded and compared shingle by shingle.

A family of thousands of near copies would still give millions of pairs. Its members are therefore
first compared with one of them only, and the full join then pairs groups of different components.
No link between components can be missed, and links within one change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.graphs import components
from aquifer.llm.tables import arrow_schema, frugal, prepare, read_table, written

WORDS = 5
# Documents link when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 75

# Counters of the table by which shingles are ordered: its size does not depend on the corpus.
COUNTERS = 1 << 20
CHUNK = 1 << 14
CACHED_WORDS = 100_000

ODD = np.random.default_rng(7).integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# A fixed table of bits tells which keys another table may hold, before anything is shuffled.
BITS = 1 << 26

ROWS = (
    "doc_id long, text_key long, n_shingles long, node long, group_id long, prefix array<long>"
)
SETS = "node long, shingles binary"
COUNTS = "chunk int, counts binary"
TEXTS = "text_key long, id long, text string"
SHARED = "g long, r long, n long, at long, shingle long"


class WordHashes(dict):
    """Hashes of words, the frequent ones from memory."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text.

    Words are parted by ASCII white space, with A-Z in lower case. A shorter text is one shingle;
    a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < WORDS:
        return np.asarray([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = len(words) - WORDS + 1
    return np.unique(mixed(sum(ids[k : k + size] * ODD[k] for k in range(WORDS))))


def prefix_length(size: int) -> int:
    """So many first shingles hold one in common with every set that is similar enough."""
    return size - -(-PERCENT * size // 100) + 1 if size else 0


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in all documents: 4 MB at any corpus size.

    The counts only order the shingles; those that share a counter cost time, never a link.
    """
    schema = arrow_schema(COUNTS)

    def rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
            schema=schema,
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            found = [shingles(t, hashes) for t in batch.column(0).to_pylist()]
            if found:
                total += np.bincount(
                    (np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS
                ).astype(np.uint32)
        parts = total.reshape(-1, CHUNK)
        yield rows({k: part for k, part in enumerate(parts) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.uint32)
        yield rows(total)

    chunks = docs.select("text").mapInArrow(frugal(count), COUNTS).repartition(COUNTERS // CHUNK, "chunk")
    counts = np.zeros((COUNTERS // CHUNK, CHUNK), dtype=np.uint32)
    for row in chunks.mapInArrow(frugal(add), COUNTS).collect():
        counts[row.chunk] = np.frombuffer(row.counts, np.uint32)
    return counts.ravel()


def lists(values: list[np.ndarray]) -> pa.ListArray:
    """Arrays of unsigned integers as one Arrow column of signed ones."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    joined = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(joined.view(np.int64)))


def shingled_rows(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per document: its set's size and hash (``node``), its group, and the set's prefix.

    Equal sets are one node, and only the first of them in a task carries its prefix, so copies
    add next to nothing. Two of a billion different sets share a hash with odds of about 1 in 40.
    """
    schema = arrow_schema(ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, none = WordHashes(), set(), np.zeros(0, np.uint64)
        for batch in batches:
            sizes, nodes, groups, prefixes = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, hashes)
                node = xxhash.xxh3_64_intdigest(found) >> 1
                sizes.append(len(found))
                nodes.append(node)
                if not len(found) or node in seen:
                    groups.append(None)
                    prefixes.append(none)
                    continue
                seen.add(node)
                rarest = np.lexsort((found, counts[(found % np.uint64(COUNTERS)).astype(np.int64)]))
                prefix = found[rarest[: prefix_length(len(found))]]
                prefixes.append(prefix)
                groups.append(xxhash.xxh3_64_intdigest(prefix, seed=len(found)) >> 1)
            columns = [
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()), pa.array(groups, pa.int64()), lists(prefixes),
            ]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(columns, schema)], schema=schema
            )

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(frugal(run), ROWS)


def bit_table(keys: DataFrame) -> np.ndarray:
    """Bits set for the single long column of ``keys``: 8 MB however many there are.

    A key whose bit is set may be missing from the table, which costs time only.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(BITS))
    words = keys.select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    bit = keys % BITS
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def linked(pairs: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the node pairs ``a, b`` whose whole shingle sets are similar enough."""
    pairs = written(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One document stands for each node; its text is read once more, not kept in between.
    chosen = (
        rows.join(needed, "node", "left_semi").groupBy("node").agg(F.min(F.struct("text_key", "doc_id")).alias("row"))
        .select("node", "row.text_key", "row.doc_id")
    )
    chosen = written(chosen, "chosen")
    wanted = bit_table(chosen.select("text_key"))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(wanted, batch.column("text_key").to_numpy())))

    texts = docs.select(F.xxhash64("text").alias("text_key"), F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    texts = texts.mapInArrow(frugal(some), TEXTS)
    schema = arrow_schema(SETS)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(t, hashes).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], schema=schema)

    same = (texts["text_key"] == chosen["text_key"]) & texts["id"].eqNullSafe(chosen["doc_id"])
    sets = written(texts.join(chosen, same).select("node", "text").mapInArrow(frugal(sets_of), SETS), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(left) + len(right) - len(np.union1d(left, right))
                keep.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_right = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    both = with_right.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    return written(both.select("a", "b", "left", "right").mapInArrow(frugal(compare), "a long, b long"), "linked")


def rooted(rows: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """``rows`` with their column ``key``, a node, replaced by its root."""
    found = rows.join(roots.select(F.col("node").alias(key), F.col("root").alias("_root")), key, "left")
    return found.withColumn(key, F.coalesce("_root", key)).select(rows.columns)


def shared_shingles(members: DataFrame) -> DataFrame:
    """The prefix shingles that groups of different components share: ``g, r, n, at, shingle``."""
    each = members.select("r", F.explode("prefix").alias("shingle"))
    between = each.groupBy("shingle").agg(F.min("r").alias("first"), F.max("r").alias("last")).where("first != last")
    between = written(between.select("shingle"), "between")
    wanted = bit_table(between)
    schema = arrow_schema(SHARED)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            values, sizes = prefix.flatten().to_numpy(), np.diff(prefix.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = marked(wanted, values)
            columns = [c.take(pa.array(row[kept])) for c in (batch.column(k) for k in ("g", "r", "n"))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(at[kept]), pa.array(values[kept])], schema=schema)

    found = members.select("g", "r", "n", "prefix").mapInArrow(frugal(spread), SHARED)
    return written(found.join(between, "shingle", "left_semi").distinct().select("g", "r", "n", "at", "shingle"), "shared")


# What can still be shared from here on must reach the share that similar sets have.
POSSIBLE = f"r1 != r2 and {100 + PERCENT} * least(n1 - at1, n2 - at2) >= {PERCENT} * (n1 + n2)"


def numbered(rows: DataFrame, k: int) -> DataFrame:
    return rows.select("shingle", *[F.col(c).alias(f"{c}{k}") for c in ("g", "r", "n", "at")])


# Shingles outside both prefixes can add at most the longer rest to those that the prefixes share.
ENOUGH = f"""{100 + PERCENT} * (size(array_intersect(prefix1, prefix2)) + greatest(n1 - size(prefix1), n2 - size(prefix2)))
    >= {PERCENT} * (n1 + n2)"""


def promising(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of the group pairs ``g1, r1, g2, r2`` whose prefixes have enough in common.

    ``groups`` has ``g, n, prefix``. Texts that share only a passage end here, before any whole
    set is moved.
    """
    pairs = written(pairs, "group-pairs")
    wanted = bit_table(pairs.select(F.explode(F.array("g1", "g2")).alias("g")))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(wanted, batch.column("g").to_numpy())))

    groups = written(groups.mapInArrow(frugal(some), groups.schema).dropDuplicates(["g"]), "groups")
    for k in (1, 2):
        pairs = pairs.join(groups.selectExpr(f"g g{k}", f"n n{k}", f"prefix prefix{k}"), f"g{k}")
    return pairs.where(ENOUGH).select("g1", "r1", "g2", "r2")


def pairs_with_hubs(shared: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Every group with one other of each shingle that it shares, by one member of each."""
    # The text that the others were copied from has few rare shingles ahead of a common one.
    hubs = shared.groupBy("shingle").agg(F.min(F.struct("at", "r", "g", "n")).alias("hub")).select("shingle", "hub.r", "hub.g", "hub.n", "hub.at")
    pairs = numbered(shared, 1).join(numbered(hubs, 2), "shingle").where(POSSIBLE).select("g1", "r1", "g2", "r2").distinct()
    nodes = members.groupBy("g", "r").agg(F.min("node").alias("node"))
    return expanded(promising(pairs, groups), nodes)


def all_pairs(shared: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """All members of groups of different components that share a shingle."""
    pairs = numbered(shared, 1).join(numbered(shared, 2), "shingle").where(POSSIBLE).where("r1 < r2")
    pairs = pairs.select("g1", "r1", "g2", "r2").distinct()
    return expanded(promising(pairs, groups), members.select("g", "r", "node").distinct())


def expanded(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    first, second = nodes.selectExpr("g g1", "r r1", "node a"), nodes.selectExpr("g g2", "r r2", "node b")
    found = pairs.join(first, ["g1", "r1"]).join(second, ["g2", "r2"])
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, root`` per document; linked documents have one root.

    Rows without words have no root. Repeated rows and equal texts share theirs.
    """
    prepare(docs.sparkSession)
    rows = written(shingled_rows(docs, shingle_counts(docs)), "shingled")
    members = rows.where("group_id is not null").selectExpr("node", "group_id g", "node r", "n_shingles n", "prefix")
    groups = members.select("g", "n", "prefix")
    shared = shared_shingles(members)
    links = linked(pairs_with_hubs(shared, members, groups), rows, docs)
    roots = components(links)
    # What is left lies in different components.
    members = written(rooted(members.drop("prefix"), "r", roots), "members")
    shared = rooted(shared, "r", roots)
    between = shared.groupBy("shingle").agg(F.min("r").alias("first"), F.max("r").alias("last")).where("first != last")
    shared = written(shared.join(between, "shingle", "left_semi").distinct(), "shared")
    roots = components(links.unionByName(linked(all_pairs(shared, members, groups), rows, docs)))
    found = rows.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left")
    root = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    return written(found.select("doc_id", "text_key", "n_shingles", root.alias("root")), "duplicates")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``, the smallest doc_id it is linked with.

    Links are transitive. A document without words (null and empty texts too) is linked with
    nothing, and its component is its own id. A null doc_id takes part but names no component
    unless it is alone. An empty table gives no rows.
    """
    rows = near_duplicate_rows(docs)
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest doc_id; columns stay.

    Documents without words stay. Rows that repeat both doc_id and text count as one document.
    """
    rows = near_duplicate_rows(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row")
    kept = rows.where("root is not null").groupBy("root").agg(first).select("row.doc_id", "row.text_key")
    kept = kept.unionByName(rows.where("root is null").select("doc_id", "text_key").distinct())
    kept = kept.toDF("kept_id", "kept_key")
    # Rows travel as one struct, so a column of theirs named like a helper column does no harm.
    keyed = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key")
    )
    same = keyed["id"].eqNullSafe(kept["kept_id"]) & (keyed["key"] == kept["kept_key"])
    one = keyed.join(kept, same, "left_semi").dropDuplicates(["id", "key"])
    return one.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
