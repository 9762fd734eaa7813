"""Tables that grow commit by commit, so that a stopped job continues where its last commit ended.

A commit covers all cycles after the one before it up to its own number, ``upto``. Its range is noted
before anything is written. A run that stops half-way is therefore repeated over the same range and
overwrites what it left; only then does the ledger move on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# After so many commits a table of changes is written out whole, so that reading it stays cheap.
COMMITS_PER_WHOLE = 50


class Ledger:
    """Tables under ``path``, one folder per name; ``schemas`` gives their columns as DDL."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = schemas

    def _marks(self, kind: str) -> list[int]:
        """Numbers of the marks of one kind, ``planned`` or ``done``."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_{kind}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(f.getPath().getName()) for f in files.listStatus(folder)) if files.exists(folder) else []

    def _mark(self, kind: str, upto: int) -> None:
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_{kind}/{upto}")
        mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(mark)

    def last(self) -> int | None:
        """The last cycle that is complete."""
        return max(self._marks("done"), default=None)

    def unfinished(self) -> int | None:
        """The end of a range that was begun and not committed."""
        done = self.last()
        return max((p for p in self._marks("planned") if done is None or p > done), default=None)

    def begin(self, upto: int) -> None:
        """Note that the tables are about to be written up to a cycle."""
        self._mark("planned", upto)

    def commit(self, upto: int) -> None:
        """Everything up to a cycle is written."""
        self._mark("done", upto)

    def _part(self, name: str, upto: int) -> str:
        return f"{self.path}/{name}/upto={upto}"

    def write(self, name: str, rows: DataFrame, upto: int) -> DataFrame:
        """Write what a commit adds to a table, over what a stopped run left, and read it back."""
        rows.write.mode("overwrite").parquet(self._part(name, upto))
        return self.spark.read.schema(rows.schema).parquet(self._part(name, upto))

    def read(self, name: str, after: int | None = None) -> DataFrame:
        """All committed rows of a table, or those added after a commit, with their ``upto``."""
        schema = f"{self.schemas[name]}, upto long"
        done = [u for u in self._marks("done") if after is None or u > after]
        if not done:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        return rows.where(F.col("upto").between(done[0], done[-1]))

    def whole_due(self) -> bool:
        """Whether the commit being written shall hold tables of changes as a whole."""
        return len(self._marks("done")) % COMMITS_PER_WHOLE == COMMITS_PER_WHOLE - 1

    def changes(self, name: str) -> DataFrame:
        """A table of changes from its last whole state on; a key's newest row has the greatest ``upto``."""
        done = self._marks("done")
        whole = len(done) // COMMITS_PER_WHOLE * COMMITS_PER_WHOLE
        return self.read(name, after=done[whole - 2] if whole > 1 else None)
