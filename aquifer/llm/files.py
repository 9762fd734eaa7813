"""Binary files written and read by Spark, on whatever file system the session uses."""

from __future__ import annotations

import gzip

from pyspark.sql import DataFrame, SparkSession

# Ends every file: an empty gzip member, so that a file of gzip members stays valid.
TAIL = gzip.compress(b"", mtime=0)


def write_files(contents: DataFrame, path: str) -> None:
    """Write the binary column ``content`` to ``path``, one file per row, each followed by TAIL.

    Files are committed like any table of Spark's, so a repeated task leaves no second copy.
    """
    (
        contents.selectExpr("cast(content as string) as value")
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", TAIL.decode("latin-1"))
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of every file written to ``path``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_range(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """A few bytes out of the middle of one file."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()
