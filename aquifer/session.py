"""Spark session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: local-zone arithmetic is explicit in every operator."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(
    master: str = "local[*]", app: str = "aquifer", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A session for local runs and tests: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; a path without one belongs to the session's default file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, with its scheme.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session has none does it register
    a folder beside the session's managed tables (``spark.sql.warehouse.dir``), which the
    executors of a cluster share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work-{spark.sparkContext.applicationId}"
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root).rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (grouped pandas functions run there).

    Zips the package once per application into the session's shared work folder and adds it
    with ``addPyFile``, which distributes it to every executor. When that folder is not a
    file-system path (an object store or HDFS), nothing is written: the package is then
    deployed with the application (``spark-submit --py-files`` or the executor image).
    A no-op when already shipped.
    """
    import os
    import zipfile
    from urllib.parse import urlparse

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = urlparse(work_root(spark))
    if root.scheme != "file":
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = os.path.join(root.path, f"package-{app}")
    os.makedirs(out_dir, exist_ok=True)
    archive = os.path.join(out_dir, "aquifer.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for walk_root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(walk_root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
