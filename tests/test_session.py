"""Session helpers: the shared work folder and the package shipped to Python workers."""

from __future__ import annotations

import os
import zipfile
from types import SimpleNamespace
from urllib.parse import urlparse

from aquifer.session import qualified, ship_package, work_root


def test_package_archive_lives_under_the_work_folder(spark):
    ship_package(spark)
    folder = os.path.join(urlparse(work_root(spark)).path, f"package-{spark.sparkContext.applicationId}")
    archive = os.path.join(folder, "aquifer.zip")
    assert os.path.isfile(archive)
    with zipfile.ZipFile(archive) as zf:
        names = set(zf.namelist())
    assert "aquifer/session.py" in names
    assert "aquifer/plans/replay.py" in names


def test_shipping_twice_is_a_no_op(spark):
    ship_package(spark)
    folder = os.path.join(urlparse(work_root(spark)).path, f"package-{spark.sparkContext.applicationId}")
    before = os.path.getmtime(os.path.join(folder, "aquifer.zip"))
    ship_package(spark)
    assert os.path.getmtime(os.path.join(folder, "aquifer.zip")) == before


def test_a_path_without_a_scheme_belongs_to_the_default_file_system(spark):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    assert qualified(spark, "/shared/work") == "file:/shared/work"
    before = hadoop.get("fs.defaultFS")
    hadoop.set("fs.viewfs.mounttable.tables.link./data", "file:///tmp")
    hadoop.set("fs.defaultFS", "viewfs://tables/")
    try:
        assert qualified(spark, "/data/work") == "viewfs://tables/data/work"
    finally:
        hadoop.set("fs.defaultFS", before)


def test_without_a_checkpoint_folder_work_goes_beside_the_managed_tables(spark):
    registered = []
    context = SimpleNamespace(
        applicationId="app-1",
        getCheckpointDir=lambda: None,
        setCheckpointDir=registered.append,
        _jvm=spark.sparkContext._jvm,
        _jsc=spark.sparkContext._jsc,
    )
    conf = SimpleNamespace(get=lambda name, *default: default[0] if default else "/managed/tables")
    root = work_root(SimpleNamespace(sparkContext=context, conf=conf))
    assert root == "file:/managed/tables/_work-app-1"
    assert registered == ["/managed/tables/_work-app-1"]
