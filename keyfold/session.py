"""Session helpers: making the package importable by Python workers, and suggested settings."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIP_SETTING = "spark.keyfold.shipPackage"
# Applications (SparkContext ids) that already received the package.
_shipped: set[str] = set()

# Settings worth setting on a cluster session; see the README for sizing notes.
SUGGESTED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Spells of one busy location are joined in each task before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def ship_package(spark: SparkSession) -> None:
    """Make ``keyfold`` importable on executors (what ``--py-files`` does at submit time).

    Operators that run Python (pandas UDFs, grouped maps, state functions)
    call this first. It zips the installed package once per application and
    hands it to Spark, which serves it to every executor; on a cluster the
    archive is first copied into the shared work area. Set
    ``spark.keyfold.shipPackage=false`` when the package is already deployed
    (``--py-files`` or an installed wheel).
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped or spark.conf.get(_SHIP_SETTING, "true") == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="keyfold-pkg-")
    archive = os.path.join(out_dir, "keyfold.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if not sc.master.startswith("local"):
        from keyfold.sources.paths import copy_from_local, work_area

        shared = f"{work_area(spark)}/keyfold-package/{sc.applicationId}/keyfold.zip"
        copy_from_local(spark, archive, shared)
        archive = shared
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
