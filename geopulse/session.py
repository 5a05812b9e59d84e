"""Session set-up: recommended settings and shipping this package to Python workers."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins, coalesces small shuffle partitions
    # and splits skewed ones at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rewrite only the partitions a job produces (streaming maintenance).
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "geopulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, folder: str) -> None:
    """Makes ``geopulse`` importable in Python workers, once per application.

    When ``folder`` (the shared checkpoint folder) is a mounted file system
    path, the package is zipped there and added with ``addPyFile``, like
    ``--py-files`` at submit time.  On a remote file system the package is
    expected to be installed on the executors or passed with ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if "://" in folder and not folder.startswith("file:"):
        return
    local = folder.split(":", 1)[1] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local, f"geopulse-{app}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
