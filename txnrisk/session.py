"""Session helpers: making the package importable on Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark import StorageLevel
from pyspark.sql import SparkSession

_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session, so Python workers can import it.

    Functions run by ``mapInPandas`` and ``applyInPandas`` refer to helpers of
    this package; workers started anywhere on the cluster need it on their path.
    The zip is made once per Spark application in a fresh temporary folder of
    the driver and distributed by Spark itself.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="txnrisk-pkg-")
    target = os.path.join(folder, "txnrisk.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("txnrisk", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


# Storage level of intermediate tables a job reads more than once. Disk-backed
# blocks keep executor (and, in local mode, driver) heaps free for execution,
# and a lost block is recomputed from its lineage.
REUSE = StorageLevel.DISK_ONLY


def reuse(df):
    """Materialise an intermediate table that later steps read more than once.

    The table is checkpointed into the shared checkpoint folder: the lineage
    is cut, a lost executor does not lose it, and no cache entry keeps its
    plan (and the broadcast tables inside) alive after the job is done.
    """
    from txnrisk.sources.tables import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
