"""Where jobs keep their tables: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A cluster names it in its configuration.  Only a local session without the
    setting gets a fresh temporary folder, which is then set for the session.
    """
    found = spark.conf.get(CHECKPOINT_CONF, None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="recordflow-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.conf.get(CHECKPOINT_CONF).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder that no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/recordflow/{label}-{uuid.uuid4().hex[:12]}"


_ARCHIVE = "recordflow.zip"
_shipping = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Steps that run Python on the executors (file decoding, name normalization)
    unpickle functions from this package there.  When the package is not
    installed on the cluster, it is zipped once per application on the driver
    and distributed with addPyFile, as spark-submit --py-files would.  The
    sessions of an application share its files and each stream runs in a session
    of its own, so the application's list of files tells whether it is there.
    """
    sc = spark.sparkContext
    with _shipping:
        if any(path.rpartition("/")[2] == _ARCHIVE for path in sc.listFiles):
            return
        root = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="recordflow-code-"), _ARCHIVE)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, dirs, files in os.walk(root):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.join("recordflow", os.path.relpath(full, root)))
        sc.addPyFile(archive)
