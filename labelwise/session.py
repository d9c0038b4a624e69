"""Session settings and the shared working folder.

Every job in this package runs on whatever ``SparkSession`` it is given.  The
helpers here pin the settings the jobs rely on (UTC session time, adaptive
execution) and hand out fresh output folders under the cluster's shared
checkpoint folder, so that written tables survive the loss of an executor.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "labelwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every time in the logs is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  A
    local session without one gets a folder of its own; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="labelwise-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/labelwise/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed, by their success markers."""
    fs, jpath = hadoop_fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(jpath) or ())


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Call ``write`` with a new attempt folder below ``path`` unless an earlier attempt finished.

    What a crashed attempt left behind is ignored, here and by readers that list the
    ``finished_folders`` of ``<path>/attempt=*``.  Returns whether this call wrote.
    """
    if finished_folders(spark, path) or finished_folders(spark, f"{path}/attempt=*"):
        return False
    write(f"{path}/attempt={uuid.uuid4().hex[:12]}")
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


_SHIPPED_CONF = "labelwise.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per context).

    Jobs that run Python on executors (pandas UDFs, ``applyInPandas``) pickle
    functions by reference to this package.  Clusters usually ship it with
    ``--py-files``; otherwise a zip of the installed package is built in memory,
    written to the shared checkpoint folder and added to the context.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_CONF, "") == "true" or spark.conf.get(_SHIPPED_CONF, "") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{fresh_dir(spark, 'pyfiles')}/labelwise.zip"
    fs, jpath = hadoop_fs(spark, target)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")
