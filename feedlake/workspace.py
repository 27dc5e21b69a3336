"""Where jobs write intermediate and output data.

Jobs that must leave files behind (snapshots, indexes, keyed tables, stream
checkpoints) write under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage reachable from every executor.  Each job
run takes a fresh sub-folder, so reruns never overwrite each other's output and
nothing outside that sub-folder is ever touched.

Only a local-mode session with no checkpoint folder configured gets one made
for it, in the machine's temporary folder; on a cluster an unset
``spark.checkpoint.dir`` is an error, because a machine-local folder would not be
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    root = spark.conf.get(_CONF_KEY, None)
    sc = _context(spark)
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc is None:
        raise RuntimeError(f"{_CONF_KEY} is not set; jobs that write need a folder on shared storage")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF_KEY} is not set; jobs that write need a folder on shared storage")
    root = tempfile.mkdtemp(prefix="feedlake-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/feedlake/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it.

    A remote session has no file-system handle, so there a read of the path's
    listing answers instead.
    """
    sc = _context(spark)
    if sc is None:
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except Exception:
            return False
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (one status call, no listing)."""
    sc = _context(spark)
    if sc is None:
        return False
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
