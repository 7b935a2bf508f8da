"""Where jobs keep managed tables, stream checkpoints and lineage cuts.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read what another wrote and a
lost executor never takes state with it. A local session with no checkpoint
folder gets a private scratch folder; a cluster session without one is an error.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
        )
    local_root = tempfile.mkdtemp(prefix="kahu-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder (for managed tables and stream state).

    This is the configured ``spark.checkpoint.dir`` itself, not the
    per-application folder Spark creates inside it for ``checkpoint()``, so
    managed tables outlive one application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "kahu", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used path under the checkpoint folder for one run."""
    return workspace(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def signature(*values: object) -> str:
    """Short stable digest of the given values, used to key materialized tables."""
    h = hashlib.sha1()
    for v in values:
        h.update(repr(v).encode("utf-8"))
        h.update(b"\0")
    return h.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _files(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, through the cluster's file system."""
    fs, hpath = _files(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a name that is free."""
    fs, old = _files(spark, source)
    _, new = _files(spark, target)
    if fs.exists(new) or not fs.rename(old, new):
        raise RuntimeError(f"can't move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder; only for ones that the caller itself made in this run."""
    fs, hpath = _files(spark, folder)
    fs.delete(hpath, True)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of a table's files with their sizes and modification times.

    Two reads of the same snapshot agree; a rewritten or appended table does not.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    entries.sort()
    return signature(path, entries)
