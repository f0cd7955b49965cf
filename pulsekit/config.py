"""Session-level settings: where jobs keep models, tables and checkpoints.

Every job that writes (a model, a decoded table, a stream checkpoint) writes
under a *work root*.  On a cluster the work root must be shared storage, so it
is taken from the session's ``spark.checkpoint.dir``.  Only a local session
without that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Optional session setting that separates independent runs (for example
# timing runs) under the same shared checkpoint folder.
RUN_TAG_KEY = "spark.pulsekit.runTag"
STORAGE_LAYOUT = 2
_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    which is also registered as the checkpoint folder.  Any other session
    without the setting is an error: a machine-local folder is invisible to
    the other executors of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at storage shared by all executors"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="pulsekit-")
    root = _LOCAL_FALLBACK[key]
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a dataset folder, so that models and tables
    derived from different datasets never share a location."""
    norm = os.path.normpath(str(data_dir))
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """``<checkpoint root>/pulsekit-<layout>/<dataset tag>/<parts...>``.

    The layout number changes whenever the on-disk layout of models, tables or
    stream checkpoints changes, so that a new release never resumes from
    state written in an older layout."""
    tag = spark.conf.get(RUN_TAG_KEY, None)
    prefix = [checkpoint_root(spark), f"pulsekit-{STORAGE_LAYOUT}"] + ([tag] if tag else [])
    return "/".join([*prefix, dataset_tag(data_dir), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder with
    the SparkContext if it is not registered yet."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any storage Hadoop reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API, so
    that any storage the cluster can read (HDFS, object stores) works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
