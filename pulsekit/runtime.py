"""Making this package importable in executor Python workers.

Operators that run Python on executors (waveform decoding and drawing)
pickle functions of this package by reference, so each worker must be able
to import it.  A cluster normally ships it with ``--py-files``; otherwise the
first such operator zips the package in memory, writes the archive to the
session's shared checkpoint folder (named by its content hash) and registers
it with ``addPyFile``, once per SparkContext.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

from pulsekit.config import checkpoint_root

_SHIPPED: set[int] = set()


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in sorted(os.walk(pkg_dir)):
            if "__pycache__" in folder:
                continue
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, root), date_time=(2000, 1, 1, 0, 0, 0))
                    with open(full, "rb") as src:
                        zf.writestr(info, src.read())
    return buffer.getvalue()


def _write_shared(spark: SparkSession, path: str, data: bytes) -> None:
    """Write bytes to any Hadoop-supported path (shared storage)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Register this package with the SparkContext's Python workers, once."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    data = _package_zip()
    digest = hashlib.sha1(data).hexdigest()[:16]
    path = f"{checkpoint_root(spark)}/pulsekit-pyfiles/pulsekit-{digest}.zip"
    _write_shared(spark, path, data)
    sc.addPyFile(path)
    _SHIPPED.add(key)
