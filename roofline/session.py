"""Session helpers: the shared work folder and file-system operations.

Jobs that write intermediate or final outputs place them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
Nothing here chooses a machine-local folder; callers that run without that
setting (tests, local runs) must set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared work folder for one job run."""
    return f"{checkpoint_root(spark)}/roofline/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def ship_package(spark: SparkSession) -> None:
    """Make the ``roofline`` package importable in Python workers.

    Zips the package once per SparkContext into the shared checkpoint folder
    and registers it with ``addPyFile``; executors fetch it from there.
    """
    import io
    import os
    import zipfile

    import roofline

    sc = spark.sparkContext
    if getattr(sc, "_roofline_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(roofline.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    dest = f"{checkpoint_root(spark)}/roofline-code/{uuid.uuid4().hex[:12]}/roofline.zip"
    fs, hpath = _fs(spark, dest)
    out = fs.create(hpath, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(dest)
    sc._roofline_shipped = True
