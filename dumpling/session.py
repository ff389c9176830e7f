"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def positive_int(value, name: str = "k") -> int:
    """Return ``value`` as an int, rejecting anything that is not a positive integer."""
    if isinstance(value, bool):
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    if isinstance(value, int):
        number = value
    elif isinstance(value, str) and value.strip().isdigit():
        number = int(value.strip())
    else:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    if number <= 0:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return number


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach. Only a local
    session without the setting falls back to a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return tempfile.mkdtemp(prefix="dumpling-ckpt-")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory and return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/dumpling/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs that run pandas functions on executors need ``dumpling`` there. When
    it is not installed on the cluster, a zip of the package is added with
    ``SparkContext.addPyFile``, which copies it to every executor.
    """
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="dumpling-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "dumpling"), "zip", os.path.dirname(package_dir), "dumpling")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a DataFrame reading it.

    Used for small intermediate results (a sample's key set) that several
    branches of a plan read: each branch then scans the stored rows instead of
    recomputing the sample, and the stored copy survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
