"""Where jobs keep models, exported files, label tables and stream progress.

Everything a job writes lives under one shared root, so that every executor can
reach it and a restarted job finds its own earlier progress. The root is, in
order of preference:

1. the ``spark.txnscore.workDir`` setting;
2. the cluster's ``spark.checkpoint.dir`` setting;
3. the checkpoint folder already set on the SparkContext.

A local-mode session with none of these gets a fresh temporary folder, which is
then also used as its checkpoint folder. A cluster session without one is an
error: a folder on the driver's disk is invisible to executors.

The model store defaults to ``<root>/txnscore/<layout>/models/<source tag>``; set
``spark.txnscore.modelStore`` to share one store across inputs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.txnscore.workDir"
# Version of the folder layout and of what jobs store in it. A library version
# that stores things differently uses a new layout, so it never picks up a
# stream checkpoint, label table or model written by an older one.
LAYOUT = "v4"
MODEL_STORE_CONF = "spark.txnscore.modelStore"


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write, read from the session."""
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.txnscore.workDir) to a folder "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="txnscore-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        spark.conf.set(WORK_DIR_CONF, root)
    return f"{root.rstrip('/')}/txnscore/{LAYOUT}"


def source_tag(source: str) -> str:
    """A short, stable tag for an input folder, so outputs of different inputs never mix."""
    normal = source if "://" in source or source.startswith("file:") else os.path.abspath(source)
    return hashlib.sha1(normal.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder a job uses for one input folder."""
    return f"{work_root(spark)}/{job}/{source_tag(source)}"


def model_store(spark: SparkSession, source: str) -> str:
    """The model store root used by jobs over ``source``."""
    configured = spark.conf.get(MODEL_STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{work_root(spark)}/models/{source_tag(source)}"


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def move(spark: SparkSession, uri: str, target: str) -> None:
    """Move a folder to ``target``, which must not exist yet, on the same file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(uri).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(uri), path(target)):
        raise OSError(f"could not move {uri} to {target}")


def child_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under ``uri``; empty if it does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def is_directory(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` is a folder on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def file_version(spark: SparkSession, uri: str) -> str:
    """Size and modification time of a file, which change when it is rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return f"{status.getLen()}-{status.getModificationTime()}"
