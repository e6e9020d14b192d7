"""Session helpers: the shared work folder and shipping the package to workers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints that must survive the loss of an executor go
    here.  The setting is owned by whoever configures the session.  Only a
    session in local mode, where every task runs on this machine, gets a new
    local folder when the setting is missing; on a cluster a missing setting is
    an error, never a silent machine-local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for the session"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidecast-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as an object of it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def publish_dir(spark: SparkSession, written: str, path: str) -> None:
    """Rename a completely written folder to its final path, which must not exist."""
    files, source = hadoop_path(spark, written)
    _, target = hadoop_path(spark, path)
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"{path} exists or can't be written; the complete result is in {written}")


def ship_package() -> None:
    """Serialise this package's functions by value for Python workers.

    Grouped-map functions (the model fit) are pickled together with the code
    they call, so executors need numpy and pandas but not an installed copy of
    this package.
    """
    import tidecast
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(tidecast)
    except ValueError:
        pass

