"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "gradeline", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time.

    On a cluster pass no master and let spark-submit decide; the shuffle
    partition count then comes from the cluster configuration as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master and master.startswith("local"):
        builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; the job reads it
    from the session. Only when it is unset (a local test session) a fresh
    folder under the system temp directory is created and registered.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="gradeline-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI that Spark reads and writes ``path`` at.

    A path without a scheme lies on the cluster's default file system, which
    only a local session may take for the machine's own disk.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return re.sub("^file:/+", "file:///", system.makeQualified(place).toString())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder's path below the shared checkpoint root, for one job's output."""
    return f"{qualified(spark, checkpoint_root(spark))}/{name}-{uuid.uuid4().hex}"
