"""Session helpers: a local session for development and the shared work folder.

Jobs that must cut lineage or materialise intermediate tables write into the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared storage
(HDFS, S3, ...); a machine-local temporary folder would not survive the loss of an
executor, so it is only ever created as a fallback for a local-mode session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabflow") -> SparkSession:
    """A local-mode session tuned for small inputs (tests, notebooks)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of the session, from ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a fresh folder under
    the system temporary directory is created and registered, so that local runs work
    without configuration. On a cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not (context.master or "").startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to every executor")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-checkpoints-"))
    return context.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared work folder for one job's output."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared work folder.

    The table is computed once and written once (an RDD checkpoint would compute it a
    second time for the write); reading it back keeps column pruning and filter pushdown.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The file system that Hadoop resolves for ``path``, and the path in its terms."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Hadoop resolves for it."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def newest_first(spark: SparkSession, path: str) -> list[str]:
    """The entries of a folder, the last modified one first; none if there is no such folder."""
    fs, jpath = _file_system(spark, path)
    entries = fs.listStatus(jpath) if fs.exists(jpath) else []
    return [str(e.getPath()) for e in sorted(entries, key=lambda e: -e.getModificationTime())]
