"""Session settings and the shared working folder of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster deployment passes them with
# spark-submit, tests and local runs use ``local_session``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "originlens") -> SparkSession:
    """A local session with the recommended settings (for tests and single-node runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state (``spark.checkpoint.dir``).

    When the session names none, a folder under the SQL warehouse directory is
    used and registered as the checkpoint directory, so that lineage cuts and
    stored tables land in the same shared place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/originlens-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/originlens/{name}-{uuid.uuid4().hex[:12]}"


def _target(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching ``pattern``, from the file listing alone."""
    target, files = _target(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(target) or [])


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that a Spark write has finished."""
    return [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{pattern}/_SUCCESS")]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name says what is to be remembered."""
    target, files = _target(spark, path)
    files.create(target).close()


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run.

    Goes through the Hadoop file system of the path, so it works on any
    store Spark writes to. Callers pass only folders they made themselves.
    """
    target, files = _target(spark, path)
    files.delete(target, True)
