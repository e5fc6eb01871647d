"""Where jobs keep the tables, checkpoints and stream state they write.

Everything goes under the session's ``spark.checkpoint.dir``, a folder shared by
the whole cluster. A local-mode session without that setting gets a fresh
temporary folder, which is then recorded as its checkpoint folder; a cluster
session without it is an error, because a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set for local sessions if missing."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} must name a folder shared by the cluster; it is unset"
            )
        root = tempfile.mkdtemp(prefix="skytrail-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job under the shared root; a fresh one unless ``run`` names it."""
    return f"{shared_root(spark)}/{job}/{run or uuid.uuid4().hex}"


def written_table(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder of the job and read it back, which cuts its lineage."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in system.listStatus(hadoop_path)] if system.exists(hadoop_path) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def remove_checkpoint(df: DataFrame) -> None:
    """Delete the files of a DataFrame that ``checkpoint`` returned in this run and nothing reads any more."""
    written = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if written.isDefined():
        remove_own_folder(df.sparkSession, written.get())
