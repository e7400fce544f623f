"""Where jobs put what they write when the caller names no location.

Jobs that write (extracts, index documents, bulletins, stream checkpoints) take
their output folders as arguments. The table-folder query functions, which take
only ``(spark, tables_dir)``, write under a fresh folder inside the shared
folder the session names in ``spark.checkpoint.dir``; on a cluster that is a
shared file system every executor can reach, never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when the session has none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write their output and "
            "stream checkpoints there"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tonkm-{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage.

    Checkpoints into the session's shared checkpoint folder
    (``spark.checkpoint.dir``), so a lost executor never recomputes the fact
    scan behind it; a session without one is an error.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
