"""A Spark session configured for the index jobs.

The settings that matter at scale:

* adaptive execution, so shuffle partitions are coalesced after the cell
  aggregation (whose output is tiny) and skewed joins are split;
* large input splits for the fact scan, so each task's partial aggregation
  folds more rows into the same (month, corridor) cells before the shuffle;
* a shared checkpoint folder, where materialised frames and job outputs go.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "tonkm", master: str | None = None, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, max_partition_bytes: str = "512m",
                  ui: bool = False) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "true" if ui else "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
