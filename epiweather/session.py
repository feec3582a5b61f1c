"""Session construction and the shared work folder.

Jobs never choose machine-local scratch space: intermediate tables and job
outputs without an explicit path go below the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale; every one can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles start from spark.sql.shuffle.partitions (set it to a few times
    # the cluster's cores) and AQE merges them into partitions of about this
    # size, so partitions fit executor memory at any volume.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Only sides whose measured size is below this are broadcast; larger
    # sides fall back to a shuffled join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "epiweather",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs.

    ``checkpoint_dir`` is applied only when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's shared checkpoint folder.

    Each call returns a new, unused path, so writers that overwrite never
    touch anything but their own output.
    """
    root = configured_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "intermediate tables with SparkContext.setCheckpointDir"
        )
    return f"{root.rstrip('/')}/epiweather/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    Cuts the lineage of a result that feeds several actions, so a lost
    executor re-reads the written table instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
