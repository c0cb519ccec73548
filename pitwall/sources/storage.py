"""Where jobs keep the tables they write, and how they publish them.

Jobs that store tables write below the shared folder that the cluster names
in ``spark.checkpoint.dir``, which every executor can reach; a job never falls
back to a machine-local folder. Each run takes a fresh, uniquely named folder
there, so reruns and concurrent runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pitwall-{label}-{uuid.uuid4().hex}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def cluster_layout(df: DataFrame, partition_by: list[str], cluster_by: list[str]) -> DataFrame:
    """Keep related rows together inside each stored partition.

    Gathers rows by the partition columns and the first clustering column and
    sorts within each task, so files hold whole races in order of race and
    driver (and compound), with tight min/max statistics. Adaptive execution
    splits what is too large for one task. Unlike a range shuffle this needs no
    sample of its input, so the model is computed once.
    """
    return (df.hint("rebalance", *partition_by, cluster_by[0])
            .sortWithinPartitions(*partition_by, *cluster_by))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` whole with ``df``."""
    if cluster_by:
        df = cluster_layout(df, partition_by or [], cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
