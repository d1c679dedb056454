"""Spark session settings, the shared work folder and materialised stages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (partition coalescing and
# skew-join splitting) and the columnar Parquet reader.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Folders of the stages that this process has stored, by the table that reads them.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "enrolkit") -> SparkSession:
    """Session for local runs; on a cluster, pass settings through spark-submit instead."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Use the session's checkpoint folder; set `fallback` only where none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if target:
        spark.sparkContext.setCheckpointDir(target)
    return target


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: `spark.checkpoint.dir`, else the context's, else the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or ensure_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def materialize(df: DataFrame, partition_by: Sequence[str] = (), **options: str) -> DataFrame:
    """Cut the lineage of a derived table: write it once as Parquet in the shared work folder and read it back.

    The plan is computed once; a lost executor later costs a re-read, not a
    recomputation of the chain; and readers get column pruning. Readers of one
    value of a `partition_by` column skip the files of all others. `options` go
    to the Parquet writer, such as `compression`.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/stage-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").options(**options).partitionBy(*partition_by).parquet(path)
    stage = spark.read.schema(df.schema).parquet(path)
    _stored[stage] = path
    return stage


def discard(*stages: DataFrame) -> None:
    """Remove the files of materialised stages once nothing will read them again.

    Whatever was derived from a stage has to be stored before. Tables that `materialize` didn't return are left alone.
    """
    for stage in stages:
        path = _stored.pop(stage, None)
        if path is not None:
            spark = stage.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
