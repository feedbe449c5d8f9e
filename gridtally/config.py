"""Session settings the jobs rely on, and where they keep their own outputs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "gridtally"


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC wall-clock times; Spark must not shift them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session.

    Only a local session may leave it unset; its one machine then keeps them
    under the SQL warehouse folder.  On a cluster, executors could not read
    each other's files there, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path for one run's tables, stream sinks and stream checkpoints, which no earlier run has used."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of one partition column present as ``column=value`` folders under ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return set()
    prefix = f"{column}="
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory())
    return {name[len(prefix):] for name in names if name.startswith(prefix)}


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Removes a folder that the caller has written itself; says whether it was there."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the checkpoint folder and reads it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (a reliable ``checkpoint`` of an unpersisted plan computes it a
    second time to write it) and gives later plans the table's real size.
    The files go when the session ends; a long-running job drops them earlier
    by using :func:`materialized`.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    fs, hadoop_path = _file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for use in a ``with`` block that removes the files at its end."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    fs, hadoop_path = _file_system(spark, path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete(hadoop_path, True)
