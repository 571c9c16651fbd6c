"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillflow.session import new_run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: the rows are computed once, survive lost executors,
    and later readers know the table's size.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh shared folder with the scheme of its file system, as Spark resolves it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_folder(spark, job))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path).toString()


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a `shared_folder`, for files that tasks write and read in parts, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder).replace("s3a://", "s3://", 1))
