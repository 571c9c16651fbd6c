"""Reading input tables and keeping versioned tables in a folder.

Input tables live in one folder, one Parquet dataset per table, named
``<name>.parquet`` or ``<name>``.  Tables the engine changes (catalog, store
stock, warehouse stock, order queues, statistics) are kept as *snapshots*:
every change writes a new numbered snapshot folder and leaves the earlier ones
readable, because Parquet has no in-place update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillflow import schemas


INPUT_SCHEMAS = {
    "market_messages": schemas.MESSAGE,
    "captures": schemas.CAPTURE,
    "store_pages": schemas.STORE_PAGE,
    "stores": schemas.STORE,
    "shoppers": schemas.SHOPPER,
    "category_bands": schemas.CATEGORY_BAND,
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found under {root}")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root``; declared schemas are enforced."""
    path = table_path(spark, root, name)
    df = spark.read.parquet(path)
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table; a location holding no table reads as empty rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


class Workspace:
    """A folder of versioned tables.

    ``<root>/<table>/snapshot=<n>`` holds version ``n``; a version counts only
    once its ``_SUCCESS`` marker exists, so a failed write is never read.
    Append-only tables (logs, archives) are plain Parquet datasets under
    ``<root>/<table>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        found = []
        for child in list_children(self.spark, self.path(name)):
            if child.startswith("snapshot="):
                n = int(child.split("=", 1)[1])
                if path_exists(self.spark, f"{self.path(name)}/{child}/_SUCCESS"):
                    found.append(n)
        return sorted(found)

    def has(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def has_version(self, name: str, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/snapshot={version}/_SUCCESS")

    def latest_version(self, name: str, at_most: int | None = None) -> int | None:
        """The newest complete version (optionally not above ``at_most``).

        One listing, then completeness checks from the newest down, so the
        cost does not grow with the number of versions kept.
        """
        found = sorted((int(c.split("=", 1)[1]) for c in list_children(self.spark, self.path(name))
                        if c.startswith("snapshot=")), reverse=True)
        for n in found:
            if (at_most is None or n <= at_most) and self.has_version(name, n):
                return n
        return None

    def snapshot_path(self, name: str, version: int | None = None) -> str:
        if version is None:
            version = self.latest_version(name)
            if version is None:
                raise FileNotFoundError(f"no snapshot of {name!r} in {self.root}")
        return f"{self.path(name)}/snapshot={version}"

    def read(self, name: str, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame:
        """The latest (or a given) snapshot; empty rows of ``schema`` if none."""
        if not self.has(name):
            if schema is None:
                raise FileNotFoundError(f"no snapshot of {name!r} in {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.snapshot_path(name, version))

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back."""
        if version is None:
            latest = self.latest_version(name)
            version = 0 if latest is None else latest + 1
        target = f"{self.path(name)}/snapshot={version}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(target)
        return self.spark.read.parquet(target)

    def is_empty(self, name: str) -> bool:
        return (not self.has(name)) or self.read(name).isEmpty()

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, self.path(name), schema)
