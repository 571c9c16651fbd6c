"""Raw input folders read into the table shapes the jobs use.

* A folder of HAR captures (``<category>.har``): each file is one JSON
  document whose ``log.entries`` are API responses; one capture row per entry.
* A folder of saved store-finder pages (``*.htm``): each file is one page row,
  read whole, with its file name as the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HAR_FILE = T.StructType([T.StructField("log", T.StructType([
    T.StructField("entries", T.ArrayType(T.StructType([
        T.StructField("startedDateTime", T.StringType()),
        T.StructField("request", T.StructType([T.StructField("url", T.StringType())])),
        T.StructField("response", T.StructType([
            T.StructField("status", T.IntegerType()),
            T.StructField("content", T.StructType([
                T.StructField("mimeType", T.StringType()),
                T.StructField("text", T.StringType()),
            ])),
        ])),
    ]))),
]))])


def read_har_files(spark: SparkSession, folder: str) -> DataFrame:
    """One capture row per HAR entry of every ``*.har`` file in ``folder``."""
    files = (spark.read.schema(HAR_FILE).option("multiLine", True)
             .option("pathGlobFilter", "*.har").json(folder)
             .select("log", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("modified")))
    entries = files.select("file_name", "file_path", "modified",
                           F.posexplode("log.entries").alias("entry_index", "e"))
    return entries.select(
        F.xxhash64("file_path", "entry_index").alias("capture_id"),
        "file_name", "entry_index",
        F.col("e.request.url").alias("request_url"),
        F.col("e.response.status").alias("status"),
        F.col("e.response.content.mimeType").alias("mime_type"),
        F.coalesce(F.try_to_timestamp(F.col("e.startedDateTime")), F.col("modified"))
        .alias("captured_at"),
        F.col("e.response.content.text").alias("content_text"))


def read_page_files(spark: SparkSession, folder: str, pattern: str = "*.htm") -> DataFrame:
    """One page row per saved page: the whole file, its name and its time."""
    pages = (spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
             .select("value", F.col("_metadata.file_name").alias("path"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    return pages.select(F.xxhash64("file_path").alias("page_id"), "path", "fetched_at",
                        F.col("value").alias("html"))
