"""Dense 0-based ranks over a whole table without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned by the sort key and numbered inside each
partition; a table of per-partition counts (one row per partition, so its size
is bounded by the partition count, not the data) gives each partition its
offset.  The numbered rows are checkpointed so that the counts and the rows
come from the same materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import checkpoint_root


def with_global_rank(df: DataFrame, order: list[Column | str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in the total order ``order``.

    ``order`` must be a total order (no ties) for the rank to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pid", F.spark_partition_id().cast("long"))
                .withColumn("_row", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: the broadcast side is bounded by ``n``.
    ranked = numbered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_off") + F.col("_row")).cast("bigint")).drop(
        "_pid", "_row", "_off")
