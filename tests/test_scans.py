"""Chunked running aggregates equal single-window scans, including a hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F


def test_global_rank_matches_row_number(spark):
    from tillflow.operators.ranking import with_global_rank

    rng = random.Random(3)
    # Made-up keys, most rows on one value of the first key.
    rows = [(0 if rng.random() < 0.6 else rng.randrange(50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {(r.a, r.b): r.position for r in with_global_rank(df, ["a", "b"], partitions=7).collect()}
    want = {(r.a, r.b): r.p for r in df.select(
        "a", "b", (F.row_number().over(Window.orderBy("a", "b")) - 1).alias("p")).collect()}
    assert got == want
