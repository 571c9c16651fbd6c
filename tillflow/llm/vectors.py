"""Vectors as bytes, which cross between Spark and numpy without a copy of each number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str | None = None) -> DataFrame:
    """``id``, ``dims`` and the components as 64-bit numbers (``vector binary``), with a ``label`` as text if asked for.

    Leaves out rows without an id, and vectors that are null, empty, or hold null
    or non-finite components.
    """
    labels = [] if label_column is None else [F.col(label_column).cast("string").alias("label")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="v").assign(dims=[len(v) for v in batch["v"]],
                                                 vector=[np.asarray(v, "<f8").tobytes() for v in batch["v"]])

    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), *labels) \
        .where(F.col("id").isNotNull() & (F.size("v") > 0) & F.coalesce(finite, F.lit(False))) \
        .mapInPandas(packed, "id long, dims int, vector binary" + ", label string" * len(labels))


def one_row_each(queries: DataFrame) -> DataFrame:
    """One vector for each id of `usable_vectors`, the greatest by its bytes, so that repeats are not searched twice."""
    return queries.groupBy("id").agg(F.max(F.struct("dims", "vector")).alias("row")).select("id", "row.*")


def matrix(vectors: pd.Series | list[bytes], dtype: str = "<f8") -> np.ndarray:
    """The packed vectors of one length as rows."""
    return np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1)
