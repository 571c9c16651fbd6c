"""Approximate nearest neighbours by cosine: NN-descent builds a graph, greedy search answers queries.

The graph holds a few near vectors for each vector.  It starts from random
projections: vectors on the same sides of random planes are sorted next to each
other, and short runs of that order are compared in full.  Then it descends:
neighbours of a common vector are likely to be neighbours themselves, so in each
pass every vector introduces its neighbours, and those it is a neighbour of, to
each other.  Those it is a neighbour of may be very many; they are dealt anew in each
pass over groups of bounded size, and each group meets all the vector's neighbours.
A pair counts if it beats what one of the two has.  Passes end when few such pairs
are left.

A query starts at its own neighbours and follows the graph: the neighbours of the
best vectors found so far are compared too, until all of these have been followed.

No step compares all pairs; the work of a pass is in proportion to the vectors.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite
components take no part; vectors of different lengths never meet; ties go to the
smaller id; a query with fewer candidates than k gets those there are; a repeated
query is searched once, and repeated candidates take a rank each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.vectors import matrix, one_row_each, usable_vectors

#: Neighbours kept for each vector.
NEIGHBOURS = 24
#: Random orders to start from, planes in each, vectors compared in a run, and the best kept from each run.
ORDERS, PLANES, RUN, FIRST = 16, 16, 2048, 8
#: Passes end when fewer pairs than this share of the vectors were improved, or after so many.
LEAST_CHANGE, MOST_PASSES = 0.05, 8
#: Best vectors of a query that are followed.
FOLLOWED = 48
SEED = 11

_PAIRS = "id long, other long, likeness float"


def _unit(vectors: DataFrame) -> DataFrame:
    """Vectors with 8 bits for each component (``unit``), good enough to find neighbours; leaves out zero vectors."""

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for vector in batch["vector"]:
                v = np.frombuffer(vector, "<f8")
                units.append((v / np.abs(v).max() * 127).round().astype(np.int8).tobytes() if v.any() else None)
            yield batch[["id", "dims"]].assign(unit=units)

    return vectors.mapInPandas(scaled, "id long, dims int, unit binary").where("unit is not null")


def _directions(units: pd.Series | list[bytes]) -> np.ndarray:
    """Vectors of length one from their 8-bit form."""
    vectors = matrix(units, np.int8).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _better(likeness: np.ndarray, least: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pairs of a square table that beat the row's ``least``, without pairs of one id."""
    return (likeness > least[:, None]) & (ids[:, None] != ids[None, :])


def _first_pairs(units: DataFrame) -> DataFrame:
    """The best pairs within runs of each random order."""

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, group in batch.groupby("dims"):
                planes = np.random.default_rng([SEED, dims]).standard_normal((dims, ORDERS * PLANES))
                above = (_directions(group["unit"]) @ planes > 0).reshape(len(group), ORDERS, PLANES)
                codes = above @ (1 << np.arange(PLANES)[::-1])
                for order in range(ORDERS):
                    yield group.assign(order=order, code=codes[:, order])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in batch.groupby(["order", "dims"]):
                for at in range(0, len(group), RUN):
                    run = group.iloc[at:at + RUN]
                    ids, vectors = run["id"].to_numpy(), _directions(run["unit"])
                    likeness = (vectors @ vectors.T).round(5)
                    np.fill_diagonal(likeness, -2)
                    best = np.argpartition(-likeness, min(FIRST, len(ids)) - 1, axis=1)[:, :FIRST]
                    row = np.repeat(np.arange(len(ids)), best.shape[1])
                    pairs = pd.DataFrame({"id": ids[row], "other": ids[best.ravel()], "likeness": likeness[row, best.ravel()]})
                    yield pairs[pairs["id"] != pairs["other"]]

    return units.mapInPandas(sides, "id long, dims int, unit binary, order int, code long") \
        .repartitionByRange("order", "dims", "code", "id").sortWithinPartitions("order", "dims", "code", "id") \
        .mapInPandas(compare, _PAIRS)


def _graph(pairs: DataFrame) -> DataFrame:
    """The best others of each vector: ``id``, ``near`` (likeness and id, best first)."""
    best = F.sort_array(F.collect_set(F.struct("likeness", (-F.col("other")).alias("minus"))), asc=False)
    return pairs.groupBy("id").agg(F.slice(best, 1, NEIGHBOURS).alias("near"))


def _links(graph: DataFrame) -> DataFrame:
    return graph.select("id", F.inline("near")).select("id", (-F.col("minus")).alias("other"), "likeness")


def _introductions(units: DataFrame, graph: DataFrame, turn: int) -> DataFrame:
    """Pairs of vectors with a common neighbour that beat the worst neighbour of the first."""
    links = written(_links(graph), "links")
    # The guests of a host meet in parts of about NEIGHBOURS, dealt anew in each turn.
    parts = links.groupBy(F.col("other").alias("host")).agg(F.ceil(F.count("*") / NEIGHBOURS).alias("parts"))
    back = links.select(F.col("other").alias("host"), "id").join(parts, "host") \
        .select("host", "id", F.pmod(F.xxhash64("id", F.lit(SEED + turn)), "parts").alias("part"))
    members = links.select(F.col("id").alias("host"), F.col("other").alias("id")).join(parts, "host", "left") \
        .select("host", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part")) \
        .union(back).distinct()
    least = F.when(F.size("near") < NEIGHBOURS, -2.0).otherwise(F.element_at("near", -1)["likeness"]).cast("float")
    known = units.join(graph.select("id", least.alias("least")), "id")

    def introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ids, units, least in zip(batch["ids"], batch["units"], batch["least"]):
                vectors = _directions(list(units))
                likeness = (vectors @ vectors.T).round(5)
                a, b = np.nonzero(_better(likeness, least, ids))
                rows.append((ids[a], ids[b], likeness[a, b]))
            yield pd.DataFrame(dict(zip(("id", "other", "likeness"), map(np.concatenate, zip(*rows)))))

    guests = F.collect_list(F.struct("id", "unit", "least"))
    return members.join(known, "id").groupBy("host", "part").agg(guests.alias("guests")) \
        .select(F.col("guests.id").alias("ids"), F.col("guests.unit").alias("units"), F.col("guests.least").alias("least")) \
        .mapInPandas(introduce, _PAIRS).distinct().join(links.select("id", "other"), ["id", "other"], "left_anti")


def build_graph(units: DataFrame) -> DataFrame:
    """The neighbour graph of ``units``."""
    graph = written(_graph(_first_pairs(units)), "graph")
    enough = units.count() * LEAST_CHANGE
    for turn in range(MOST_PASSES):
        found = written(_introductions(units, graph, turn), "introductions")
        if found.count() <= enough:
            break
        graph = written(_graph(_links(graph).union(found)), "graph")
    return graph


def _cosines(pairs: DataFrame, dtype: type | str, result: str) -> DataFrame:
    """Likeness of the vectors ``a`` and ``b`` of each row, in double precision."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.zeros(len(batch))
            for _, rows in batch.reset_index(drop=True).groupby(batch["a"].map(len).to_numpy()):
                a, b = (matrix(rows[c], dtype).astype(float) for c in ("a", "b"))
                a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
                values[rows.index] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            yield batch.drop(columns=["a", "b"]).assign(likeness=values)

    return pairs.mapInPandas(compare, result)


def nearest(embeddings: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id``, ``rank``, ``vec_id``, ``score`` (the exact cosine).

    ``is_query`` picks the queries, as a condition on the column ``id``.
    """
    vectors = written(usable_vectors(embeddings, id_column, vector_column), "vectors")
    units = written(_unit(vectors), "units")
    graph = build_graph(units)
    queries = written(one_row_each(vectors.where(is_query)), "queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("likeness"), "other")
    once = lambda pairs: pairs.groupBy("query_id", "other").agg(F.max("likeness").alias("likeness"))
    found = written(once(_links(graph.where(is_query)).withColumnRenamed("id", "query_id")).select("query_id", "other",
                    F.col("likeness").cast("double").alias("likeness"), F.lit(False).alias("followed")), "found")
    asked = _unit(queries).select(F.col("id").alias("query_id"), F.col("unit").alias("a"))
    while True:
        open_ends = found.where("not followed")
        if open_ends.isEmpty():
            break
        steps = open_ends.select("query_id", F.col("other").alias("id")).join(_links(graph), "id") \
            .select("query_id", "other").where("query_id != other").distinct() \
            .join(found.select("query_id", "other"), ["query_id", "other"], "left_anti")
        new = _cosines(steps.join(asked, "query_id").join(units.select(F.col("id").alias("other"), F.col("unit").alias("b")), "other")
                       .where("length(a) = length(b)"), np.int8, "other long, query_id long, likeness double")
        found = written(found.withColumn("followed", F.lit(True))
                        .union(once(new).select("query_id", "other", "likeness", F.lit(False)))
                        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= FOLLOWED).drop("rank"), "found")
    exact = _cosines(found.select("query_id", "other")
                     .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("a")), "query_id")
                     .join(vectors.select(F.col("id").alias("other"), F.col("vector").alias("b")), "other")
                     .where("length(a) = length(b)"), "<f8", "other long, query_id long, likeness double")
    return exact.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("other").alias("vec_id"), F.col("likeness").alias("score"))
