"""Exact search for the largest inner products, by branch and bound over ball trees.

Vectors are dealt over shards of bounded size, each with a ball tree: every node
knows a centre and a radius that cover its vectors.  No vector of a node can
score higher with a query than the query's product with the centre plus its
length times the radius.  Nodes are visited in the order of this bound and left
out if it is under the query's k-th best score so far.

Queries run in blocks.  A block first searches one shard; the k-th scores found
there are shared with all other shards, which so leave out most nodes from the
start.

Scores are inner products of whole numbers: components are multiplied by 64 and
rounded down.

Defined cases: vectors that are null, empty, or hold null or non-finite
components take no part; vectors of different lengths never meet; ties go to the
smaller id; a query with fewer candidates than k gets them all; a row is no
candidate for its own id, nor are repeats of it; a repeated query is searched
once, and repeated candidates take a rank each; a score that 64 bits can't hold
fails the job.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.vectors import matrix, one_row_each, usable_vectors

SCALE = 64
SHARD_VECTORS = 8192
LEAF_VECTORS = 256
BLOCK_QUERIES = 512
BLOCKS_TOGETHER = 32
_NONE = np.iinfo(np.int64).min
_BLOCK = ["dims", "block", "ids", "queries", "least"]


class BallTree:
    """A shard's vectors in the order of their leaves, with nodes as (centre, radius, start, end, children)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._order = np.arange(len(ids))
        self.root = self._node(vectors, 0, len(ids))
        self.ids, self.vectors = ids[self._order], vectors[self._order]
        self.largest = float(np.abs(vectors).max(initial=0))
        del self._order

    def _node(self, vectors: np.ndarray, start: int, end: int) -> tuple:
        own = vectors[self._order[start:end]]
        centre = own.mean(axis=0)
        radius = math.sqrt(((own - centre) ** 2).sum(axis=1).max())
        if end - start <= LEAF_VECTORS:
            return centre, radius, start, end, ()
        # Split in halves along the line between two vectors that lie far apart.
        a = own[((own - centre) ** 2).sum(axis=1).argmax()]
        b = own[((own - a) ** 2).sum(axis=1).argmax()]
        order = np.argsort((own - a) @ (b - a), kind="stable")
        self._order[start:end] = self._order[start:end][order]
        middle = (start + end) // 2
        return centre, radius, start, end, (self._node(vectors, start, middle), self._node(vectors, middle, end))

    def _scores(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Inner products; beyond what 64-bit floats hold exactly, Python's own numbers take over."""
        own = self.vectors[start:end]
        if self.largest * np.abs(queries).max() * own.shape[1] < 1 << 53:
            return (queries @ own.T).astype(np.int64)
        whole = np.frompyfunc(int, 1, 1)
        return (whole(queries) @ whole(own).T).astype(np.int64)

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best that reach its score in ``least``."""
        best = np.full((len(ids), k), _NONE)
        found = np.full((len(ids), k), _NONE)
        lengths = np.linalg.norm(queries, axis=1)
        waiting = [(self.root, np.arange(len(ids)))]
        while waiting:
            (centre, radius, start, end, children), active = waiting.pop()
            bound = queries[active] @ centre + lengths[active] * radius
            bound += 1e-9 * np.abs(bound) + 1e-6  # for rounding
            active = active[bound >= np.maximum(least[active], best[active, -1])]
            if not len(active):
                continue
            if children:
                # The child with the higher bound comes off the stack first.
                waiting += sorted(((c, active) for c in children),
                                  key=lambda x: (queries[active] @ x[0][0]).mean() + lengths[active].mean() * x[0][1])
                continue
            scores = self._scores(queries[active], start, end)
            scores[ids[active][:, None] == self.ids[None, start:end]] = _NONE
            hit = scores.max(axis=1) >= np.maximum(least[active], best[active, -1])
            active, scores = active[hit], scores[hit]
            scores = np.concatenate([best[active], scores], axis=1)
            names = np.concatenate([found[active], np.broadcast_to(self.ids[start:end], (len(active), end - start))], axis=1)
            order = np.lexsort((names, -np.maximum(scores, _NONE + 1)), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, order, axis=1)
            found[active] = np.take_along_axis(names, order, axis=1)
        return best, found


def _search_blocks(blocks: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Search the tree of each row's shard for its block of queries.

    Adds the ids and scores found, and raises each query's ``least`` to its k-th
    score.  A tree is sent and unpacked once for BLOCKS_TOGETHER blocks.
    """

    def search(asked: pd.DataFrame, planted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        tree = pickle.loads(planted["tree"].iloc[0]) if len(planted) and len(asked) else None
        for row in asked.itertuples() if tree else ():
            ids, least = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.least, "<i8")
            best, found = tree.search(ids, np.frombuffer(row.queries, "<f8").reshape(len(ids), -1), least, k)
            rows.append((row.dims, row.block, row.ids, row.queries, np.maximum(least, best[:, -1]).tobytes(), row.shard,
                         best.tobytes(), found.tobytes()))
        return pd.DataFrame(rows, columns=[*_BLOCK, "shard", "scores", "found"])

    together = F.floor(F.col("block") / BLOCKS_TOGETHER).alias("part")
    asked = blocks.select(*_BLOCK, "shard", together)
    needed = asked.select("dims", "shard", "part").distinct().toDF("dims", "shard", "for_part")
    return asked.groupBy("dims", "shard", "part").cogroup(trees.join(needed, ["dims", "shard"]).groupBy("dims", "shard", "for_part")) \
        .applyInPandas(search, "dims int, block int, ids binary, queries binary, least binary, shard int, scores binary, found binary")


def _hits(searched: DataFrame) -> DataFrame:
    """A row for each score found."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, scores, found in zip(batch["ids"], batch["scores"], batch["found"]):
                ids, scores, found = (np.frombuffer(x, "<i8") for x in (ids, scores, found))
                hit = scores != _NONE
                yield pd.DataFrame({"query_id": np.repeat(ids, len(scores) // len(ids))[hit], "vec_id": found[hit],
                                    "score": scores[hit]})

    return searched.select("ids", "scores", "found").mapInPandas(rows, "query_id long, vec_id long, score long")


def top_scores(embeddings: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
               vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` picks the queries, as a condition on the column ``id``.
    """
    vectors = written(usable_vectors(embeddings, id_column, vector_column), "vectors")
    shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    asked = written(one_row_each(vectors.where(is_query)), "queries")
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(group["id"].to_numpy(), np.floor(matrix(group["vector"]) * SCALE))
        return group[["dims", "shard"]].iloc[:1].assign(tree=[pickle.dumps(tree)])

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy("<i8")
        return group[["dims", "block"]].iloc[:1].assign(
            ids=[ids.tobytes()], queries=[np.floor(matrix(group["vector"]) * SCALE).tobytes()],
            least=[np.full(len(ids), _NONE + 1).tobytes()])

    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    trees = written(vectors.withColumn("shard", dealt(shards, 1)).groupBy("dims", "shard")
                    .applyInPandas(plant, "dims int, shard int, tree binary"), "ball-trees")
    queries = written(asked.withColumn("block", dealt(blocks, 2)).groupBy("dims", "block")
                      .applyInPandas(gather, "dims int, block int, ids binary, queries binary, least binary"), "query-blocks")

    home = F.pmod("block", F.lit(shards)).cast("int")
    first = written(_search_blocks(queries.withColumn("shard", home), trees, k), "first-scores")
    # Blocks whose first shard has no vectors of their length begin without a k-th score.
    others = first.select(*_BLOCK, "shard").union(
        queries.withColumn("shard", F.lit(-1)).join(first, ["dims", "block"], "left_anti").select(*_BLOCK, "shard"))
    rest = others.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("other != shard") \
        .drop("shard").withColumnRenamed("other", "shard")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return _hits(first).union(_hits(_search_blocks(rest, trees, k))) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
