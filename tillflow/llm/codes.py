"""Vectors compressed to one code for each of their parts, learned in whole numbers.

Vectors become whole numbers and are cut into equal parts.  Each part position has
a codebook of a few entries, which start as the parts of the vectors with the
smallest ids and move to the mean of the parts nearest to them, round by round.

To find the nearest entry with few exact distances, each part's distance to some
fixed pivots is computed once and stored.  By the triangle inequality, the
difference between a pivot's distances to the part and to an entry is a lower
bound of the distance between the two.  Entries are tried in the order of their
bounds, until a bound exceeds the best distance found.

Defined cases: vectors that are null, empty, or hold null or non-finite components
take no part; rows without an id neither; of repeated ids one row can start an
entry, and each row gets its code; with fewer vectors than entries there are fewer
entries; all vectors must have the length of the one with the smallest id whose
length the parts divide, others get a null code; numbers too large for exact 64-bit
distances fail the job; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.vectors import matrix, one_row_each, usable_vectors

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4


def whole_parts(vectors: pd.Series) -> np.ndarray:
    """Packed vectors as whole numbers: vector, part, component."""
    scaled = np.floor(matrix(vectors) * SCALE)
    width = scaled.shape[1] // PARTS
    if scaled.size and np.abs(scaled).max() >= 2 ** 30 / np.sqrt(width):
        raise ValueError("components are too large for exact distances in 64 bits")
    return scaled.astype(np.int64).reshape(len(scaled), PARTS, width)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each of ``a`` to each of ``b``, part by part: a, part, b."""
    return np.stack([np.sqrt(((a - entry) ** 2).sum(axis=2)) for entry in b], axis=2)


def fixed_pivots(entries: np.ndarray) -> np.ndarray:
    """First entries that lie far from each other: pivot, part, component."""
    chosen = np.zeros((min(PIVOTS, len(entries)), PARTS), int)
    apart = _distances(entries, entries)
    for part in range(PARTS):
        least = apart[:, part, 0]
        for i in range(1, len(chosen)):
            chosen[i, part] = least.argmax()
            least = np.minimum(least, apart[:, part, chosen[i, part]])
    return np.take_along_axis(entries, chosen[:, :, None], axis=0)


def nearest_entries(own: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    between: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For parts of one position: the nearest entry, its squared distance, and how many distances were computed.

    ``to_pivots`` has the parts' distances to the pivots, ``between`` the entries'.
    """
    bounds = np.abs(to_pivots[:, None, :] - between[None]).max(axis=2)
    bounds -= 1e-12 * (to_pivots.max() + between.max())  # for rounding
    order = np.argsort(bounds, axis=1, kind="stable")
    best, choice = np.full(len(own), np.iinfo(np.int64).max), np.full(len(own), len(entries))
    left, computed = np.arange(len(own)), 0
    for rank in range(len(entries)):
        entry = order[left, rank]
        near = np.maximum(bounds[left, entry], 0) ** 2 <= best[left]
        left, entry = left[near], entry[near]
        if not len(left):
            break
        distance = ((own[left] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[left]) | (distance == best[left]) & (entry < choice[left])
        best[left[better]], choice[left[better]] = distance[better], entry[better]
        computed += len(left)
    return choice, best, computed


class Codebooks:
    """Entries of every part position, with their distances to the fixed pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray) -> None:
        self.entries, self.pivots = entries, pivots
        self._between = _distances(entries, pivots)

    def assign(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whole numbers, entry numbers and squared distances of a batch, by vector and part."""
        own = whole_parts(batch["vector"])
        to_pivots = matrix(batch["to_pivots"]).reshape(len(own), PARTS, -1)
        found = [nearest_entries(own[:, p], to_pivots[:, p], self.entries[:, p], self._between[:, p])
                 for p in range(PARTS)]
        return own, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    shape = books.entries.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        position = np.arange(PARTS)
        for batch in batches:
            if len(batch):
                own, entry, _ = books.assign(batch)
                np.add.at(total, (entry, position), own)
                np.add.at(count, (entry, position), 1)
        used = np.repeat(count.ravel() > 0, shape[2])
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel(),
                            "n": np.repeat(count.ravel(), shape[2])})[used]

    # One row for each component of the codebooks, however many vectors there are.
    found = vectors.select("vector", "to_pivots").mapInPandas(sums, "place long, total long, n long") \
        .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    entries = books.entries.copy().ravel()
    entries[found["place"]] = found["total"] // found["n"]
    return Codebooks(entries.reshape(shape), books.pivots)


def compress(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
             label_column: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``code`` and squared ``error``, and the codebooks (entry, part, component).

    ``code`` has a byte for each part.  The label goes along as text; without a label column it is the id.
    """
    vectors = written(usable_vectors(embeddings, id_column, vector_column, label_column or id_column), "labelled-vectors")
    divided = vectors.where(F.col("dims") % PARTS == 0)
    first = divided.orderBy("id").select("dims").first()
    result = "id long, label string, code binary, error long"
    if first is None:
        return vectors.select("id", "label", F.lit(None).cast("binary").alias("code"),
                              F.lit(None).cast("long").alias("error")), np.zeros((0, PARTS, 0), np.int64)
    fitting = divided.where(F.col("dims") == first["dims"])
    start = one_row_each(fitting.select("id", "dims", "vector")).orderBy("id").limit(ENTRIES).toPandas().sort_values("id")
    entries = whole_parts(start["vector"])
    pivots = fixed_pivots(entries)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = _distances(whole_parts(batch["vector"]), pivots)
                yield batch.assign(to_pivots=[x.tobytes() for x in far])

    kept = written(fitting.select("id", "label", "vector").mapInPandas(
        measured, "id long, label string, vector binary, to_pivots binary"), "pivot-distances")
    books = Codebooks(entries, pivots)
    for _ in range(ROUNDS):
        books = _moved(kept, books)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, entry, distance = books.assign(batch)
                yield batch[["id", "label"]].assign(code=[x.tobytes() for x in entry.astype(np.uint8)],
                                                    error=distance.sum(axis=1))

    others = vectors.where(F.col("dims") != first["dims"]).select(
        "id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return kept.mapInPandas(coded, result).union(others), books.entries
