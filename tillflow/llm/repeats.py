"""Exact duplicates, found through a minimal perfect hash over the texts seen before.

A history holds every distinct text seen so far as its digest, the row that stays
for it, and how many copies there were.  Its digests are dealt over shards of
bounded size.  A shard's minimal perfect hash gives each of its digests a slot of
its own, in about three bits; the slot holds the digest in full and the row that
stays.  A new document is looked up in one step, and counts as a repeat only if
all 32 bytes of the slot's digest are its own.  Documents that are in no slot are
grouped among themselves and join the history.

A text with very many copies fills one shard with rows.  The rows of such a shard
are dealt over several tasks, each with a copy of the shard.

Defined cases: letters A-Z are lower-cased, all else counts; a null text is an
empty one; of equal texts the row with the largest id stays, of repeated ids one
row; a row without an id stays only where no row with an id has its text; an
empty table gives no rows; columns other than id and text are ignored.
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written

SHARD_DIGESTS = 1 << 16
#: Bits for each digest that is still without a slot.
SPREAD = 2
#: Stands for a missing id while rows are compared.
NO_ID = -(1 << 63)
_WORDS = np.dtype("<u8")

GROUP = "digest binary, id long, row long, copies long"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct digests, given as rows of four 64-bit words.

    Digests are thrown at bits; those that hit a bit alone set it, the others are
    thrown again at a new, smaller level.  A digest's slot is the number of bits
    set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self._before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self._ranks = [np.cumsum(bits) - 1 for bits in levels]

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            places = cls._places(digests, len(levels), SPREAD * len(digests))
            hits = np.bincount(places, minlength=SPREAD * len(digests))
            levels.append(hits == 1)
            digests = digests[hits[places] > 1]
        return cls(levels)

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        x = np.full(len(digests), level + 1, np.uint64)
        for word in digests.T:
            x = _mixed(x + word)
        return (x % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot; one that was not there gets any slot, or -1."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, bits in enumerate(self.levels):
            places = self._places(digests[left], level, len(bits))
            hit = bits[places]
            found[left[hit]] = self._before[level] + self._ranks[level][places[hit]]
            left = left[~hit]
        return found

    def to_bytes(self) -> tuple[bytes, bytes]:
        return np.array([len(bits) for bits in self.levels], "<i8").tobytes(), np.packbits(
            np.concatenate([np.empty(0, bool), *self.levels])).tobytes()

    @classmethod
    def from_bytes(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        ends = np.cumsum(np.frombuffer(sizes, "<i8"))
        return cls(np.split(np.unpackbits(np.frombuffer(bits, np.uint8))[:ends[-1]].astype(bool), ends[:-1]))


class History(NamedTuple):
    """Distinct texts seen so far: one row for each (``groups``), and the shards that find them."""

    groups: DataFrame
    shards: DataFrame
    count: int


def digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, a number of its own and the digest of its text."""

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        # Lower-casing bytes changes A-Z only.
        return pd.Series([hashlib.sha256((t or "").encode("utf-8").lower()).digest() for t in texts], dtype=object)

    return written(documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                                    F.monotonically_increasing_id().alias("row"),
                                    digest(F.col(text_column)).alias("digest")), "digests")


def _grouped(rows: DataFrame) -> DataFrame:
    """One row for each digest: the row that stays and the number of copies."""
    return rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("copies")) \
        .select("digest", "stays.id", "stays.row", "copies")


def _indexed(groups: DataFrame) -> History:
    """Deal the groups over shards and give each shard its perfect hash."""
    groups = written(groups, "distinct-texts")
    spark, count = groups.sparkSession, groups.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(count / SHARD_DIGESTS))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["digest"]), _WORDS).reshape(-1, 4)
        found = PerfectHash.of(keys)
        order = np.argsort(found.slots(keys))
        sizes, bits = found.to_bytes()
        rows = group[["id", "row", "copies"]].to_numpy("<i8")[order]
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "sizes": [sizes], "bits": [bits],
                             "digests": [keys[order].tobytes()], "rows": [rows.tobytes()]})

    indexed = groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(
        index, "shard int, sizes binary, bits binary, digests binary, rows binary")
    return History(groups, written(indexed, "text-shards"), shards)


def _shard(count: int) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.lit(count)).cast("int")


def look_up(rows: DataFrame, history: History) -> DataFrame:
    """The rows with what the history has on their texts: ``keep_id``, ``keep_row``, ``copies`` (0 if it has none)."""
    rows = rows.withColumn("shard", _shard(history.count))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = written(rows.groupBy("shard").count(), "shard-sizes")
    most = min(4 * SHARD_DIGESTS, 2 * math.ceil((sizes.agg(F.sum("count")).first()[0] or 1) / tasks))
    crowded = sizes.where(F.col("count") > most).select("shard", F.ceil(F.col("count") / most).alias("tasks"))

    def match(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros((len(asked), 3), np.int64)
        if len(shard) and len(asked):
            shard = shard.iloc[0]
            keys = np.frombuffer(b"".join(asked["digest"]), _WORDS).reshape(-1, 4)
            slots = PerfectHash.from_bytes(shard["sizes"], shard["bits"]).slots(keys)
            same = (np.frombuffer(shard["digests"], _WORDS).reshape(-1, 4)[slots] == keys).all(axis=1) & (slots >= 0)
            known[same] = np.frombuffer(shard["rows"], "<i8").reshape(-1, 3)[slots[same]]
        return asked[["id", "row", "digest"]].assign(keep_id=known[:, 0], keep_row=known[:, 1], copies=known[:, 2])

    def dealt(df: DataFrame) -> DataFrame:
        # So few shards hold over twice a task's share, or over 4 * SHARD_DIGESTS rows, that their list is small.
        return df.join(crowded, "shard", "left").na.fill(1, ["tasks"])

    asked = dealt(rows).withColumn("part", F.pmod("row", "tasks"))
    shards = dealt(history.shards).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    return asked.groupBy("shard", "part").cogroup(shards.groupBy("shard", "part")).applyInPandas(
        match, "id long, row long, digest binary, keep_id long, keep_row long, copies long")


def remember(rows: DataFrame, history: History | None = None) -> History:
    """The history after a delivery of `digests`: repeats are counted at their slots, other texts are added."""
    if history is None:
        return _indexed(_grouped(rows))
    found = written(look_up(rows, history), "looked-up")
    repeats, new = _grouped(found.where("copies > 0")), _grouped(found.where("copies = 0"))
    counted = history.groups.union(repeats).groupBy("digest") \
        .agg(F.max(F.struct("id", "row")).alias("stays"), F.sum("copies").alias("copies")) \
        .select("digest", "stays.id", "stays.row", "copies")
    return _indexed(counted.union(new))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row with the row that stays for its text: ``keep_id``, ``group_size``, ``kept`` and the ``digest``.

    The rows with the larger ids are the history into which the others are delivered.
    """
    rows = digests(documents, id_column, text_column)
    middle = rows.where(F.col("id") != NO_ID).agg(F.avg("id").cast("long")).first()[0] or 0
    history = remember(rows.where(F.col("id") < middle), remember(rows.where(F.col("id") >= middle)))
    given = lambda column: F.when(F.col(column) != NO_ID, F.col(column))
    return look_up(rows, history).select(
        given("id").alias(id_column), given("keep_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
