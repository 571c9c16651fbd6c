"""Near-duplicates by SimHash: fingerprints that differ in a few bits.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles.  To find fingerprints that differ in at most two of 64 bits
without comparing all pairs, each is mapped to the number of bits set in each of
its 16 segments.  A bit that differs moves one of these counts by one, so the
Manhattan distance of the counts is a lower bound of the number of differing
bits.  The counts are a point on a grid; two points within distance 2 share a
grid point within distance 1 of both.  Joining on these points finds every
candidate, and the exact bit distance decides.

Copies are folded into one fingerprint before the join, so a group of copies
costs one row however large it is.

Defined cases: letters A-Z are lower-cased and words end at ASCII white space; a
text of fewer words than a shingle is one shingle; a text without words, or null,
has fingerprint zero and is compared like any other; rows with the same id are
one document for the component; columns other than id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.storage import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 16
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit fingerprint, as a signed number."""
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words \
        else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """`fingerprint` of a text column, as ``long``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], index=texts.index, dtype="int64")

    return of(text)


def _signed(pattern: int) -> Column:
    return F.lit(pattern - (1 << 64) if pattern >> 63 else pattern).cast("long")


def segment_counts(bits: Column) -> Column:
    """Bits set in each 4-bit segment, as one number with 4 bits for each count."""
    odd, pairs = _signed(0x5555555555555555), _signed(0x3333333333333333)
    a, b = bits.bitwiseAND(odd), F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    two = a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))
    return two.bitwiseAND(pairs) + F.shiftrightunsigned(two, 2).bitwiseAND(pairs)


def _grid_points(counts: Column) -> Column:
    """The point itself and its neighbours on the grid."""
    points = [counts]
    for i in range(SEGMENTS):
        count, step = F.shiftrightunsigned(counts, 4 * i).bitwiseAND(F.lit(15)), F.lit(1 << 4 * i)
        points += [F.when(count < 4, counts + step), F.when(count > 0, counts - step)]
    return F.array_compact(F.array(*points))


def similar_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose fingerprints ``bits`` differ in 1 to ``max_bits`` bits.

    Spark sizes the grid points by the table they come from, which has one row for
    up to 33 of them, and would send them all through the driver.  The merge join keeps
    them on the executors.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    points = distinct.withColumn("counts", segment_counts(F.col("bits"))) \
        .select("id", "bits", F.explode(_grid_points(F.col("counts"))).alias("point"))
    a = points.select("point", F.col("id").alias("a"), F.col("bits").alias("bits_a"))
    b = points.select("point", F.col("id").alias("b"), F.col("bits").alias("bits_b"))
    near = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= max_bits
    return a.hint("merge").join(b, (a["point"] == b["point"]) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` (hex) and ``component_id``, the smallest id it is linked to."""
    marked = written(documents.select(F.col(id_column).cast("long").alias("id"),
                                      fingerprints(F.col(text_column), words).alias("bits")), "fingerprints")
    distinct = written(marked.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(similar_fingerprints(distinct, max_bits))
    groups = distinct.join(components, distinct["id"] == components["node"], "left") \
        .select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")
