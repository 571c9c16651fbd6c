"""Selection of documents that resemble a target: importance resampling of a raw corpus.

Two generative models count hashed words and word pairs: one of the target texts,
one of all raw texts.  The ratio of a document's probability under the two is its
importance weight.  Adding Gumbel noise to the logarithms of the weights and taking
the k largest sums draws k documents without replacement in proportion to their
weights.

The number to draw follows from the labelled documents: it is the number of raw
documents whose weight is over the cut that best separates good labels from bad
ones.

A word that repeats the one before it counts as a mark of repetition instead, so
texts that stutter look alike whichever word they repeat.

Defined cases: a null or empty text, or one of white space, has log-weight 0;
without good labels every weight is 0, and without any label all documents are
drawn; rows of one id share their noise; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.text import blocks, character_kinds
from tillflow.operators.ranking import with_global_rank

#: Words and pairs are hashed to so many counters.
BUCKETS = 1 << 16
#: Labelled documents learned from, of each label, chosen by a hash of their id.
LABELLED_SAMPLE = 20_000
#: Occurrences added to each counter of either model.
PSEUDO_COUNT = 20
SEED = 7

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xBF58476D1CE4E5B9)
_MIX, _PAIR, _REPEAT, _SPREAD = (np.uint64(x) for x in _ODD)
_POWERS = np.array([pow(_ODD[2], i, 1 << 64) for i in range(64)], np.uint64)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all texts, and how many each text has."""
    codes = np.frombuffer("".join(t + " " for t in texts).lower().encode("utf-32-le"), "<u4")
    sizes = np.array([len(t.lower()) + 1 for t in texts])
    kinds = character_kinds()[codes]
    begins = np.flatnonzero((np.diff(kinds, prepend=0) != 0) & (kinds != 0))
    if not len(begins):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    # A word's hash: the sum of its characters times powers of a number by their place.
    place = np.arange(len(codes)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(codes)]])))
    parts = np.where(kinds != 0, (codes.astype(np.uint64) + np.uint64(1)) * _MIX * _POWERS[place & 63], np.uint64(0))
    words = np.add.reduceat(parts, begins)
    text = np.searchsorted(np.cumsum(sizes), begins, "right")
    follows = np.diff(text, prepend=-1) == 0
    words = np.where(follows & (words == np.roll(words, 1)), _REPEAT, words)
    before = np.where(follows, np.roll(words, 1), np.uint64(0))
    both = np.stack([words, before * _PAIR + words], axis=1).ravel()
    both = (both ^ both >> np.uint64(31)) * _SPREAD
    return (both >> np.uint64(48)).astype(np.int32), 2 * np.bincount(text, minlength=len(texts))


@dataclass
class ImportanceModel:
    """Log of target over raw probability, by bucket."""

    ratios: np.ndarray

    def weigh(self, texts: pd.Series) -> pd.Series:
        """Log importance weight of each text."""
        found = []
        for block in blocks(["" if t is None else t for t in texts]):
            buckets, counts = features(block)
            sums = np.concatenate([[0.0], np.cumsum(self.ratios[buckets])])
            ends = np.cumsum(counts)
            found.append(sums[ends] - sums[ends - counts])
        return pd.Series(np.concatenate(found) if found else [], index=texts.index, dtype="float64")


def labelled_sample(labels: DataFrame, size: int = LABELLED_SAMPLE) -> DataFrame:
    """At most ``size`` labelled ids of each quality: ``doc_id``, ``quality``."""
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id")
    return labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct() \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))


def train(documents: DataFrame) -> ImportanceModel:
    """Models of the texts of ``quality`` 1 and of all texts.

    Every task adds up its own texts first; the driver gets BUCKETS counts for
    each of the two models.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for target, texts in batch.groupby(batch["quality"] == 1)["text"]:
                for block in blocks(["" if t is None else t for t in texts]):
                    found = np.bincount(features(block)[0], minlength=BUCKETS)
                    total[0] += found
                    total[1] += found * int(target)
        bucket = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": bucket, "raw": total[0][bucket], "target": total[1][bucket]})

    counts = documents.select("text", "quality").mapInPandas(count, "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    if not target.sum():
        return ImportanceModel(np.zeros(BUCKETS))
    # Both models get the same pseudo-counts, so a word that is rare everywhere says nothing.
    share = target.sum() / raw.sum()
    return ImportanceModel(np.log((target + PSEUDO_COUNT) / (raw * share + PSEUDO_COUNT)))


def _best_cut(sample: pd.DataFrame) -> float:
    """The weight that best separates the two labels, in the middle between its neighbours."""
    sample = sample.sort_values("log_weight", kind="stable")
    weights, good = sample["log_weight"].to_numpy(), sample["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return -np.inf
    # Below the cut: the share of bad documents found, less the share of good ones lost.
    gain = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    gain[:-1][weights[1:] == weights[:-1]] = -1
    best = int(gain.argmax())
    return float(weights[best:best + 2].mean()) if gain[best] > 0 else -np.inf


def resample(documents: DataFrame, labels: DataFrame, sample_size: int = LABELLED_SAMPLE) -> DataFrame:
    """Each document's ``log_weight``, its sum with the noise, and whether it was drawn (``kept``).

    ``documents``: doc_id, text.  ``labels``: doc_id, quality (1 good, 0 bad).
    """
    sample = F.broadcast(labelled_sample(labels, sample_size))  # two ids for each unit of sample_size at most
    marked = documents.select("doc_id", "text").join(sample, "doc_id", "left")
    model = train(marked)
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return model.weigh(texts)

    weighed = written(marked.select("doc_id", "quality", weigh(F.col("text")).alias("log_weight"))
                      .withColumn("perturbed", F.col("log_weight") - F.log(-F.log(chance))), "weights")
    cut = _best_cut(weighed.where("quality is not null").select("quality", "log_weight").toPandas())
    drawn = weighed.where(F.col("log_weight") > cut).count()
    ranked = with_global_rank(weighed, [F.col("perturbed").desc(), F.col("doc_id")], "_rank")
    return ranked.select("doc_id", "log_weight", "perturbed", (F.col("_rank") < drawn).alias("kept"))
