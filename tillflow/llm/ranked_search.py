"""The best documents for each query by weighted words, found through sketches of the documents.

The index keeps documents in blocks of bounded size, with how often each holds
which words.  A word's impact on a document grows with its occurrences and shrinks
with the document's length; a word's weight in a query is larger the fewer documents
hold it.

For a search, each document's impacts are folded into a sketch: every word is hashed
to a coordinate, which keeps the largest impact.  A query looks up its words'
coordinates for all documents of a block at once, which gives an upper bound of
every score.  Documents are then scored exactly in descending order of their
bounds, until a bound is under the query's k-th best score.  One block in sixteen is
searched first; the k-th scores found there rule out most documents of the others.

Scores are whole numbers, see `weights` and `impacts`.

Defined cases: words are runs of ASCII letters, digits and all characters beyond
ASCII, with A-Z lower-cased; a null text has no words; a query without words, or
whose words no document holds, has no results; ties go to the smaller id; rows of
a repeated document take a rank each; documents without an id count in the
statistics but are not ranked; of queries with the same id, the one with the
greatest text is asked; other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written

#: Most characters and documents of a block; a longer text is a block of its own.
BLOCK_CHARS, BLOCK_DOCUMENTS = 2_000_000, 1024
COORDINATES = 4096
#: Queries asked at once, and looked up at once.
ASKED, LOOKED_UP = 1024, 32
#: One block in so many is searched first.
FIRST = 16
#: Stands for a missing id inside a block.
_NONE = np.iinfo(np.int64).min

#: Lower-cases A-Z and makes a space of every byte that is no part of a word.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, lower-cased."""
    return (text or "").encode("utf-8").translate(_FOLD).split()


class _Numbers(dict):
    """Numbers words in the order in which they turn up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Index(NamedTuple):
    """Blocks of documents, how many documents have words, and how many words there are."""

    blocks: DataFrame
    documents: int
    words: int


def _gathered(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Ids and words of the documents of each block; ids may be missing."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            ids.append(doc)
            texts.append(words(text))
            chars += len(text or "")
            if chars >= BLOCK_CHARS or len(ids) >= most:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                block_documents: int = BLOCK_DOCUMENTS) -> Index:
    """Index all documents."""

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _gathered(batches, block_documents):
            names = _Numbers()
            lengths = np.array([len(t) for t in texts], "<i8")
            numbers = np.fromiter((names[w] for t in texts for w in t), np.int64, lengths.sum())
            size = max(1, len(names))
            pairs, times = np.unique(np.repeat(np.arange(len(ids)), lengths) * size + numbers, return_counts=True)
            owner, word = np.divmod(pairs, size)
            yield pd.DataFrame({
                "ids": [np.array(ids, "<i8").tobytes()], "lengths": [lengths.tobytes()], "vocabulary": [b" ".join(names)],
                "holders": [np.bincount(word, minlength=len(names)).astype("<u4").tobytes()],
                "distinct": [np.bincount(owner, minlength=len(ids)).astype("<u4").tobytes()],
                "word": [word.astype("<u4").tobytes()], "times": [times.astype("<u4").tobytes()],
                "documents": [int((lengths > 0).sum())], "words": [int(lengths.sum())]})

    blocks = written(documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NONE)).alias("id"),
                                      F.col(text_column).alias("text")).mapInPandas(
        indexed, "ids binary, lengths binary, vocabulary binary, holders binary, distinct binary, word binary, "
                 "times binary, documents long, words long"), "word-index")
    total = blocks.agg(F.sum("documents"), F.sum("words")).first()
    return Index(blocks, total[0] or 0, total[1] or 0)


def weights(holders: np.ndarray, documents: int) -> np.ndarray:
    """Weight of words that so many of the documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, total_words: int) -> np.ndarray:
    """Impact of words that occur so often in documents of these lengths."""
    relative = 75 + 25 * lengths * documents // max(1, total_words)
    return 1_000_000_000 * times // (1000 * times + 12 * relative)


class _Queries:
    """Words of up to ASKED queries, with the number of each distinct word."""

    def __init__(self, texts: list[str], coordinates: int) -> None:
        self.numbers, self.size = _Numbers(), coordinates
        counts = [Counter(words(t)) for t in texts]
        self.own = [np.array([self.numbers[w] for w in c], np.int64) for c in counts]
        self.times = [np.array([*c.values()], np.int64) for c in counts]
        self.coordinates = np.array([self.coordinate(w) for w in self.numbers], np.int64)
        self.weights: list[np.ndarray] = []

    def coordinate(self, word: bytes) -> int:
        return zlib.crc32(word) % self.size

    def weigh(self, holders: np.ndarray, documents: int) -> None:
        by_word = weights(holders, documents)
        self.weights = [times * by_word[own] for own, times in zip(self.own, self.times)]

    def places(self, vocabulary: list[bytes]) -> np.ndarray:
        """Where each word of the queries stands in a block's vocabulary, or -1."""
        known = np.array([self.numbers.get(w, -1) for w in vocabulary], np.int64)
        found, there = np.full(len(self.numbers), -1), np.flatnonzero(known >= 0)
        found[known[there]] = there
        return found


class _Block:
    """A block of the index, with the sketches of its documents."""

    def __init__(self, row, queries: _Queries, documents: int, total_words: int) -> None:
        self.ids, lengths = (np.frombuffer(x, "<i8") for x in (row.ids, row.lengths))
        distinct, word, times = (np.frombuffer(x, "<u4") for x in (row.distinct, row.word, row.times))
        self.vocabulary = row.vocabulary.split()
        owner = np.repeat(np.arange(len(self.ids)), distinct)
        #: One number for each pair of document and word, ascending.
        self.pairs = owner * max(1, len(self.vocabulary)) + word
        self.impacts = impacts(times.astype(np.int64), lengths[owner], documents, total_words)
        hashed = np.fromiter(map(queries.coordinate, self.vocabulary), np.int64, len(self.vocabulary))
        self.sketches = np.zeros(queries.size * len(self.ids), np.float32)  # holds impacts exactly
        np.maximum.at(self.sketches, hashed[word] * len(self.ids) + owner, self.impacts.astype(np.float32))
        self.sketches = self.sketches.reshape(queries.size, -1)

    def bounds(self, queries: _Queries, some: list[int]) -> np.ndarray:
        """Upper bounds of every document's score, for some queries that have words."""
        own = np.concatenate([queries.own[q] for q in some])
        parts = self.sketches[queries.coordinates[own]] * np.concatenate([queries.weights[q] for q in some])[:, None]
        starts = np.cumsum([0, *(len(queries.own[q]) for q in some[:-1])])
        return np.add.reduceat(parts, starts, axis=0) * (1 + 1e-9)  # for rounding

    def scores(self, documents: np.ndarray, places: np.ndarray, by_word: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query, given its words' places and weights."""
        wanted = documents[:, None] * max(1, len(self.vocabulary)) + places[places >= 0]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return (np.where(self.pairs[at] == wanted, self.impacts[at], 0) * by_word[places >= 0]).sum(axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(index: Index, blocks: DataFrame, queries: _Queries, least: np.ndarray, k: int) -> DataFrame:
    """Each task's k best documents for every query that reach the score in ``least``: ``query``, ``doc_id``, ``score``."""
    asked = blocks.sparkSession.sparkContext.broadcast((queries, least))  # up to ASKED queries
    documents, total_words = index.documents, index.words

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, least = asked.value
        least, filled = least.copy(), [q for q, own in enumerate(queries.own) if len(own)]
        best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in filled}
        for row in (row for batch in batches for row in batch.itertuples()):
            block = _Block(row, queries, documents, total_words)
            places = queries.places(block.vocabulary)
            named = block.ids != _NONE
            for at in range(0, len(filled), LOOKED_UP):
                some = filled[at:at + LOOKED_UP]
                for q, bounds in zip(some, block.bounds(queries, some)):
                    order = np.flatnonzero((bounds >= least[q]) & named)
                    order, size = order[np.argsort(-bounds[order], kind="stable")], 2 * k
                    while len(order) and bounds[order[0]] >= least[q]:
                        scores = block.scores(order[:size], places[queries.own[q]], queries.weights[q])
                        good = scores >= least[q]
                        best[q] = _best(np.concatenate([best[q][0], scores[good]]),
                                        np.concatenate([best[q][1], block.ids[order[:size]][good]]), k)
                        if len(best[q][0]) == k:
                            least[q] = max(least[q], best[q][0][-1])
                        order, size = order[size:], 2 * size
        for q, (scores, ids) in best.items():
            yield pd.DataFrame({"query": q, "doc_id": ids, "score": scores})

    return blocks.drop("holders").mapInPandas(found, "query int, doc_id long, score long")


def _holders(blocks: DataFrame, queries: _Queries) -> np.ndarray:
    """How many documents hold each word of the queries."""
    asked = blocks.sparkSession.sparkContext.broadcast(queries.numbers)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = asked.value
        total = np.zeros(len(numbers), np.int64)
        for row in (row for batch in batches for row in batch.itertuples()):
            known = np.array([numbers.get(w, -1) for w in row.vocabulary.split()], np.int64)
            total[known[known >= 0]] += np.frombuffer(row.holders, "<u4")[known >= 0]
        yield pd.DataFrame({"word": np.flatnonzero(total), "n": total[total > 0]})

    found = blocks.select("vocabulary", "holders").mapInPandas(counted, "word int, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).toPandas()  # a row for each word of the queries at most
    total = np.zeros(len(queries.numbers), np.int64)
    total[found["word"]] = found["n"]
    return total


def _answers(spark: SparkSession, index: Index, asked: list, k: int, coordinates: int) -> DataFrame:
    queries = _Queries([r.text for r in asked], coordinates)
    queries.weigh(_holders(index.blocks, queries), index.documents)
    is_first = F.pmod(F.xxhash64("ids"), F.lit(FIRST)) == 0
    first = written(_search(index, index.blocks.where(is_first), queries, np.ones(len(asked), np.int64), k), "first-hits")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = lambda hits: hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    least = np.ones(len(asked), np.int64)
    for row in top(first).where(F.col("rank") == k).collect():  # one score for each query
        least[row.query] = row.score
    rest = _search(index, index.blocks.where(~is_first), queries, least, k)
    names = spark.createDataFrame([(i, r.id) for i, r in enumerate(asked)], "query int, query_id long")
    return top(first.union(rest)).join(names, "query").select("query_id", "rank", "doc_id", "score")


def search(index: Index, queries: DataFrame, k: int, id_column: str = "item_id", text_column: str = "text",
           coordinates: int = COORDINATES) -> DataFrame:
    """The ``k`` documents with the highest scores over 0 for each query: ``query_id``, ``rank``, ``doc_id``, ``score``."""
    spark = queries.sparkSession
    texts = written(queries.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(text_column).alias("text")), "queries")
    parts = math.ceil(texts.count() / ASKED)
    found = spark.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    for part in range(parts):
        asked = texts.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).collect()
        found = found.union(_answers(spark, index, asked, k, coordinates))
    return found
