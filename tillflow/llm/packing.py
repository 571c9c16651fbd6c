"""Packing of documents into fixed-length training sequences with a controlled mixture.

Every source is a queue of tokens.  Sequences are filled by deficit round-robin:
in each window a queue is served its target share of the window, and the
fraction of a token it is still owed is carried to the next window.  The target
is the source's share of all tokens, so all queues end together and no window
runs short of a source.

What a queue has been served up to any window follows from the totals alone
(see `Mixture`), so the deficit also carries over between partitions: every task
places its documents on its own, without a running pass over the corpus.

All windows are full but the last one.  Its tokens form sequences whose lengths
are powers of two, which need no padding.

Defined cases: a null text is an empty one, a null source is a source of its
own, a document without text still has its closing token, repeated rows are
packed each, an empty table gives no pieces, and columns other than the id, the
text and the source are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tillflow.llm.storage import written
from tillflow.llm.text import slices
from tillflow.llm.tokens import vocabulary, vocabulary_text

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2

PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
         "offset long, token_ids binary")


class Mixture:
    """Where each queue's tokens go.

    ``totals``: tokens of each queue.  Up to the end of window k, all queues up
    to the i-th together have been served floor(their total * tokens so far /
    all tokens); a queue's own part is the difference to the queue before it.
    That is within one token of its target share.
    """

    def __init__(self, totals: list[int], length: int) -> None:
        self.length = length
        self.ends = np.cumsum(totals, dtype=object).tolist() if totals else []
        self.total = self.ends[-1] if totals else 0
        self.full = self.total // length
        # Lengths of the sequences after the full windows: the powers of two in the rest.
        rest = self.total % length
        sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        self.tail = np.cumsum([0, *sizes]).tolist()

    def _served(self, end: int, window: int) -> int:
        """Tokens served, by the end of so many windows, to queues that hold ``end`` together."""
        return end * min(window * self.length, self.total) // self.total

    def pieces(self, queue: int, at: int, count: int) -> Iterator[tuple[int, int, int]]:
        """Sequence, offset and length of each piece of ``count`` tokens from ``at`` in a queue."""
        low, high = self.ends[queue - 1] if queue else 0, self.ends[queue]
        own = lambda window: self._served(high, window) - self._served(low, window)
        window = at * self.total // ((high - low) * self.length)
        while own(window) > at:
            window -= 1
        while count:
            while own(window + 1) <= at:
                window += 1
            size = min(count, own(window + 1) - at)
            offset = self._served(low, window + 1) - self._served(low, window) + at - own(window)
            at, count = at + size, count - size
            if window < self.full:
                yield window, offset, size
                continue
            while size:
                part = bisect_right(self.tail, offset) - 1
                cut = min(size, self.tail[part + 1] - offset)
                yield self.full + part, offset - self.tail[part], cut
                offset, size = offset + cut, size - cut


def tokenized(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Each document's ids, and how many tokens of its source come before it in its partition."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = vocabulary(shared.value)
        part, before = TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([END_OF_DOCUMENT], names.dtype)
        for batch in slices(batches):
            ids = [np.concatenate([x, end]) for x in names.encode_batch(batch["text"])]
            places = []
            for source, x in zip(batch["source"], ids):
                places.append(before[source])
                before[source] += len(x)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "part": part,
                                "before": places, "n": [len(x) for x in ids],
                                "ids": [x.tobytes() for x in ids]})
        names.forget()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.concat(F.lit("="), "source").alias("source")).na.fill("", ["source"]) \
        .mapInPandas(encode, "doc_id long, source string, part int, before long, n long, ids binary")


def pack(documents: DataFrame, length: int = SEQUENCE_LENGTH,
         vocabulary_file: str | None = None) -> DataFrame:
    """One row for each piece of a document: its place in a sequence, and its ids.

    ``documents``: doc_id, text, source.  ``token_ids`` are little-endian
    unsigned 32-bit numbers.
    """
    spark = documents.sparkSession
    tokens = written(tokenized(documents, vocabulary_file), "tokens")
    parts = written(tokens.groupBy("source", "part").agg(F.sum("n").alias("n")), "token-counts")

    # Sources that are due at least one token a window have a queue of their own:
    # no more than `length` sources.  The others share the queue "rest".
    sources = parts.groupBy("source").agg(F.sum("n").alias("n"))
    total = sources.agg(F.sum("n")).first()[0] or 0
    queues = [(r.source, r.n) for r in sources.where(F.col("n") * length >= total)
              .orderBy("source").collect()]
    rest = total - sum(n for _, n in queues)
    shared_queue = len(queues)
    if rest and rest * length < total:  # too few for a queue: they join the last one
        shared_queue, queues[-1] = len(queues) - 1, (queues[-1][0], queues[-1][1] + rest)
    elif rest:
        queues.append((None, rest))
    mixture = Mixture([n for _, n in queues], length)
    numbers = spark.createDataFrame([(s, i) for i, (s, _) in enumerate(queues) if s is not None],
                                    "source string, queue int")

    # A partition's place in a queue: first among the sources of the partition, then among partitions.
    parts = parts.join(F.broadcast(numbers), "source", "left").na.fill(shared_queue, ["queue"])
    inside = Window.partitionBy("queue", "part").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("queue", "part").agg(F.sum("n").alias("n")) \
        .select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    places = written(parts.withColumn("inner", F.coalesce(F.sum("n").over(inside), F.lit(0)))
                     .join(sums, ["queue", "part"])
                     .select("source", "part", "queue", (F.col("base") + F.col("inner")).alias("base")),
                     "token-places")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc, queue, at, n, ids in zip(batch["doc_id"], batch["queue"], batch["at"], batch["n"],
                                              batch["ids"]):
                ids, start = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes(), 0
                for sequence, offset, size in mixture.pieces(queue, at, n):
                    rows.append((doc, start, size, n, sequence, offset, ids[4 * start:4 * (start + size)]))
                    start += size
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])

    return tokens.join(places, ["source", "part"]) \
        .select("doc_id", "queue", (F.col("base") + F.col("before")).alias("at"), "n", "ids") \
        .mapInPandas(cut, PIECE)
