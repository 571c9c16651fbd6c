"""Exact byte-pair encoding with word ends, by dynamic programming over prefixes.

Byte-pair encoding is usually run merge by merge.  This encoder reads a text
once instead.  For every prefix of a word exactly one token can be the last one
of the prefix's encoding.  An automaton over the vocabulary reports all tokens
that end at a position, the longest first; a token is the right one if it may
stand behind the last token of the prefix before it, which `Vocabulary.may_meet`
decides from the merge table alone.  Following the stored tokens backwards from
the end gives the ids.

The vocabulary is a `tokenizers` JSON file of a BPE model with an end-of-word
suffix, lower-casing and white space dropped.  Ids equal those of that library
with ``add_special_tokens=False``.

Defined cases: a null or empty text has no ids and decodes to an empty text; a
special token's own string in a text becomes its id; rows may repeat, and other
columns of the input are ignored.
"""

from __future__ import annotations

import functools
import gc
import itertools
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tillflow.llm.text import slices

DEFAULT_FILE = "word_bpe_49k.json"

#: Words, and characters of words, that each Python worker keeps with their ids.
REMEMBERED_WORDS, REMEMBERED_CHARS = 500_000, 12_000_000
#: Characters encoded at once.
BATCH_CHARS = 2_000_000
#: Pieces of words up to this many bytes advance together, a byte a step; longer ones are read on their own.
SHORT_PIECE = 100

#: White space of the Unicode standard; `str.split` also splits at these four control characters.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SPLIT_BUT_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Ends a word inside the automaton; words hold no white space.
_END = "\n"


class _Table:
    """Numbers by number, looked up many at a time; keys and values are not negative."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._count, self._bits = 0, 10
        self._keys, self._values = np.full(1 << self._bits, -1), np.full(1 << self._bits, -1)
        self.add(keys, values)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not there yet; at most an eighth of the places is taken."""
        if 8 * (self._count + len(keys)) > len(self._keys):
            old = self._keys >= 0
            keys, values = np.append(self._keys[old], keys), np.append(self._values[old], values)
            self._count, self._bits = 0, int(16 * len(keys)).bit_length()
            self._keys, self._values = np.full(1 << self._bits, -1), np.full(1 << self._bits, -1)
        self._count += len(keys)
        at = self._places(keys)
        while len(keys):
            free = self._keys[at] < 0
            self._keys[at[free]] = keys[free]
            mine = self._keys[at] == keys  # of several keys for a free place the last one has it
            self._values[at[mine]] = values[mine]
            keys, values, at = keys[~mine], values[~mine], at[~mine] + 1 & len(self._keys) - 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values, -1 for those without one."""
        at = self._places(keys)
        there = self._keys[at]
        found = np.where(there == keys, self._values[at], -1)
        left = np.flatnonzero((there != keys) & (there >= 0))
        while len(left):
            at[left] = at[left] + 1 & len(self._keys) - 1
            there = self._keys[at[left]]
            hit = there == keys[left]
            found[left[hit]] = self._values[at[left[hit]]]
            left = left[~hit & (there >= 0)]
        return found


class _Automaton:
    """Knows, after each byte of a text, the tokens that end there, the longest first.

    State 0 is the start; an edge has the number state * 256 + byte.
    """

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.edges: dict[int, int] = {}
        depth, owner = [0], [-1]
        for string, token in tokens.items():
            state = 0
            for size, byte in enumerate(string, 1):
                state = self.edges.setdefault(state << 8 | byte, len(self.edges) + 1)
                if state == len(depth):
                    depth.append(size)
                    owner.append(-1)
            owner[state] = token
        edges = np.array([*self.edges.items()], np.int64).reshape(-1, 2)
        self._next = _Table(edges[:, 0], edges[:, 1])
        self.size, self.token = np.array(depth), np.array(owner)
        #: The state of a state's longest proper suffix, and the nearest state on that way in which a token ends.
        self.shorter = np.zeros(len(depth), np.int64)
        self.match = np.where(self.token >= 0, np.arange(len(depth)), 0)
        for level in range(1, max(depth) + 1):
            edge, states = edges[self.size[edges[:, 1]] == level].T
            if level > 1:
                self.shorter[states] = self.follow(self.shorter[edge >> 8], edge & 255)
            self.match[states] = np.where(self.token[states] >= 0, states, self.match[self.shorter[states]])

    def follow(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """The states after one more byte each."""
        found, left = np.zeros(len(states), np.int64), np.arange(len(states))
        while len(left):
            after = self._next.get(states << 8 | read)
            found[left] = np.maximum(after, 0)
            more = np.flatnonzero((after < 0) & (states > 0))
            left, states, read = left[more], self.shorter[states[more]], read[more]
        return found


class _Words(dict):
    """Numbers words in the order in which they turn up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; ``path`` defaults to the file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        return f.read()


def _bytes_of_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.names = [""] * (max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for name, i in ids.items():
            self.names[i] = name
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for name, i in self.special.items():
            self.names[i] = name
        self.dtype = np.dtype("<u2" if len(self.names) <= 1 << 16 else "<u4")
        self._special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self._word = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + "| ")
        self._word_by_library = pre_tokenizers.Split(Regex(pattern + "| "), "removed", invert=True)

        # A merge's rank is its place in the list; tokens that no merge makes have rank -1.
        n = len(self.names)
        self._rank, self._left, self._right = [-1] * n, [-1] * n, [-1] * n
        self._merge = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = ids[a + b]
            self._merge[ids[a], ids[b]] = rank
            self._rank[made], self._left[made], self._right[made] = rank, ids[a], ids[b]

        symbols = _bytes_of_symbols()
        self._size = [0] * n
        strings = {}
        for name, i in ids.items():
            final = name.endswith(suffix)
            stem = name[:-len(suffix)] if final else name
            if name in self.special or not stem or not all(c in symbols for c in stem):
                continue
            string = bytes(symbols[c] for c in stem)
            # White space never reaches the model, but for the space that separates words here.
            if b"\n" in string or not self._reachable(i):
                continue
            string += b"\n" * final
            self._size[i] = len(string)
            strings[string] = i
        self._automaton = _Automaton(strings)
        self._pairs = _Table(*np.zeros((2, 0), np.int64))
        self._space = strings[b" \n"]
        self.forget()

    def forget(self) -> None:
        """Drop the words remembered so far, so that a worker's later tasks have their memory."""
        self._words, self._codes, self._chars = _Words(), [], 0
        self._pieces = {" ": np.array([self._space], self.dtype).tobytes()}

    def _reachable(self, token: int) -> bool:
        """Whether the token's own string is encoded as this one token."""
        rank = self._rank[token]
        return rank < 0 or self.may_meet(self._left[token], self._right[token], rank)

    def may_meet(self, a: int, b: int, before: int | None = None) -> bool:
        """Whether no merge of a rank under ``before`` joins parts of two neighbouring tokens.

        Walks back in time: of the two tokens beside the boundary, the one made
        later is taken apart.  While both stand there, a merge of the two must
        not come first.
        """
        limit = len(self._merge) if before is None else before
        rank = self._rank
        while True:
            if self._merge.get((a, b), limit) < limit:
                return False
            if rank[a] > rank[b]:
                limit, a = rank[a], self._right[a]
            elif rank[b] >= 0:
                # Of equal merges the left one comes first, so one of this same rank would win here.
                limit, b = rank[b] + 1, self._left[b]
            else:
                return True

    def _meet(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """`may_meet` for pairs of tokens; asks once for each pair."""
        pairs = before << 32 | after
        found = self._pairs.get(pairs)
        if (found < 0).any():
            new = np.unique(pairs[found < 0])
            self._pairs.add(new, np.array([self.may_meet(p >> 32, p & 0xFFFFFFFF) for p in new.tolist()], np.int64))
            found = self._pairs.get(pairs)
        return found > 0

    def _encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that advance together, a byte a step."""
        lengths = np.array([len(p) for p in pieces])
        order = np.argsort(-lengths, kind="stable")  # those still being read come first
        text, starts = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64), (np.cumsum(lengths) - lengths)[order]
        lengths, automaton = lengths[order], self._automaton
        last = np.zeros((lengths[0], len(pieces)), np.int64)
        states = np.zeros(len(pieces), np.int64)
        for end in range(lengths[0]):
            active = np.searchsorted(-lengths, -end)
            states = automaton.follow(states[:active], text[starts[:active] + end])
            rows, match = np.arange(active), automaton.match[states]
            while len(rows):
                token, before = automaton.token[match], end - automaton.size[match]
                good = before < 0
                inner = np.flatnonzero(~good)
                good[inner] = self._meet(last[before[inner], rows[inner]], token[inner])
                last[end, rows[good]] = token[good]
                rows, match = rows[~good], automaton.match[automaton.shorter[match[~good]]]
        # Back from the ends: the j-th step finds the j-th token from behind.
        rows, at, steps = np.arange(len(pieces)), lengths - 1, []
        sizes, counts = np.array(self._size), np.zeros(len(pieces), np.int64)
        while len(rows):
            token = last[at, rows]
            steps.append((rows, token))
            counts[rows] += 1
            at = at - sizes[token]
            rows, at = rows[at >= 0], at[at >= 0]
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], self.dtype)
        for step, (rows, token) in enumerate(steps, 1):
            ids[ends[rows] - step] = token
        raw, found = ids.tobytes(), [b""] * len(pieces)
        ends *= self.dtype.itemsize
        for i, a, b in zip(order.tolist(), [0, *ends.tolist()], ends.tolist()):
            found[i] = raw[a:b]
        return found

    def _encode_long(self, piece: bytes) -> bytes:
        """Ids of one piece."""
        automaton = self._automaton
        last, state, known = [0] * len(piece), 0, {}
        edges, shorter, match, tokens, sizes = (automaton.edges, *self._lists)
        for end, byte in enumerate(piece):
            while (edge := edges.get(state << 8 | byte)) is None and state:
                state = shorter[state]
            state = edge or 0
            at = match[state]
            while end >= sizes[at]:
                pair = last[end - sizes[at]], tokens[at]
                if pair not in known:
                    known[pair] = self.may_meet(*pair)
                if known[pair]:
                    break
                at = match[shorter[at]]
            last[end] = tokens[at]
        found, at = [], len(piece) - 1
        while at >= 0:
            found.append(last[at])
            at -= self._size[last[at]]
        return np.array(found[::-1], self.dtype).tobytes()

    @functools.cached_property
    def _lists(self) -> tuple[list[int], ...]:
        automaton = self._automaton
        return tuple(x.tolist() for x in (automaton.shorter, automaton.match, automaton.token, automaton.size))

    def _split(self, text: str) -> list[str]:
        """Words, and the spaces between them, in lower case.

        Which characters are letters, and their lower case, depends on the Unicode
        version.  Texts with characters that Python's version lacks are split by the
        `tokenizers` library's own tables, which takes longer.
        """
        if any(unicodedata.category(c) == "Cn" for c in {*text}):
            text = normalizers.Lowercase().normalize_str(text)
            return [piece for piece, _ in self._word_by_library.pre_tokenize_str(text)]
        return self._word.findall(text.replace("Σ", "σ").lower())

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Ids of each white-space-free string."""
        pieces, known = self._split(unicodedata.normalize("NFC", " ".join(words))), self._pieces
        new = [p for p in {*pieces} if p not in known]
        coded = [(p + _END).encode("utf-8") for p in new]
        short = [i for i, p in enumerate(coded) if len(p) <= SHORT_PIECE]
        known.update((p, self._encode_long(c)) for p, c in zip(new, coded) if len(c) > SHORT_PIECE)
        if short:
            known.update(zip((new[i] for i in short), self._encode_short([coded[i] for i in short])))
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), self.dtype)
        cuts = np.flatnonzero(ids == self._space)
        starts, ends = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
        raw, width = ids.tobytes(), self.dtype.itemsize
        return [raw[a * width:b * width] for a, b in zip(starts, ends)]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        split = [[*filter(None, _WHITE_SPACE.split(t))] if any(c in t for c in _SPLIT_BUT_NOT_SPACE) else t.split()
                 for t in texts]
        if len(self._words) > REMEMBERED_WORDS or self._chars > REMEMBERED_CHARS:
            self.forget()
        counts = [len(words) for words in split]
        words = [*itertools.chain.from_iterable(split)]
        order = pa.array(words, pa.large_string()).dictionary_encode().indices.to_numpy()
        # Distinct words are numbered as they turn up, so each first one has the highest number so far.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(order), prepend=-1)).tolist()
        numbers, new = [self._words[words[i]] for i in first], self._words.new
        if new:
            self._codes += self._encode_words(new)
            self._chars += sum(map(len, new))
            new.clear()
        # Lay the words' ids side by side.
        codes = [self._codes[n] for n in numbers]
        sizes = np.array([len(c) for c in codes], np.int64) // self.dtype.itemsize
        ends = np.cumsum(sizes[order])
        moved = np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - sizes[order]), sizes[order])
        ids = np.frombuffer(b"".join(codes), self.dtype)[moved + np.arange(len(moved))].tobytes()
        cuts = (np.append(0, ends)[np.cumsum([0, *counts])] * self.dtype.itemsize).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_batch(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        result: list[np.ndarray] = []
        waiting: list[str] = []
        chars = 0

        def flush() -> None:
            nonlocal chars
            result.extend(np.frombuffer(ids, self.dtype) for ids in self._encode_plain(waiting))
            waiting.clear()
            chars = 0

        for text in texts:
            text = text or ""
            if self._special and "<|" in text and self._special.search(text):
                flush()
                parts, at = [], 0
                for m in self._special.finditer(text):
                    parts += [*self._encode_plain([text[at:m.start()]]),
                              np.array([self.special[m.group()]], self.dtype).tobytes()]
                    at = m.end()
                parts += self._encode_plain([text[at:]])
                result.append(np.frombuffer(b"".join(parts), self.dtype))
                continue
            waiting.append(text)
            chars += len(text)
            if chars >= BATCH_CHARS:
                flush()
        flush()
        return result

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' names, word ends and special tokens included, joined by spaces."""
        return " ".join(map(self.names.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """One vocabulary for each Python worker and file."""
    found = Vocabulary(text)
    gc.freeze()  # spares the garbage collector its many small objects
    return found


def encode(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """The text's ids as ``array<int>``."""
    shared = spark.sparkContext.broadcast(vocabulary_text(path))  # a file of fixed size

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype(np.int32) for x in vocabulary(shared.value).encode_batch(texts)],
                         index=texts.index, dtype=object)

    return ids(text)


def decode(spark: SparkSession, ids: Column, path: str | None = None) -> Column:
    """The text that ``ids`` stand for."""
    shared = spark.sparkContext.broadcast(vocabulary_text(path))

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        names = vocabulary(shared.value)
        return pd.Series(["" if x is None else names.decode(x.tolist()) for x in batch],
                         index=batch.index, dtype=object)

    return text(ids)


def round_trip(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Each document's ids and the text decoded from them: ``doc_id``, ``ids``, ``decoded``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = vocabulary(shared.value)
        for batch in slices(batches):
            ids = names.encode_batch(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [x.astype(np.int32) for x in ids],
                                "decoded": [names.decode(x.tolist()) for x in ids]})
        names.forget()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInPandas(both, "doc_id long, ids array<int>, decoded string")
