"""Language of texts, and of the parts of mixed texts.

A word's score in a language is the log-probability of its letter triples in the
texts learned from.  Before that, script ranges narrow the candidates: a
language never seen with a word's script is ruled out.  Viterbi's algorithm then
labels the words of a text so that the sum of their scores, less a penalty for each
switch of language, is greatest.  A word can also be in none of the languages: then
its triples count as equally likely.  Neighbouring words of one label form a span.
The text's language is that of most of its letters; its score is the language's
share of all letters.

Defined cases: a null text or one without letters is ``und`` with score 0 and no
spans; a model that knows no language labels every text ``und``; a text all of whose
words are in no known language gets the one it resembles most, with score 0, and
``und`` spans; of equally good languages the first in the alphabet wins; a text of any length is read whole;
rows may repeat, and other columns pass through or are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import LETTER, blocks, character_kinds

UNDETERMINED = "und"
#: Log-probability lost by a change of language between two words.
SWITCH_PENALTY = 12.0
#: Score of a letter in a language that was never seen with its script: rules it out.
OTHER_SCRIPT = -1000.0
#: Letter triples are hashed to so many counters for each language.
BUCKETS = 1 << 15
#: Score of a letter in none of the languages.
NO_LANGUAGE = -math.log(BUCKETS)

#: First code points of ranges of one script each, up to the next range's.
SCRIPTS = [
    (0x0000, "basic latin"), (0x0080, "latin with marks"), (0x0250, "phonetic"), (0x0370, "greek"),
    (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other indic"),
    (0x0E00, "thai"), (0x0E80, "other asian"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin with marks"), (0x1F00, "greek"), (0x2000, "signs"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_CODES = np.array([_NAMES.index(name) for _, name in SCRIPTS])

RESULT = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


def _triples(texts: list[str]) -> tuple[np.ndarray, ...]:
    """For the letters of texts: their place, hashed triple and script; and where words and texts begin.

    The texts are put end to end with a space behind each.
    """
    codes = np.frombuffer("".join(t + " " for t in texts).encode("utf-32-le"), "<u4")
    letter = character_kinds()[codes] == LETTER
    padded = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint64)
    hashed = padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) \
        + padded[2:] * np.uint64(0x165667B19E3779F9)
    hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)
    at = np.flatnonzero(letter)
    scripts = _CODES[np.searchsorted(_STARTS, codes[at], "right") - 1]
    begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return at, hashed[at].astype(np.int32), scripts, begins


def _folded(text: str) -> str:
    """Lower-case text of the same length, so that places stay valid."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples, and scripts, by language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def _word_scores(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Of all words of the texts: scores, start, end, and how many words each text has.

        The last score is that of being in none of the languages.
        """
        at, triples, scripts, begins = _triples(texts)
        ends = np.cumsum([len(t) + 1 for t in texts])
        if not len(at):
            none = np.zeros(0, np.int64)
            return np.zeros((0, len(self.languages) + 1), np.float32), none, none, np.zeros(len(texts), np.int64)
        scores = np.stack([np.add.reduceat(self.triples[i][triples] + self.scripts[i][scripts], begins)
                           for i in range(len(self.languages))]
                          + [(np.diff(begins, append=len(at)) * NO_LANGUAGE).astype(np.float32)], axis=1)
        first, last = at[begins], at[np.append(begins[1:], len(at)) - 1] + 1
        text = np.searchsorted(ends, first, "right")
        origin = np.concatenate([[0], ends[:-1]])[text]
        return scores, (first - origin).astype(np.int32), (last - origin).astype(np.int32), np.bincount(text, minlength=len(texts))

    def _best_path(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The label of each word; all texts advance together, word by word."""
        order = np.argsort(-counts, kind="stable")
        offsets = (np.cumsum(counts) - counts)[order]
        active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), "right")
        labels = np.zeros(len(scores), np.int32)
        stays = np.zeros(scores.shape, bool)
        sources = np.zeros(len(scores), np.int32)
        best = np.zeros((len(counts), scores.shape[1]), np.float64)
        for step, n in enumerate(active):
            word = offsets[:n] + step
            now = best[:n]
            source = now.argmax(axis=1)
            switched = now[np.arange(n), source][:, None] - SWITCH_PENALTY * (step > 0)
            stay = now >= switched
            stays[word], sources[word] = stay, source
            best[:n] = np.where(stay, now, switched) + scores[word]
        label = best.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            word = offsets[:n] + step
            labels[word] = label[:n]
            label[:n] = np.where(stays[word, label[:n]], label[:n], sources[word])
        return labels

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, its share of the letters, and the spans of each text."""
        plain = [_folded(t) if t is not None else "" for t in texts]
        if self.languages and plain:
            scores, first, last, counts = (np.concatenate(x) for x in
                                           zip(*(self._word_scores(b) for b in blocks(plain))))
        else:
            counts = np.zeros(len(plain), np.int64)
        rows = [(UNDETERMINED, 0.0, [])] * len(plain)
        if counts.sum():
            labels = self._best_path(scores, counts)
            text = np.repeat(np.arange(len(plain)), counts)
            letters = np.zeros((len(plain), scores.shape[1]))
            np.add.at(letters, (text, labels), last - first)
            begins = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            ends = np.append(begins[1:], len(labels)) - 1
            winner, total = letters[:, :-1].argmax(axis=1), letters.sum(axis=1)
            for t in np.flatnonzero((letters[:, -1] == total) & (total > 0)):
                winner[t] = scores[text == t, :-1].sum(axis=0).argmax()
            names = [*self.languages, UNDETERMINED]
            spans: list[list] = [[] for _ in plain]
            for t, a, b, label in zip(text[begins].tolist(), first[begins].tolist(), last[ends].tolist(),
                                      labels[begins].tolist()):
                spans[t].append({"start": a, "end": b, "lang": names[label]})
            rows = [(self.languages[winner[i]], letters[i, winner[i]] / total[i], spans[i]) if total[i]
                    else (UNDETERMINED, 0.0, []) for i in range(len(plain))]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "spans"], index=texts.index)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the letter triples and scripts of all texts with a known language.

    Every task adds up its own texts first.  What reaches the driver is bounded
    by the languages times BUCKETS, whatever the corpus holds.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                total = sums.setdefault(language, np.zeros(BUCKETS + len(_NAMES), np.int64))
                for block in blocks([_folded(t) for t in texts]):
                    _, triples, scripts, _ = _triples(block)
                    total[:BUCKETS] += np.bincount(triples, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts, minlength=len(_NAMES))
        for language, total in sums.items():
            slot = np.flatnonzero(total)
            yield pd.DataFrame({"lang": language, "slot": slot, "n": total[slot]})

    known = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counts = known.mapInPandas(count, "lang string, slot long, n long").groupBy("lang", "slot") \
        .agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(_NAMES)))
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["slot"]] = counts["n"]
    triples, scripts = table[:, :BUCKETS], table[:, BUCKETS:]
    chances = np.log((triples + 0.5) / (triples.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    seen = scripts > 1e-5 * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, chances.astype(np.float32), np.where(seen, 0, OTHER_SCRIPT).astype(np.float32))


def identify(text: Column, model: LanguageModel) -> Column:
    """`RESULT` of a text column, as one struct."""

    @F.pandas_udf(RESULT)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predicted(text)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, set aside to judge the model."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))
