"""Exact duplicates, vector codes and word search against plain Python versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import codes, ranked_search, repeats

NO_ROWS = "doc_id long, text string, id int, row int, digest int, copies int, label int"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, 3, 4, 5) for i, t in rows], NO_ROWS)


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_every_digest_has_a_slot_of_its_own(n):
    keys = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(n)), "<u8").reshape(-1, 4)
    found = repeats.PerfectHash.from_bytes(*repeats.PerfectHash.of(keys).to_bytes()) if n else repeats.PerfectHash.of(keys)
    assert sorted(found.slots(keys)) == list(range(n))


def test_exact_duplicates_by_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "A", "É", "é", " a", "a ", "x" * 300_000, "X" * 300_000, *("hot Text" for _ in range(150))]
    texts += [rng.choice("abcdef") * rng.randint(1, 4) for _ in range(200)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (-5, "é"), (None, "a"), (None, "nowhere else"), (7, texts[7]), (7, "same id, other text")]
    folded = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, text in rows:
        groups.setdefault(folded(text), []).append(i)
    found = repeats.exact_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_digest[bytes(row.digest)]
        named = [i for i in ids if i is not None]
        assert (row.keep_id, row.group_size) == (max(named) if named else None, len(ids))
    assert sorted(Counter(bytes(r.digest) for r in found if r.kept)) == sorted(by_digest)
    assert sum(r.kept for r in found) == len(by_digest) and all(r.doc_id == r.keep_id for r in found if r.kept)
    assert repeats.exact_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_a_delivery_is_looked_up_in_the_history(spark):
    seen = repeats.remember(repeats.digests(documents(spark, [(1, "old"), (2, "old"), (3, "other")])))
    new = repeats.digests(documents(spark, [(4, "OLD"), (5, "new"), (6, "new")]))
    assert {(r.id, r.keep_id, r.copies) for r in repeats.look_up(new, seen).collect()} == {(4, 2, 2), (5, 0, 0), (6, 0, 0)}
    after = repeats.remember(new, seen)
    assert {(r.id, r.copies) for r in after.groups.collect()} == {(4, 3), (3, 1), (6, 2)}


def plain_codes(rows):
    """Codes, errors and codebooks by comparing each part with all entries."""
    kept = sorted((i, [math.floor(x * 4096) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // 8
    parts = {i: [v[p * width:(p + 1) * width] for p in range(8)] for i, v in kept}
    books = [[parts[i][p] for i, _ in kept[:16]] for p in range(8)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (away(part, book[e]), e))
    for _ in range(6):
        for p in range(8):
            own = {}
            for v in parts.values():
                own.setdefault(nearest(v[p], books[p]), []).append(v[p])
            books[p] = [[sum(c) // len(own[e]) for c in zip(*own[e])] if e in own else entry for e, entry in enumerate(books[p])]
    found = {i: [nearest(v[p], books[p]) for p in range(8)] for i, v in parts.items()}
    return found, {i: sum(away(parts[i][p], books[p][e]) for p, e in enumerate(c)) for i, c in found.items()}, books


@pytest.mark.parametrize("n", [5, 300])
def test_vector_codes_by_brute_force(spark, n):
    rng = np.random.default_rng(2)
    rows = [(i * 3 - 6, (rng.standard_normal(24) * 0.2).round(2).tolist()) for i in range(n)]
    rows[3] = (rows[3][0], rows[2][1])
    odd = [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, []), (None, rows[0][1])]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd + [(905, [1.0] * 16), (-99, [1.0, 2.0])]],
                               "vec_id long, embedding array<double>, id string, code int")
    coded, books = codes.compress(df)
    expected, errors, expected_books = plain_codes(rows)
    found = {r.id: (r.code and [*r.code], r.error) for r in coded.collect()}
    assert found == {i: (expected[i], errors[i]) for i in expected} | {905: (None, None), -99: (None, None)}
    assert books.swapaxes(0, 1).tolist() == expected_books
    assert codes.compress(df.limit(0))[0].count() == 0


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(3)
    entries = rng.integers(-4000, 4000, (16, codes.PARTS, 2))
    own = entries[rng.integers(0, 16, 2000)] + rng.integers(-200, 200, (2000, codes.PARTS, 2))
    books = codes.Codebooks(entries, codes.fixed_pivots(entries))
    to_pivots = codes._distances(own, books.pivots)
    entry, distance, computed = codes.nearest_entries(own[:, 0], to_pivots[:, 0], entries[:, 0], books._between[:, 0])
    every = ((own[:, 0, None] - entries[None, :, 0]) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < 0.3 * every.size


def plain_ranking(texts, items, k):
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own = [(i, Counter(terms(t))) for i, t in texts]
    count, total = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    holders = Counter(t for _, c in own for t in c)
    found = {}
    for item, text in items:
        scores = []
        for i, c in own:
            size = 100 - 25 + (25 * sum(c.values()) * count) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * size))
                        for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found[item] = [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranking_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ASKED", 5)
    rng = random.Random(4)
    vocabulary = ["sea", "Ship", "été", "日本", "x1", "long", "the", "THE", "a-b", "wind", "o'clock", "Éa", *map(str, range(40))]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [(i, prose(rng.randint(0, 60))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, " \n!?"), (303, prose(5000)), (None, prose(9)), *((i, "sea wind sea") for i in range(304, 350)),
              (5, texts[5][1])]
    items = [(0, None), (1, ""), (2, "nowhere"), (3, "sea wind"), (4, "SEA sea  été!"), *((i, prose(rng.randint(1, 12))) for i in range(5, 17))]
    df = documents(spark, texts)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items] + [(3, "a smaller text", 1)], "item_id long, text string, score int")
    found = {i: [] for i, _ in items}
    for row in ranked_search.search(ranked_search.build_index(df, block_documents=7), asked, 20, coordinates=16).orderBy("rank").collect():
        found[row.query_id].append((row.rank, row.doc_id, row.score))
    assert found == plain_ranking(texts, items, 20)
    empty = ranked_search.build_index(df.limit(0))
    assert ranked_search.search(empty, asked, 20).count() == 0
    assert ranked_search.search(empty, asked.limit(0), 20).count() == 0
