"""Whitening and importance resampling against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from rowscribe.llm import resampling, whitening
from rowscribe.llm.positioncrc import crc32


def test_cross_products_are_exact():
    rng = np.random.default_rng(4)
    for most in (2, 900, 1 << 50):
        rows = rng.integers(-most, most, (77, 5))
        wanted = np.triu(rows.astype(object).T @ rows.astype(object))
        assert (whitening.cross_products(rows) == wanted).all()
    assert (whitening.cross_products(np.full((3, 2), 7)) == [[147, 147], [0, 147]]).all()


def test_whitened_vectors(spark):
    """Invented vectors: correlated, some repeated, some unusable."""
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    rows = list(enumerate(good + good[:40])) + [(None, good[0])]
    rows += [(900, None), (901, []), (902, [float("nan")] * 20), (903, [None] * 20), (904, [1.0]), (905, [float("inf")] * 20), (906, [1e300] * 20)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, x string").repartition(3)
    found = whitening.whiten(df).toPandas()
    assert len(found) == 341 * 16 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    total = x.sum(0)
    cov = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    for component, own in found[found.vec_id < 300].groupby("component"):
        own = own.sort_values("vec_id")
        wanted = (x - total / 300) @ axes[:, -component] / values[-component] ** 0.5
        assert own.whitened.to_numpy() * np.sign(own.whitened.iloc[0] * wanted[0]) == pytest.approx(wanted, abs=1e-8)
        assert own.explained.iloc[0] == pytest.approx(values[-component] / values.sum())
        assert [int(d) for d in own.deviation] == ((300 * x - total) ** 2).sum(1).tolist()


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_crc_of_spans_of_any_length():
    rng = np.random.default_rng(6)
    data = rng.integers(0, 256, 9000, np.uint8)
    starts = rng.integers(0, 4000, 400)
    ends = starts + np.concatenate([np.arange(1, 201), rng.integers(1, 5000, 200)])
    assert crc32(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, longest):
    rng = random.Random(7)
    prose = lambda pool, n: " ".join(rng.choice(pool) for _ in range(n))
    common, wanted = ["Salt", "wool,", "iron-fish", "42", "É"], ["proof", "lemma", "x" * 300]
    rows = [(i, prose(common + wanted * (i % 3), rng.randrange(60))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, rows[5][1]), (302, rows[5][1]), (None, rows[7][1])]
    target = [(i, prose(wanted, 30)) for i in range(9)] + [(9, None)]

    def buckets(text: str | None) -> list[int]:
        own = words(text)
        runs = [" ".join(own[i : i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)]
        return [zlib.crc32(r.encode()) % 500 for r in runs]

    s, t = (Counter(b for _, text in table for b in buckets(text)) for table in (rows, target))
    ratio = lambda b: Fraction((t[b] + 1) * (s.total() + 500), (s[b] + 1) * (t.total() + 500))
    gain = {b: math.floor(1000 * math.log(ratio(b))) for b in range(500)}
    expected, drawable = Counter(), []
    for doc_id, text in rows:
        own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id, len(own), len(words(text)), weight, score] += 1
        drawable += [(-score, math.inf if doc_id is None else doc_id)] * (len(words(text)) >= 20)
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, rank int").repartition(4)
    found = resampling.resample(docs, spark.createDataFrame(target, "item_id long, text string"), longest=longest, buckets=500).collect()
    assert Counter(tuple(r[:5]) for r in found) == expected
    drawn = sorted((r.rank, -r.score, math.inf if r.doc_id is None else r.doc_id) for r in found if r.rank)
    assert [d[1:] for d in drawn] == sorted(drawable)[: len(drawable) // 10] and [d[0] for d in drawn] == list(range(1, len(drawn) + 1))


def test_resampling_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(empty, some).count() == 0
    assert [r.rank for r in resampling.resample(some, empty, least_words=1, percent=100).collect()] == [1]
