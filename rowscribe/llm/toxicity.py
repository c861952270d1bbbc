"""Scoring texts for toxicity with a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.batches import add_columns, slices
from rowscribe.llm.terms import distinct_terms

#: Buckets that terms are hashed to, and factors of each for its pairs with others.
BUCKETS, FACTORS = 1 << 18, 4


@dataclass
class Machine:
    """``bias``, a weight for each term and factors whose products weigh pairs of terms.

    A pair such as an insult and a group's name can so count for more than the
    two words add up to.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, bucket: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The score before squashing, and each row's sum of factors."""
        own = self.factors[bucket]
        sums = np.stack([np.bincount(row, own[:, k], rows) for k in range(FACTORS)], 1)
        pairs = (sums**2).sum(1) - np.bincount(row, (own**2).sum(1), rows)
        return self.bias + np.bincount(row, self.weights[bucket], rows) + pairs / 2, sums


def train(texts: list[np.ndarray], toxic: np.ndarray, passes: int = 10, batch: int = 128, seed: int = 3) -> Machine:
    """Fits a machine to the buckets of labelled texts by Adagrad on the log loss.

    Terms in fewer than five of the texts have no say, and weights that don't
    earn their keep go to 0, so that a long text isn't judged by its length.
    """
    rng = np.random.default_rng(seed)
    common = np.bincount(np.concatenate(texts), minlength=BUCKETS) >= min(5, len(texts))
    texts = [t[common[t]] for t in texts]
    rate = float(np.clip(toxic.mean(), 0.01, 0.99))
    factors = np.where(common[:, None], rng.normal(0, 0.01, (BUCKETS, FACTORS)), 0.0)
    net = Machine(float(np.log(rate / (1 - rate))), np.zeros(BUCKETS), factors)
    seen_w, seen_v = np.full(BUCKETS, 1e-3), np.full((BUCKETS, FACTORS), 1e-3)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            some = order[i : i + batch]
            row = np.repeat(np.arange(len(some)), [len(texts[j]) for j in some])
            bucket = np.concatenate([texts[j] for j in some])
            margin, sums = net.margins(row, bucket, len(some))
            off = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[some]) / len(some)
            net.bias -= 0.1 * off.sum()
            distinct, at = np.unique(bucket, return_inverse=True)
            slope = np.bincount(at, off[row], len(distinct))
            each = off[row, None] * (sums[row] - net.factors[bucket])
            turn = np.stack([np.bincount(at, each[:, k], len(distinct)) for k in range(FACTORS)], 1)
            turn += 1e-4 * net.factors[distinct]
            seen_w[distinct] += slope**2
            seen_v[distinct] += turn**2
            pace = 0.4 / np.sqrt(seen_w[distinct])
            moved = net.weights[distinct] - pace * slope
            net.weights[distinct] = np.sign(moved) * np.maximum(np.abs(moved) - 4e-4 * pace, 0)
            net.factors[distinct] -= 0.01 * turn / np.sqrt(seen_v[distinct])
    return net


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row, term = distinct_terms(texts, beginnings=(5, 7))
    return row, (term % np.uint64(BUCKETS)).astype(np.int64)


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Machine:
    """A machine for texts labelled 1 or 0; rows without a label or text are left out.

    ``labelled`` is collected, as numbers of terms, so it should be a sample of
    bounded size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, bucket = _buckets(batch.column("text"))
            own = np.split(bucket.astype(np.int32), np.searchsorted(row, np.arange(1, len(batch))))
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.int32())), batch.column("toxic")], ["terms", "toxic"])

    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("double").alias("toxic")).dropna()
    found = rows.mapInArrow(run, "terms array<int>, toxic double").toPandas()
    if found.empty:
        raise ValueError("no labelled text to learn toxicity from")
    return train([np.asarray(t, np.int64) for t in found.terms], found.toxic.to_numpy())


def score(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    Reads the whole text.  A null or empty one gets what is left without
    any term, the rate of toxic texts in training.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def rate(texts: pa.Array) -> list[pa.Array]:
        row, bucket = _buckets(texts)
        margin, _ = shared.value.margins(row, bucket, len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return [pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))]

    return add_columns(docs, text, {"score": "double", "predicted": "integer"}, rate)
