"""Drawing documents that resemble a target, by importance resampling over hashed word runs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.batches import add_columns, slices, utf8
from rowscribe.llm.positioncrc import crc32
from rowscribe.plans.ordering import with_rank

#: A-Z as a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bytes of words: digits, letters and everything beyond ASCII.
WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Text that is hashed at once, in bytes.
PIECE = 2 << 20


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of each run of up to ``longest`` words, rows in order, and each text's number of words.

    A run's bucket comes from the CRC-32 of its words, joined by single spaces.
    """
    data, rows = utf8(texts)
    data = LOWER[data]
    inside = np.concatenate([[False], WORD[data], [False]])
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    split = rows[1:-1][inside[rows[1:-1]] & inside[rows[1:-1] + 1]]  # words that meet where two texts do
    start[split] = end[split] = True
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    row = np.searchsorted(rows, starts, "right") - 1
    if longest > 1:
        # every word followed by one space, so that runs are spans too
        sizes = ends - starts + 1
        at = np.cumsum(sizes)
        place = np.arange(at[-1] if len(at) else 0) + np.repeat(starts - (at - sizes), sizes)
        data = np.append(data, 32)[place]
        data[at - 1] = 32
        starts, ends = at - sizes, at - 1
    found = []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        found.append((row[whole], crc32(data, starts[whole], ends[whole + n - 1]) % buckets))
    every, bucket = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(every, kind="stable") if longest > 1 else slice(None)
    return every[order], bucket[order], np.bincount(row, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all the texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", PIECE):
            total += np.bincount(features(batch.column(0), longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus: thousandths of the logarithm, rounded down."""
    size = len(corpus)
    s, t, every, wanted = corpus.tolist(), target.tolist(), int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((b + 1) * every / ((a + 1) * wanted))) for a, b in zip(s, t, strict=True)])


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score, rank) of each document.

    ``weight`` is the mean gain of a document's features, rounded down, and 0
    without any.  ``score`` adds Gumbel noise that depends on the id and the
    ``seed`` alone, so the highest scores are a draw without replacement in
    proportion to the weights.  Of the documents with ``least_words`` words or
    more, ``percent`` in a hundred are drawn, rounded down, and ranked 1, 2, 3...; ``rank`` is
    null for others.  Ties go to the smaller id.  A null text has no words; a
    null id is hashed as an empty one and comes last among ties.  An empty
    target gives all features much the same gain.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        held = pa.table({"text": texts}).to_batches()
        parts = []
        for batch in slices(iter(held), "text", PIECE):
            row, bucket, words = features(batch.column(0), longest, buckets)
            ends = np.searchsorted(row, np.arange(len(words) + 1))
            total = np.concatenate([[0], np.cumsum(gain[bucket])])[ends]
            count = np.diff(ends)
            parts.append((count, words, np.diff(total) // np.maximum(count, 1)))
        return [pa.array(np.concatenate(part), pa.int64()) for part in zip(*parts, strict=True)]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("n_words"))
    weighed = add_columns(rows, "n_words", {"n_features": "long", "n_words": "long", "weight": "long"}, weigh)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    fit = F.col("n_words") >= least_words
    scored = weighed.withColumn("score", F.col("weight") + noise)
    ranked = with_rank(scored, [fit.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = F.floor(ranked.agg(F.count_if(fit) * F.lit(percent)).scalar() / 100)
    return ranked.select(
        "doc_id", "n_features", "n_words", "weight", "score", F.when(fit & (F.col("rank") <= drawn), F.col("rank")).alias("rank")
    )
