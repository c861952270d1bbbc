"""I-Match fingerprints: hashes of the telling terms of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.batches import add_columns, slices
from rowscribe.llm.terms import distinct_terms

#: Share of the documents that a term of the lexicon is in, at least and at most.
BAND = (0.002, 0.2)
#: Of how many terms each hash keeps one.  Large subsets only agree for the
#: same wording, small ones still do after heavy edits.
RATES = (1, 8, *(32,) * 4, *(64,) * 8, *(128,) * 10, *(256,) * 8)
GAP = r"[^\p{L}\p{N}]+"
_MIX = np.uint64(0xD6E8FEB86659FD93)


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose inverse document frequency is in the band.

    Counts terms in all documents.  As each term is in at least ``band[0]`` of
    them, there are at most ``1 / band[0]`` times as many as an average document
    has, however many documents there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, counts = np.unique(distinct_terms(batch.column("text"), GAP)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int32))], ["term", "n"])

    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    total = texts.count()
    counts = texts.mapInArrow(run, "term long, n int").groupBy("term").agg(F.sum("n").alias("n"))
    held = counts.where(F.col("n").between(max(band[0] * total, 2), max(band[1] * total, 2))).select("term").toPandas()
    return np.sort(held.term.to_numpy(np.int64).view(np.uint64))


def _scramble(terms: np.ndarray, seed: int) -> np.ndarray:
    value = (terms + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * _MIX
    value ^= value >> np.uint64(32)
    value *= _MIX
    return value ^ value >> np.uint64(29)


def fingerprints(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row of 32-bit hashes for each text, one for each lexicon subset; 0 for no term.

    Texts with fewer than five terms of the lexicon are told by all their terms.
    """
    row, term = distinct_terms(texts, GAP)
    known = terms[np.minimum(np.searchsorted(terms, term), len(terms) - 1)] == term if len(terms) else np.zeros(len(term), bool)
    few = np.bincount(row[known], minlength=len(texts)) < 5
    use = known | few[row]
    row, term = row[use], term[use]
    out = np.zeros((len(texts), len(RATES)), np.uint32)
    for k, rate in enumerate(RATES):
        drawn = _scramble(term, k + 1)
        held = drawn % np.uint64(rate) == 0
        at, own = row[held], drawn[held] // np.uint64(rate)
        # terms are sorted and distinct, so equal sets have equal sums
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
        sums = np.add.reduceat(_scramble(own, 99), starts) if len(at) else np.zeros(0, np.uint64)
        out[at[starts], k] = np.maximum(sums >> np.uint64(32), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal hashes among those that either text has; 1 for two texts without terms."""
    either = ((a != 0) | (b != 0)).sum(1)
    return np.where(either > 0, ((a == b) & (a != 0)).sum(1) / np.maximum(either, 1), 1.0)


def to_text(prints: np.ndarray) -> list[str]:
    """Eight hex digits for each hash."""
    data, size = prints.astype(">u4").tobytes().hex(), 8 * prints.shape[1]
    return [data[i : i + size] for i in range(0, len(data), size)]


def fingerprint(docs: DataFrame, terms: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``fingerprint``; equal texts have equal ones, a null text that of an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    make = lambda texts: [pa.array(to_text(fingerprints(texts, shared.value)))]
    return add_columns(docs, text, {"fingerprint": "string"}, make)
