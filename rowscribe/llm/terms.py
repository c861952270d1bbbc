"""Distinct terms of texts, as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def distinct_terms(
    texts: pa.Array, gap: str = r"[^\p{L}]+", beginnings: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and term hashes of each text's distinct lower-cased terms, sorted by both.

    ``gap`` matches what stands between terms.  ``beginnings`` adds the first so
    many letters of longer terms, as terms of their own.
    """
    lists = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), gap)
    codes = lists.flatten().dictionary_encode()
    known = codes.dictionary.to_pylist()
    digest = xxhash.xxh64_intdigest
    hashes = [np.array([digest(t) if t else 0 for t in known], np.uint64)]
    hashes += [np.array([digest(t[:n] + "-") if len(t) > n else 0 for t in known], np.uint64) for n in beginnings]
    every = np.unique(np.concatenate(hashes))
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    at = codes.indices.to_numpy()
    if beginnings:
        row, at = np.divmod(np.unique(row * max(len(known), 1) + at), max(len(known), 1))
    pairs = np.unique(np.concatenate([row * len(every) + np.searchsorted(every, h)[at] for h in hashes]))
    row, term = np.divmod(pairs, max(len(every), 1))
    term = every[term]
    return row[term != 0], term[term != 0]
