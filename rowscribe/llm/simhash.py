"""Near duplicates by SimHash fingerprints of a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.batches import add_columns
from rowscribe.llm.components import components, saved

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The bits of each byte value, the lowest first.
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)
#: First bit and length of the three parts of a fingerprint.
PARTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Each bit is the one that most shingle hashes have; ties give 0.

    Words are cut at ASCII white space, with A-Z lower-cased; a text of fewer
    words than a shingle is one shingle, and one without words gives 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]
    places = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The remainders of all 23-bit words' bytes, and for each remainder the nearby errors.

    Words divided by the generator polynomial of the binary Golay code leave
    one of 2,048 remainders.  Every word is within three bits of one codeword;
    if it takes all three, five more codewords are four bits away.
    """
    remainder = np.arange(1 << 12, dtype=np.int64)

    def divide(word: np.ndarray) -> np.ndarray:
        word = word.copy()
        for bit in range(22, 10, -1):
            word ^= np.where(word >> bit & 1, 0b101011100011 << (bit - 11), 0)
        return word

    high, low = divide(remainder << 11), np.arange(1 << 11)
    errors = np.full((1 << 11, 6), -1, np.int64)
    filled = np.zeros(1 << 11, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            at = int(high[error >> 11] ^ low[error & 2047])
            if weight < 4 or filled[at] and errors[at, 0].item().bit_count() == 3:
                errors[at, filled[at]] = error
                filled[at] += 1
    return high, errors


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Up to 18 keys for each fingerprint, -1 where there are fewer.

    Two fingerprints that differ in two bits at most have a key in common: of
    the three parts, taken round, some part is equal and the next differs in at
    most one bit.  A key is the first part as it is and, of the second, the
    number of a codeword close to it; words one bit apart share one.
    """
    high, errors = _golay()
    parts = [(fingerprints >> np.uint64(at)).astype(np.int64) & (1 << size) - 1 for at, size in PARTS]
    keys = []
    for i, exact in enumerate(parts):
        word = parts[(i + 1) % 3]
        near = errors[high[word >> 11] ^ word & 2047]
        number = (word[:, None] ^ near) >> 11
        keys.append(np.where(near >= 0, (exact[:, None] << 2 | i) << 12 | number, -1))
    return np.concatenate(keys, 1)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "simhash", shingle: int = 3) -> DataFrame:
    """Adds each text's 64-bit fingerprint as a long; a null text counts as empty."""

    def make(texts: pa.Array) -> list[pa.Array]:
        values = [fingerprint(t or "", shingle) for t in texts.to_pylist()]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    return add_columns(docs, text, {name: "long"}, make)


def linked(fingerprints: DataFrame) -> DataFrame:
    """(node, root) of the distinct fingerprints that are within two bits of another.

    Fingerprints that share a Golay key with a different one are candidates.
    Two words are within two bits of each other exactly if some word is within
    one bit of both, so candidates are verified by meeting at such words: at
    most 65 can meet at one, whatever the size of their group.
    """
    name = fingerprints.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys = golay_keys(values.view(np.uint64))
            row, column = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, column]), pa.array(values[row])], ["key", "node"])

    keyed = fingerprints.select(name).mapInArrow(run, "key long, node long")
    mixed = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    near = keyed.join(mixed.select("key"), "key", "left_semi").select("node").distinct()
    around = F.expr("concat(array(node), transform(sequence(0, 63), i -> node ^ shiftleft(1L, i)))")
    met = near.select("node", F.explode(around).alias("word")).groupBy("word").agg(F.collect_set("node").alias("nodes"))
    met = met.where(F.size("nodes") > 1)
    return components(met.select(F.array_min("nodes").alias("least"), F.explode("nodes").alias("node")))


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, simhash, component_id) for each document.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest id that can be reached by links.  Documents
    without words have fingerprint 0 and are linked like others.  Rows without
    an id are kept and don't name a group.
    """
    marked = saved(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "simhash", shingle).select("doc_id", "simhash"))
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    roots = saved(linked(distinct.select("simhash")))
    least = distinct.join(roots, F.col("simhash") == F.col("node")).groupBy("root").agg(F.min("first").alias("group_first"))
    grouped = roots.join(least, "root").select(F.col("node").alias("simhash"), "group_first")
    named = distinct.join(grouped, "simhash", "left").select("simhash", F.coalesce("group_first", "first").alias("component_id"))
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The documents without all but one of each group of near copies.

    The one with the smallest id stays; rows without an id all stay.
    """
    groups = group_copies(docs, doc_id, text, shingle)
    extra = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__extra")).distinct()
    return docs.join(extra, docs[doc_id] == F.col("__extra"), "left_anti")
