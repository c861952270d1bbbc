"""Cutting passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowscribe.llm.batches import give_back

#: Words of the shortest passage, and of the pieces that choose its reference block.
WINDOW, ANCHOR = 13, 5
#: Words that are compared with each other in one task before anything is sent.
BLOCK = 1_000_000
_STEP = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)

_PART = "part int, ids binary, rows binary, spans binary, starts binary, sizes binary, hashes binary"
_ARROW = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("ids", "rows", "spans", "starts", "sizes", "hashes"))])


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _rolling(sums: np.ndarray, back: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words, from running sums."""
    value = (sums[size:] - sums[:-size]) * back[: len(sums) - size]
    value ^= value >> np.uint64(32)
    value *= _MIX
    return value ^ value >> np.uint64(29)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of neighbours for which ``flags`` doesn't mark a new start."""
    starts = np.flatnonzero(flags)
    return starts, np.diff(np.append(starts, len(flags)))


def _pack(part, ids, rows, spans, starts, sizes, hashes=b"") -> dict:
    """One row of a block: document ids and row keys, runs of each, where runs start, their lengths, their hashes."""
    return {
        "part": int(part), "ids": ids.tobytes(), "rows": rows.tobytes(), "spans": spans.astype(np.uint32).tobytes(),
        "starts": starts.astype(np.uint32).tobytes(), "sizes": sizes.astype(np.uint32).tobytes(), "hashes": hashes,
    }


def _by_document(part: int, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: bytes = b"") -> dict:
    """As ``_pack``, from runs that lie document by document."""
    at, spans = _runs(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return _pack(part, ids[at], rows[at], spans, starts, sizes, hashes)


def _repeats(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window whether an earlier document has it."""
    order = np.lexsort((ids, hashes))
    same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    repeated = np.zeros(len(order), bool)
    repeated[order] = ids[order] > ids[order][first]
    return repeated


def _send(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ARROW)


def _compare_block(texts: list[tuple[int, int, bytes]], parts: int) -> Iterator[dict]:
    """Compares documents of one task with each other; what is left goes to the reference blocks.

    Of windows that several of the documents share, only those of the earliest
    document are sent, so a passage that many documents have arrives from one
    document of each task, as often as that one holds it.
    """
    digest = xxhash.xxh64_intdigest
    words = [np.fromiter(map(digest, text.split()), np.uint64) for _, _, text in texts]
    counts = np.array([len(w) for w in words])
    long = counts >= WINDOW
    if not long.any():
        return
    flat = np.concatenate([w for w in words if len(w) >= WINDOW])
    del words
    counts = counts[long]
    n = len(flat)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(flat * _powers(n, _STEP), dtype=np.uint64)])
    back = _powers(n, pow(_STEP, -1, 1 << 64))
    windows = _rolling(sums, back, WINDOW)
    anchors = _least(_rolling(sums, back, ANCHOR), WINDOW - ANCHOR + 1)
    own = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - (np.cumsum(counts) - counts)[own]
    inside = np.flatnonzero(place[: n - WINDOW + 1] + WINDOW <= counts[own[: n - WINDOW + 1]])
    windows, anchors, own, place = windows[inside], anchors[inside], own[inside], place[inside]
    ids = np.array([t[0] for t, ok in zip(texts, long, strict=True) if ok], np.int64)
    rows = np.array([t[1] for t, ok in zip(texts, long, strict=True) if ok], np.int64)
    repeated = _repeats(windows, ids[own])

    yield from _hits(own[repeated], place[repeated], ids, rows, parts)

    left = ~repeated
    windows, own, place = windows[left], own[left], place[left]
    block = (anchors[left] % np.uint64(parts)).astype(np.int32)
    at, sizes = _runs(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(own) != 0) | (np.diff(block) != 0)]))
    run_block = block[at]
    order = np.argsort(run_block, kind="stable")
    shift = np.repeat(at[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order])
    # seven bytes of each hash: the block a window is in tells as much as the eighth
    data = windows[np.arange(len(windows)) + shift].view(np.uint8).reshape(-1, 8)[:, :7]
    after = np.concatenate([[0], np.cumsum(sizes[order])])
    edges = np.searchsorted(run_block[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(edges)):
        a, b = edges[part], edges[part + 1]
        some = at[order[a:b]]
        yield _by_document(part, ids[own[some]], rows[own[some]], place[some], sizes[order[a:b]], data[after[a] : after[b]].tobytes())


def _hits(own: np.ndarray, place: np.ndarray, ids: np.ndarray, rows: np.ndarray, parts: int) -> Iterator[dict]:
    """Runs of repeated windows, packed by the part that their document is in."""
    if not len(own):
        return
    at, sizes = _runs(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(own) != 0)]))
    own, place = own[at], place[at]
    part = rows[own] % parts
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(edges)):
        some = order[edges[p] : edges[p + 1]]
        yield _by_document(p, ids[own[some]], rows[own[some]], place[some], sizes[some])


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """Document ids, row keys, starts and lengths of a packed row's runs."""
    spans = np.frombuffer(row["spans"], np.uint32)
    ids, rows = (np.repeat(np.frombuffer(row[c], np.int64), spans) for c in ("ids", "rows"))
    return ids, rows, np.frombuffer(row["starts"], np.uint32).astype(np.int64), np.frombuffer(row["sizes"], np.uint32)


def _compare_reference(table: pa.Table, parts: int) -> pa.Table:
    """Compares all documents' windows of one reference block with each other."""
    rows = table.to_pylist()
    out = [row for row in rows if not row["hashes"]]
    sent = [(row, *_unpack(row)) for row in rows if row["hashes"]]
    if sent:
        ids, keys, starts, sizes = (np.concatenate([s[i] for s in sent]) for i in range(1, 5))
        data = np.zeros((int(sizes.sum()), 8), np.uint8)
        data[:, :7] = np.frombuffer(b"".join(s[0]["hashes"] for s in sent), np.uint8).reshape(-1, 7)
        run = np.repeat(np.arange(len(sizes)), sizes)
        repeated = _repeats(data.view(np.uint64).ravel(), ids[run])
        place = (starts - (np.cumsum(sizes) - sizes))[run] + np.arange(len(run))
        out += _hits(run[repeated], place[repeated], ids, keys, parts)
    return pa.Table.from_pylist(out, _ARROW)


def _covered(size: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of a document's words lie in a repeated window."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes + WINDOW - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes passages of 13 or more words that a document with a smaller id has too.

    Adds ``n_words`` and ``n_removed``.  A text that loses words keeps the
    others joined by single spaces; any other text stays as it is.  Passages
    are judged on the texts as given, so a chain of copies keeps the first one.

    Every window of 13 words is hashed and goes to the block that the least of
    its five-word pieces chooses, so all its occurrences meet in one block.
    Windows that an earlier document has are joined to passages again, also
    where neighbours went to different blocks.  Rows with equal ids don't cut each other.  Rows without an id come
    after all others.  Null texts stay null and have no words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.lit((1 << 63) - 1)
    keyed = docs.drop("n_words", "n_removed")
    key = F.shiftrightunsigned(F.xxhash64(F.col(text), F.col(doc_id)), 1)
    words = keyed.select(F.coalesce(F.col(doc_id).cast("long"), last).alias("id"), key.alias("row"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i, row, value in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                held.append((i, row, value.encode()))
                size += len(held[-1][2])
                if size > 6 * BLOCK:
                    yield _send([*_compare_block(held, parts)])
                    held, size = [], 0
        if held:
            yield _send([*_compare_block(held, parts)])
        give_back()

    sent = words.where("text is not null").mapInArrow(scan, _PART)
    hits = sent.groupBy("part").applyInArrow(lambda table: _compare_reference(table, parts), _PART)

    names = keyed.columns
    schema = StructType([*keyed.schema]).add("n_words", "long").add("n_removed", "long")
    own = keyed.select(F.pmod(key, F.lit(parts)).cast("int").alias("__part"), key.alias("__row"), *(keyed[c] for c in names))
    at = names.index(text)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, starts, sizes = (np.zeros(0, np.int64),) * 3
        if len(right):
            found = [_unpack(row) for row in right.to_pylist()]
            keys, starts, sizes = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
            order = np.argsort(keys, kind="stable")
            keys, starts, sizes = keys[order], starts[order], sizes[order].astype(np.int64)
        rows = left.column(1).to_numpy()
        first, after = np.searchsorted(keys, rows), np.searchsorted(keys, rows, "right")
        texts, total, removed = left.column(at + 2).to_pylist(), [], []
        for i, value in enumerate(texts):
            words = value.encode().split() if value else []
            gone = 0
            if first[i] < after[i]:
                covered = _covered(len(words), starts[first[i] : after[i]], sizes[first[i] : after[i]])
                gone = int(covered.sum())
                texts[i] = b" ".join([w for w, c in zip(words, covered.tolist(), strict=True) if not c]).decode()
            total.append(len(words))
            removed.append(gone)
        columns = [left.column(i + 2) for i in range(len(names))]
        columns[at] = pa.array(texts, pa.string())
        return pa.Table.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    return own.groupBy("__part").cogroup(hits.groupBy("part")).applyInArrow(cut, schema)
