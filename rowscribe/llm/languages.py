"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.batches import add_columns, held

#: Bytes of a window, bytes that each filter sees, filters of each width.
WINDOW, WIDTHS, FILTERS = 128, (2, 3, 4), 8
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: A-Z read as a-z; all else as it is.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Network:
    """Filters of several widths over windows of bytes, their maxima, a softmax.

    ``filters[w][j, b]`` is what byte ``b`` at place ``j`` adds to the filters
    of width ``w``.
    """

    languages: list[str]
    filters: dict[int, np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each window, every filter's largest value and where it is."""
        best, place = [], []
        for width, table in self.filters.items():
            size = windows.shape[1] - width + 1
            value = table[0][windows[:, :size]]
            for j in range(1, width):
                value += table[j][windows[:, j : j + size]]
            best.append(value.max(1))
            place.append(value.argmax(1))
        return np.concatenate(best, 1) + self.shift, np.concatenate(place, 1)

    def maxima(self, windows: np.ndarray) -> np.ndarray:
        """As ``pooled`` without places; two bytes are looked up at a time."""
        best = []
        for width, table in self.filters.items():
            size = windows.shape[1] - width + 1
            pairs = self._pairs[width]
            both = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
            value = pairs[0].take(both[:, :size], axis=0)
            if width == 3:
                value += table[2].take(windows[:, 2 : 2 + size], axis=0)
            elif width == 4:
                value += pairs[1].take(both[:, 2 : 2 + size], axis=0)
            best.append(value.max(1))
        return np.concatenate(best, 1) + self.shift

    def prepare(self) -> Network:
        join = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        self._pairs = {w: [join(t[j], t[j + 1]) for j in range(0, w - 1, 2)] for w, t in self.filters.items()}
        return self

    def chances(self, hidden: np.ndarray) -> np.ndarray:
        z = np.maximum(hidden, 0) @ self.weights + self.bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled with spaces, and each text's number of windows."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join([t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist(), strict=True)])
    return _LOWER[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW), counts


def train(texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 256, seed: int = 7) -> Network:
    """Fits a network to labelled texts by Adam on the log loss of single windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, counts = windows_of(texts)
    wanted = np.repeat([languages.index(x) for x in labels], counts)
    n = len(WIDTHS) * FILTERS
    net = Network(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS},
        np.zeros(n, "f4"),
        rng.normal(0, 0.2, (n, len(languages))).astype("f4"),
        np.zeros(len(languages), "f4"),
    )
    values = [*net.filters.values(), net.shift, net.weights, net.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    by_language = [np.flatnonzero(wanted == i) for i in range(len(languages))]
    for step in range(1, steps + 1):
        # as many windows of each language, so that a rare one counts as much
        rows = np.concatenate([rng.choice(own, batch // len(languages) + 1) for own in by_language])
        x, y = windows[rows], wanted[rows]
        hidden, place = net.pooled(x)
        off = net.chances(hidden)
        off[np.arange(len(y)), y] -= 1
        off /= len(y)
        back = (off @ net.weights.T) * (hidden > 0)
        slopes = []
        for i, (width, table) in enumerate(net.filters.items()):
            slope, own = np.zeros_like(table), slice(i * FILTERS, (i + 1) * FILTERS)
            for j in range(width):
                seen = np.take_along_axis(x, place[:, own] + j, 1)
                np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, own])
            slopes.append(slope)
        slopes += [back.sum(0), np.maximum(hidden, 0).T @ off, off.sum(0)]
        for v, g, m, s in zip(values, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def excerpt(text: str, pieces: int = 10, size: int = 400) -> F.Column:
    """A long text's pieces from beginning to end, evenly apart; a shorter text whole."""
    step = (F.length(text) - size) / (pieces - 1)
    start = lambda i: (i * step).cast("int") + 1
    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(F.col(text), start(i), F.lit(size)))
    return F.when(F.length(text) <= pieces * size, F.col(text)).otherwise(F.array_join(parts, " "))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4000) -> Network:
    """A network for the languages that label the texts.

    Learns from at most ``sample`` different texts, those with the smallest
    hashes, and of a long text from 4,000 characters taken all over it; the
    network has a few thousand parameters, so more would not change it.  Rows
    without a text or a label are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = rows.select(F.xxhash64(text).alias("hash"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    chosen = rows.select("hash", "lang").distinct().orderBy("hash", "lang").limit(sample)
    rows = rows.join(F.broadcast(chosen), ["hash", "lang"]).select("hash", "lang", excerpt("text").alias("text"))
    rows = rows.groupBy("hash", "lang").agg(F.min("text").alias("text")).orderBy("hash", "lang").collect()
    if not rows:
        raise ValueError("no labelled text to learn languages from")
    return train([r.text.encode() for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``: the language of each text and how sure that is.

    Every window of the whole text counts alike.  A text without any letter,
    or null, is ``und`` with score 0.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(net), uuid.uuid4().hex

    def predict(column: pa.Array) -> list[pa.Array]:
        net = held(name, lambda: shared.value.prepare())
        texts = column.fill_null("").to_pylist()
        windows, counts = windows_of([t.encode() for t in texts])
        chances = np.concatenate([net.chances(net.maxima(windows[i : i + 512])) for i in range(0, len(windows), 512)])
        mean = np.add.reduceat(chances, np.cumsum(counts) - counts) / counts[:, None]
        readable = [bool(_LETTER.search(t)) for t in texts]
        best = mean.argmax(1)
        names = [net.languages[b] if ok else UNKNOWN for b, ok in zip(best, readable, strict=True)]
        return [pa.array(names), pa.array(np.where(readable, mean.max(1), 0.0).astype("f8"))]

    return add_columns(docs, text, {"lang_pred": "string", "score": "double"}, predict)
