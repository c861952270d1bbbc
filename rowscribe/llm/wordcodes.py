"""Token ids of whole texts by a tokenizer file, each different word encoded once."""

from __future__ import annotations

import json
import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowscribe.llm.batches import utf8

# One process encodes on one core; Spark runs as many as there are cores.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: What a byte stands for: 0 control, 1 letter, 2 digit, 3 mark, 4 space, 5 part of a character beyond ASCII.
KIND = np.zeros(256, np.uint8)
KIND[33:127], KIND[48:58], KIND[65:91], KIND[97:123], KIND[32], KIND[128:] = 3, 2, 1, 1, 4, 5
#: First bytes of characters beyond ASCII among which there are spaces.
SPACED = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Units that the split pattern leaves in one piece.
PLAIN = r"\A(?: ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-/:-@\[-`{-~]+)|\n)\z"
#: The letters that byte-level vocabularies are written in: printable Latin-1 bytes as they are, the others from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: b for b in _SHOWN} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}
#: Each byte's letter in UTF-8: how many bytes it takes, one or two, and the first and last of them.
_CODED = [chr(_LETTERS[b]).encode() for b in range(256)]
WIDTH, FIRST, LAST = (np.array(column, np.uint8) for column in zip(*((len(c), c[0], c[-1]) for c in _CODED), strict=True))


def unit_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their tokens.

    A byte-level tokenizer splits texts by a pattern first: where letters,
    digits and marks meet, except after an apostrophe, before a single space
    between other characters, and on both sides of a single line feed.  Only
    places that are certain from a few bytes are found.  ``texts`` are the
    starts of the texts.
    """
    kind = KIND[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] & 0xDF) != 0x97]  # all but the signs for times and division
    kind[latin] = kind[latin + 1] = 1
    left, right = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (left != right) & (left > 0) & (right > 0) & (left < 4) & (right < 4)
    after_quote = np.flatnonzero(data[:-1] == 39) + 1
    cut[after_quote[kind[after_quote] == 1]] = False
    gap = np.flatnonzero((data == 32) | (data == 10))
    gap = gap[(gap > 2) & (gap < len(data) - 1)]
    before, after = kind[gap - 1], kind[gap + 1]
    alone = (before > 0) & (before != 4) & (after > 0) & (after != 4)
    odd = (before == 5) & (SPACED[data[gap - 2]] | SPACED[data[gap - 3]]) | SPACED[data[gap + 1]]
    gap = gap[alone & ~odd]
    cut[gap] = True
    cut[gap[data[gap] == 10] + 1] = True
    cut[texts] = True
    return np.flatnonzero(cut[:-1])


def in_letters(units: pa.Array) -> pa.Array:
    """The units with each of their bytes written as its letter."""
    data, ends = utf8(units)
    after = np.concatenate([[0], np.cumsum(WIDTH[data], dtype=np.int64)])
    out = np.empty(after[-1], np.uint8)
    out[after[:-1]] = FIRST[data]
    out[after[1:] - 1] = LAST[data]
    return pa.Array.from_buffers(pa.string(), len(units), [None, pa.py_buffer(after[ends].astype(np.int32)), pa.py_buffer(out)])


class WordCoder:
    """Encodes texts as the tokenizers library does, without special tokens.

    ``definition`` is the text of a tokenizer file.  Ids of some ``memory``
    units are remembered from one batch to the next.
    """

    def __init__(self, definition: str, memory: int = 600_000):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True  # their names in a text are ordinary text
        settings = json.loads(definition)
        splits = settings.get("pre_tokenizer") or {}
        self.by_words = (
            settings.get("normalizer") is None and splits.get("type") == "ByteLevel"
            and not splits.get("add_prefix_space") and splits.get("use_regex", True)
        )
        self.memory = memory
        #: Numbers of the units seen; the ids of unit n are ids[ends[n]:ends[n + 1]].
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these units one after the other, and where each unit's start, the end last."""
        sizes = np.diff(self.ends)[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        # each occurrence copies its unit's ids: a run that starts at the unit's place
        shift = (self.ends[numbers] - after[:-1]).astype(np.int32)
        return self.ids[np.arange(after[-1], dtype=np.int32) + np.repeat(shift, sizes)], after

    def _numbers(self, units: pa.Array) -> np.ndarray:
        """The number of each of these different units, after new ones have been encoded."""
        names = units.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        if len(self.known) > self.memory:  # only those in use stay
            used = np.flatnonzero(numbers >= 0)
            self.ids, self.ends = self._ids_of(numbers[used])
            numbers[used] = np.arange(len(used))
            self.known = dict(zip(names[used], range(len(used)), strict=True))
        new = np.flatnonzero(numbers < 0)
        plain = pc.match_substring_regex(units.take(pa.array(new)), PLAIN).to_numpy(zero_copy_only=False)
        other = new[~plain]
        new = np.concatenate([new[plain], other])
        tokenize, ids, ends = self.whole.model.tokenize, [], []
        for unit in in_letters(units.take(pa.array(new[: len(new) - len(other)]))).to_pylist():
            ids += [token.id for token in tokenize(unit)]
            ends.append(len(ids))
        for encoding in self.whole.encode_batch_fast(names[other].tolist(), add_special_tokens=False):
            ids += encoding.ids
            ends.append(len(ids))
        numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(names[new], numbers[new].tolist(), strict=True))
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.array(ends, np.int64)])
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts in it, the end last."""
        if not self.by_words:
            found = [e.ids for e in self.whole.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([0, *map(len, found)])
        data, rows = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64)
        starts = unit_starts(data, rows)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        units = pa.Array.from_buffers(pa.string(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        ids, after = self._ids_of(self._numbers(units.dictionary)[units.indices.to_numpy()])
        return ids, after[np.searchsorted(starts, rows)]
