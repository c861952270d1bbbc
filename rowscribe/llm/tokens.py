"""Byte-level BPE: texts to token ids and back.

The merges are compiled into a transducer that reads one byte at a time.  Its
underlying automaton guesses where tokens end; a guess survives only while each
token may stand next to the one before it, so exactly one reading of any byte
string is left, the one that merging by rank gives.  States of the transducer
are sets of guesses, made on first use, and a token is emitted as soon as all
guesses agree on it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rowscribe.llm.batches import add_columns, held

#: Texts are cut by this pattern before merging; no token crosses a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class Transducer:
    """Maps byte strings to token ids.

    ``memory`` bounds the states that are remembered; when it is full they are
    forgotten and made again as they are needed.
    """

    def __init__(self, tokens: list[bytes], memory: int = 300_000):
        self.tokens, self.memory = tokens, memory
        ids = {token: i for i, token in enumerate(tokens)}
        self.halves: list[tuple[int, int]] = [(i, i) for i in range(len(tokens))]
        self.merged: dict[tuple[int, int], int] = {}
        self.tree: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        for i, token in enumerate(tokens):
            if len(token) > 1:
                self.halves[i] = pair = self._last_merge(token, i, ids)
                self.merged[pair] = i
            node = 0
            for byte in token:
                if byte not in self.tree[node]:
                    self.tree[node][byte] = len(self.tree)
                    self.tree.append({})
                    self.token_at.append(-1)
                node = self.tree[node][byte]
            self.token_at[node] = i
        self.adjacent: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        #: A state is its transitions by byte, and under -1 the ids still to emit if the text ends.
        self.start: dict = {-1: ()}
        self.guesses: dict[int, tuple] = {id(self.start): ((-1, 0, ()),)}
        self.states: dict[tuple, dict] = {self.guesses[id(self.start)]: self.start}

    @staticmethod
    def _last_merge(token: bytes, rank: int, ids: dict[bytes, int]) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [(ids.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best, i = min(found)
            if best >= rank:
                raise ValueError(f"no merges lead to token {token!r}")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return ids[parts[0]], ids[parts[1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves these two tokens apart.

        Undoes the merges inside both, latest first.  The tokens would have
        been joined if two parts that met at the border have a merge that comes
        before the merges which took them further apart.
        """
        known = self.adjacent.get((left, right))
        if known is None:
            a, b, before = left, right, len(self.tokens)
            known = True
            while known:
                if self.merged.get((a, b), before) < before:
                    known = False
                elif len(self.tokens[a]) == len(self.tokens[b]) == 1:
                    break
                elif a > b or len(self.tokens[b]) == 1:
                    before, a = a, self.halves[a][1]
                else:
                    # of equal merges the left one is made first
                    before, b = b + 1, self.halves[b][0]
            if len(self.adjacent) > 8 * self.memory:
                self.adjacent.clear()
            self.adjacent[left, right] = known
        return known

    def _step(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        """The state that a byte leads to, and the ids that are certain by then."""
        after = []
        for last, node, waiting in self.guesses[id(state)]:
            child = self.tree[node].get(byte)
            if child is None:
                continue
            if self.tree[child]:
                after.append((last, child, waiting))
            token = self.token_at[child]
            if token >= 0 and (last < 0 or self.may_follow(last, token)):
                after.append((token, 0, (*waiting, token)))
        certain, shortest = 0, min(len(g[2]) for g in after)
        first = after[0][2]
        while certain < shortest and all(g[2][certain] == first[certain] for g in after):
            certain += 1
        key = tuple(sorted((last, node, waiting[certain:]) for last, node, waiting in after))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = {-1: next(waiting for _, node, waiting in key if node == 0)}
            self.guesses[id(target)] = key
        state[byte] = step = (target, first[:certain])
        return step

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        state, out = self.start, []
        for byte in data:
            step = state.get(byte) or self._step(state, byte)
            state = step[0]
            if step[1]:
                out += step[1]
        out += state[-1]
        if len(self.states) > self.memory:
            self._forget()
        return tuple(out)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text.

        A text is first cut before each single space that stands between other
        characters.  The split pattern always cuts there too, so these units
        can be read by themselves, and each once however often it occurs.
        """
        out: list = [None] * len(texts)
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE).to_numpy(zero_copy_only=False)
        for rows, cut in ((np.flatnonzero(~loose), _cut_plain), (np.flatnonzero(loose), _cut_loose)):
            if len(rows):
                units = cut(texts.take(pa.array(rows)))
                for row, ids in zip(rows, self._encode_units(units), strict=True):
                    out[row] = ids
        return out

    def _encode_units(self, units: pa.ListArray) -> list[np.ndarray]:
        ends = units.offsets.to_numpy()
        found = units.flatten().dictionary_encode()
        first = units.flatten().take(pa.array(ends[:-1])).dictionary_encode()
        codes = found.indices.to_numpy().copy()
        codes[ends[:-1]] = first.indices.to_numpy() + len(found.dictionary)
        ids = []
        for distinct, space in ((found.dictionary, " "), (first.dictionary, "")):
            order = pc.sort_indices(distinct)  # neighbours pass through the same states
            own = [()] * len(order)
            for i, unit in zip(order.to_pylist(), distinct.take(order).to_pylist(), strict=True):
                pieces = [space + unit] if unit.isalpha() else _split().findall(space + unit)
                own[i] = [t for piece in pieces for t in self.encode_bytes(piece.encode())]
            ids += own
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        after = np.concatenate([[0], np.cumsum(sizes[codes])])
        # each occurrence copies its unit's ids: a run that starts at the unit's place in flat
        shift = (np.cumsum(sizes) - sizes)[codes] - after[:-1]
        every = flat[np.arange(after[-1], dtype=np.int32) + np.repeat(shift.astype(np.int32), sizes[codes])]
        return [every[a:b] for a, b in zip(after[ends[:-1]], after[ends[1:]], strict=True)]


#: A space at either end of a text, or beside other white space.
_LOOSE_SPACE = r"^ | $| [\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}] "


def _cut_plain(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts, " ")


def _cut_loose(texts: pa.Array) -> pa.ListArray:
    return pa.array([re.split(r"(?<=\S) (?=\S)", text) for text in texts.to_pylist()], pa.list_(pa.string()))


class Utf8Stream:
    """Turns byte chunks into text as they come, holding back unfinished characters.

    The state is the code point so far, the continuation bytes it still needs
    and the lowest value that may come next.  Bytes that can't belong to a
    character become U+FFFD.
    """

    def __init__(self) -> None:
        self.point = self.missing = 0
        self.low, self.high = 0x80, 0xBF

    def feed(self, data: bytes) -> str:
        if not self.missing:
            if data.isascii():
                return data.decode("ascii")
            try:
                return data.decode("utf-8")
            except UnicodeDecodeError:
                pass
        out = []
        for byte in data:
            if self.missing:
                if self.low <= byte <= self.high:
                    self.point, self.missing = self.point << 6 | byte & 0x3F, self.missing - 1
                    self.low, self.high = 0x80, 0xBF
                    if not self.missing:
                        out.append(chr(self.point))
                    continue
                out.append("�")
                self.missing, self.low, self.high = 0, 0x80, 0xBF
            if byte < 0x80:
                out.append(chr(byte))
            elif 0xC2 <= byte <= 0xDF:
                self.point, self.missing = byte & 0x1F, 1
            elif 0xE0 <= byte <= 0xEF:
                self.point, self.missing = byte & 0x0F, 2
                self.low, self.high = (0xA0 if byte == 0xE0 else 0x80), (0x9F if byte == 0xED else 0xBF)
            elif 0xF0 <= byte <= 0xF4:
                self.point, self.missing = byte & 0x07, 3
                self.low, self.high = (0x90 if byte == 0xF0 else 0x80), (0x8F if byte == 0xF4 else 0xBF)
            else:
                out.append("�")
        return "".join(out)

    def end(self) -> str:
        """What an unfinished character at the end leaves."""
        unfinished, self.missing = self.missing, 0
        self.low, self.high = 0x80, 0xBF
        return "�" if unfinished else ""


def decode_stream(tokens: list[bytes], ids: Iterable[int], chunk: int = 4096) -> Iterator[str]:
    """The text of token ids, piece by piece."""
    stream, ids = Utf8Stream(), list(ids)
    for i in range(0, len(ids), chunk):
        yield stream.feed(b"".join([tokens[t] for t in ids[i : i + chunk]]))
    yield stream.end()


@lru_cache(1)
def _split() -> regex.Pattern:
    return regex.compile(SPLIT)


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds each text's token ids as an array; a null text has none.

    ``ranks`` is the path of a rank file on the machine that plans the query.
    A column already named ``ids`` is replaced.
    """

    def coded(coder: Transducer, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(coder.encode(texts), pa.list_(pa.int32()))]

    return _mapped(docs, ranks, text, {ids: "array<int>"}, coded)


def decode(docs: DataFrame, ranks: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that token ids stand for; null ids give an empty one."""

    def read(coder: Transducer, rows: pa.Array) -> list[pa.Array]:
        return [pa.array(["".join(decode_stream(coder.tokens, row or [])) for row in rows.to_pylist()], pa.string())]

    return _mapped(docs, ranks, ids, {text: "string"}, read)


def round_trip(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and the digests ``ids_sha256`` and ``decoded_sha256``.

    Encodes each text, decodes the ids again and keeps digests of both: of the
    ids as little-endian unsigned 32-bit integers and of the decoded UTF-8
    bytes.  A null text counts as empty.
    """

    def digests(coder: Transducer, texts: pa.Array) -> list[pa.Array]:
        rows = []
        for ids in coder.encode(texts):
            decoded = hashlib.sha256()
            for part in decode_stream(coder.tokens, ids.tolist()):
                decoded.update(part.encode())
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), decoded.hexdigest()))
        return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return _mapped(docs, ranks, text, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, digests)


def _mapped(docs: DataFrame, ranks: str, source: str, columns: dict[str, str], each) -> DataFrame:
    """``docs`` with new columns that the transducer computes from one column."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks)))

    def run(column: pa.Array) -> list[pa.Array]:
        if pa.types.is_string(column.type):
            column = column.fill_null("")
        return each(held(tokens.value, lambda: Transducer(list(tokens.value))), column)

    return add_columns(docs, source, columns, run)
