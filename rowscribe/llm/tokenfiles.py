"""Token ids of a corpus in compact files.

A folder of token files holds two tables.  ``counts`` has the number of times
that each id occurs; coding and decoding take it as their one table of
frequencies.  ``runs`` has the ids themselves: part files in name order, and
their rows from first to last, hold the documents in ascending order of their
ids.  A row is a run of whole documents, entropy-coded by a range asymmetric
numeral system in blocks that don't depend on each other:

    part, start, n  the file's number, the ids before this run in the file, the ids of the run
    doc_ids, sizes  the run's documents and how many ids each has
    words           the code of all blocks, 32-bit words
    ends            for each block, where its words end: the place to start decoding the next
    states          for each block, the coder's final states, one per lane
    sums            for each block, the CRC-32 of its ids

A block interleaves ``LANES`` coders, and all blocks of a run are coded and
decoded at once, as one row of a numpy array each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowscribe.llm.batches import add_columns, held
from rowscribe.llm.wordcodes import WordCoder
from rowscribe.plans.ordering import range_partitions, shared_scratch
from rowscribe.sinks.text import _delete_own as delete_own

#: Coders of a block, and the ids that each of them takes at most.
LANES, STEPS = 32, 256
#: Ids of a run, about; a longer document makes a longer run.
RUN = 1 << 19
#: A state is at least this and below 2**63; it gives off 32 bits at a time.
LEAST = np.uint64(1 << 31)
RUNS = (
    "part int, start long, n long, doc_ids array<long>, sizes array<long>, "
    "words binary, ends binary, states binary, sums binary"
)


class Frequencies:
    """Shares of each id in a whole of ``2**bits``, by how often it occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = np.asarray(ids, np.int64)[order], np.asarray(counts, float)[order]
        self.bits = max(16, len(counts).bit_length() + 4)
        whole = 1 << self.bits
        # one for each id, the rest by counts; what rounding leaves goes to the most frequent id
        share = 1 + np.floor(counts / max(counts.sum(), 1) * (whole - len(counts))).astype(np.int64)
        self.common = 0
        if len(share):
            self.common = int(share.argmax())
            share[self.common] += whole - share.sum()
        self.share = share.astype(np.uint64)
        self.before = (np.cumsum(share) - share).astype(np.uint64)
        self.at = np.repeat(np.arange(len(share), dtype=np.int32), share)
        #: Where each id stands among ``ids``; a table of the vocabulary's size.
        self.place = np.zeros(self.ids.max(initial=-1) + 1, np.int32)
        self.place[self.ids] = np.arange(len(share))

    def encode(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        """The code of a run of ids: words, ends, states and sums."""
        blocks = max(1, -(-len(ids) // (LANES * STEPS)))
        steps = -(-len(ids) // (LANES * blocks))
        symbols = np.full(blocks * steps * LANES, self.common, np.int64)
        symbols[: len(ids)] = self.place[ids]
        symbols = symbols.reshape(blocks, steps, LANES)
        state = np.full((blocks, LANES), LEAST)
        words, given = np.zeros(symbols.shape, np.uint32), np.zeros(symbols.shape, bool)
        bits, room = np.uint64(self.bits), np.uint64(63 - self.bits)
        for step in range(steps - 1, -1, -1):
            share = self.share[symbols[:, step]]
            given[:, step] = full = state >= share << room
            words[:, step] = state.astype(np.uint32)
            state = np.where(full, state >> np.uint64(32), state)
            times = state // share
            state = (times << bits) + (state - times * share) + self.before[symbols[:, step]]
        block = np.split(ids.astype("<u4"), np.arange(1, blocks) * steps * LANES)
        return {
            "words": words[given].astype("<u4"),
            "ends": given.sum((1, 2)).cumsum().astype("<i8"),
            "states": state.astype("<u8"),
            "sums": np.array([zlib.crc32(b.tobytes()) for b in block], "<u4"),
        }

    def decode(self, size: int, words: bytes, ends: bytes, states: bytes, sums: bytes) -> np.ndarray:
        """The ids of a run of that many; raises ValueError where a block was damaged."""
        words, ends = np.frombuffer(words + bytes(4), "<u4"), np.frombuffer(ends, "<i8")
        state = np.frombuffer(states, "<u8").reshape(-1, LANES)
        blocks = len(state)
        steps = -(-size // (LANES * blocks))
        symbols = np.zeros((blocks, steps, LANES), np.int32)
        place = np.concatenate([[0], ends[:-1]])
        bits, rest = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        for step in range(steps):
            slot = state & rest
            symbols[:, step] = found = self.at[slot]
            state = self.share[found] * (state >> bits) + slot - self.before[found]
            low = state < LEAST
            taken = low.cumsum(1)
            word = words[np.minimum(place[:, None] + taken - 1, len(words) - 1)]
            state = np.where(low, state << np.uint64(32) | word, state)
            place = place + taken[:, -1]
        ids = self.ids[symbols.ravel()[:size]].astype("<u4")
        for k, total in enumerate(np.frombuffer(sums, "<u4")):
            if zlib.crc32(ids[k * steps * LANES : (k + 1) * steps * LANES].tobytes()) != total:
                raise ValueError(f"block {k} of a run of token ids is damaged")
        return ids


def _shared_frequencies(spark: SparkSession, path: str):
    """The table of a folder, at most one row for each id of the vocabulary, for all executors."""
    rows = spark.read.parquet(f"{path}/counts").toPandas()
    return spark.sparkContext.broadcast(Frequencies(rows["id"].to_numpy(), rows["n"].to_numpy()))


def encode(
    docs: DataFrame, tokenizer: str, end: int | None = 2, width: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, ids): each document's token ids, ``end`` after them, as little-endian integers of ``width`` bytes.

    Two bytes are enough for vocabularies of up to 65,536 tokens and move half
    as much to the files; an id that doesn't fit fails the job.

    ``tokenizer`` is the path of a tokenizer file on the machine that plans
    the query.  A null text counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def coded(texts: pa.Array) -> list[pa.Array]:
        ids, ends = held(definition.value, lambda: WordCoder(definition.value)).encode(texts)
        if end is not None:
            ids, ends = np.insert(ids, ends[1:], end), ends + np.arange(len(ends))
        if ids.max(initial=0) >> 8 * width:
            raise ValueError(f"token id {ids.max()} takes more than {width} bytes")
        places = pa.py_buffer((width * ends).astype(np.int32))
        return [pa.Array.from_buffers(pa.binary(), len(texts), [None, places, pa.py_buffer(ids.astype(f"<u{width}"))])]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("ids"))
    return add_columns(rows, "ids", {"ids": "binary"}, coded)


def write(docs: DataFrame, path: str, width: int = 4) -> str:
    """Writes rows of (doc_id, ids), as ``encode`` gives them in that width, to a new folder; returns ``path``.

    Documents without an id come first; rows with equal ids are in the order
    of a hash of their token ids.  Each range of documents is sorted and coded
    by a task of its own and becomes a file.
    """
    spark = docs.sparkSession
    parts, kind = range_partitions(spark), f"<u{width}"
    kept = shared_scratch(spark, "tokens")
    docs.select("doc_id", "ids").write.option("compression", "zstd").parquet(kept)
    docs = spark.read.parquet(kept)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = docs.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{path}/counts")
    table = _shared_frequencies(spark, path)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for part, rows in _runs(batches, RUN * width):
            ids = np.frombuffer(b"".join([own for _, own in rows]), kind)
            coded = {name: [value.tobytes()] for name, value in table.value.encode(ids).items()}
            own = {"doc_ids": [[i for i, _ in rows]], "sizes": [[len(own) // width for _, own in rows]]}
            yield pa.RecordBatch.from_pydict({"part": [part], "start": [start], "n": [len(ids)], **own, **coded}, to_arrow_schema(schema))
            start += len(ids)

    schema = StructType.fromDDL(RUNS)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")]
    placed = docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    runs = placed.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(code, schema)
    runs.write.option("compression", "none").parquet(f"{path}/runs")
    delete_own(spark, kept)
    return path


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, list[tuple[int | None, bytes]]]]:
    """A task's documents in runs of about ``size`` bytes of ids."""
    rows, held = [], 0
    for batch in batches:
        for part, doc_id, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            rows.append((doc_id, ids))
            held += len(ids)
            if held >= size:
                yield part, rows
                rows, held = [], 0
    if rows:
        yield part, rows


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in a folder of token files.

    ``start`` is the number of ids of all documents before it, and ``ids`` are
    little-endian 32-bit integers, for ``np.frombuffer(ids, "<u4")``.  A block
    whose checksum is wrong fails the job.
    """
    table = _shared_frequencies(spark, path)
    runs = spark.read.schema(RUNS).parquet(f"{path}/runs")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = table.value.decode(row["n"], *(row[name] for name in ("words", "ends", "states", "sums")))
                ends = np.cumsum([0, *row["sizes"]])
                places = pa.py_buffer((4 * ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends) - 1, row["part"], np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, places, pa.py_buffer(ids)]),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    # one row for each file
    files = runs.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    documents = runs.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    documents = documents.join(F.broadcast(files.select("part", before.alias("before"))), "part")
    return documents.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
