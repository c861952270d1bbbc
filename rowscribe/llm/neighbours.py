"""Handing each document the one that follows it, without sorting all into one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_next(
    docs: DataFrame, doc_id: str, text: str, make: Callable[[list[str]], pa.RecordBatch], schema: str, size: int = 16 << 20
) -> DataFrame:
    """Rows that ``make`` computes from runs of documents in the order of their ids.

    ``make`` gets the texts of neighbouring documents, null ones as empty, and
    returns a row for each but the last, which only serves as the next one.
    ``schema`` names its columns; ``doc_id`` comes before them.  After the last
    document comes the first.  Rows without an id are first; rows with equal ids
    follow each other in the order of their compressed texts.

    Ids are cut into ranges that start at a document each.  That document also
    goes to the range before, so every range has all its neighbours.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(place.alias("place"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = 8 * parts  # several for each task, so that tasks get about as much
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges + 1)))
    least, quantiles = rows.agg(F.min("place"), F.percentile_approx("place", shares, 20 * ranges)).first()
    cuts = np.unique(np.array([least or 0, *(quantiles or ())], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            places = batch.column("place").to_numpy()
            part = np.searchsorted(cuts, places, "right") - 1
            packed = pa.array([press((t or "").encode()) for t in batch.column("text").to_pylist()], pa.binary())
            leads = np.flatnonzero(cuts[part] == places)
            every = np.concatenate([np.arange(len(places)), leads])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([part, (part[leads] - 1) % len(cuts)]).astype(np.int32)),
                    pa.array(np.arange(len(every)) >= len(places)),
                    pa.array(places[every]),
                    batch.column("id").take(pa.array(every)),
                    packed.take(pa.array(every)),
                ],
                ["part", "lead", "place", "id", "packed"],
            )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        texts, ids, held, last = [], [], 0, None

        def done() -> pa.RecordBatch:
            made = make(texts)
            return pa.RecordBatch.from_arrays([pa.array(ids[:-1], pa.int64()), *made.columns], ["doc_id", *made.schema.names])

        for batch in batches:
            for part, lead, i, packed in zip(*(batch.column(c).to_pylist() for c in ("part", "lead", "id", "packed")), strict=True):
                if lead and part == last:
                    continue  # another document with the id that starts the next range
                texts.append(unpack(packed).decode())
                ids.append(i)
                held += len(texts[-1])
                if lead or held > size:
                    if len(texts) > 1:
                        yield done()
                    texts, ids, held = ([], [], 0) if lead else (texts[-1:], ids[-1:], len(texts[-1]))
                last = part if lead else None

    dealt = rows.mapInArrow(deal, "part int, lead boolean, place long, id long, packed binary")
    sorted_rows = dealt.repartition(parts, "part").sortWithinPartitions("part", "lead", "place", "packed")
    return sorted_rows.mapInArrow(pair, f"doc_id long, {schema}")
