"""Token files against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import glob
import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowscribe.llm import tokenfiles
from rowscribe.llm.wordcodes import WordCoder

SCHEMA = "doc_id long, text string, ids long, start long, part string"
#: Characters between which the split pattern has its rules.
ODD = "aZst09 .,'\n\t\r\v\x1c\x85\xa0 　é×÷日😀½²“<|endoftext|>"


def path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts() -> list[str | None]:
    rng = random.Random(3)
    short = ["".join(rng.choice(ODD) for _ in range(rng.randrange(30))) for _ in range(400)]
    long = " ".join(f"{rng.choice(['salt', 'wool', 'Fähre'])}{rng.randrange(99)}" for _ in range(30_000))
    return [None, "", " ", "don't 'still", long, "same", "same", *short]


def whole(names: list[str | None], file: str) -> list[list[int]]:
    known = Tokenizer.from_file(path(file))
    known.encode_special_tokens = True
    return [known.encode(t or "", add_special_tokens=False).ids for t in names]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(file):
    with open(path(file), encoding="utf-8") as definition:
        coder = WordCoder(definition.read(), memory=200)
    rows = texts()
    for some in (rows, rows[:5], rows[:1]):
        ids, ends = coder.encode(pa.array(some, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == whole(some, file)
    sliced = pa.array(rows, pa.string()).slice(3, 9)
    assert coder.encode(sliced)[0].tolist() == [i for own in whole(rows[3:12], file) for i in own]


def test_words_in_use_are_encoded_once_though_memory_is_full():
    with open(path(), encoding="utf-8") as definition:
        coder = WordCoder(definition.read(), memory=3)
    rows = pa.array(["salt and wool and some more words", "wool again"])
    ids, _ = coder.encode(rows)
    seen, known = [], coder.whole
    coder.whole = SimpleNamespace(
        model=SimpleNamespace(tokenize=lambda unit: seen.append(unit) or known.model.tokenize(unit)),
        encode_batch_fast=known.encode_batch_fast,
    )
    assert coder.encode(rows)[0].tolist() == ids.tolist() and seen == []
    coder.encode(pa.array(["wool is new"]))
    assert seen == ["Ġis", "Ġnew"]


@pytest.mark.parametrize("width", [2, 4])
def test_files_give_back_every_document_in_order(spark, out_dir, width):
    """Ids are out of order, two rows share one and one has none."""
    ids = [*range(400, 0, -1), 7, None, *range(500, 505)]
    rows = list(zip(ids, texts(), strict=True))
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], SCHEMA).repartition(5)
    folder = tokenfiles.write(tokenfiles.encode(docs, path(), width=width), f"{out_dir}/tokens", width)
    found = sorted(tokenfiles.read(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    held = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert held == sorted((str(i), [*own, 2]) for i, own in zip(ids, whole([t for _, t in rows], "byte_bpe_50k.json"), strict=True))
    assert sum(map(os.path.getsize, glob.glob(f"{folder}/runs/part-*"))) < 2.5 * sum(r.n_tokens for r in found)


def test_files_of_no_documents(spark, out_dir):
    folder = tokenfiles.write(tokenfiles.encode(spark.createDataFrame([], SCHEMA), path()), f"{out_dir}/tokens")
    assert tokenfiles.read(spark, folder).count() == 0


def test_documents_without_any_id(spark, out_dir):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    folder = tokenfiles.write(tokenfiles.encode(docs, path(), end=None), f"{out_dir}/tokens")
    assert [tuple(r) for r in tokenfiles.read(spark, folder).orderBy("doc_id").collect()] == [(1, 0, 0, b""), (2, 0, 0, b"")]


@pytest.mark.parametrize("size", [0, 1, 33, 8192, 8193, 100_000])
def test_blocks_of_any_size(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 50_000
    seen, counts = np.unique(np.append(ids, 9), return_counts=True)
    table = tokenfiles.Frequencies(seen, counts)
    coded = {k: v.tobytes() for k, v in table.encode(ids).items()}
    assert (table.decode(size, **coded) == ids).all()


def test_damage_is_found():
    ids = np.random.default_rng(1).integers(0, 300, 20_000)
    table = tokenfiles.Frequencies(np.arange(300), np.ones(300))
    coded = {k: bytearray(v.tobytes()) for k, v in table.encode(ids).items()}
    coded["words"][5000] ^= 1
    with pytest.raises(ValueError, match="block 0"):
        table.decode(len(ids), **{k: bytes(v) for k, v in coded.items()})
