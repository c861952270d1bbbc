"""Ready-made jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.jobs.common import output_dir
from rowscribe.llm import (
    imatch, languages, licences, mixture, neighbours, passages, resampling, simhash, tokenfiles, tokens, toxicity, vectors,
    whitening, wrappers,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def part(doc_id: str, parts: int) -> F.Column:
    """Deals ids to folds by the CRC-32 of their digits."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; digests of its token ids and of the decoded text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokens.round_trip(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document, with the places of the most common ones."""
    found = licences.scan(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.array(*{t.label: F.lit(t.label) for t in licences.BASE}.values())
    found = found.withColumn("base", F.filter("found", lambda x: F.array_contains(base, x.label)))
    names = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda x: x.label))), ",")
    starts = F.transform("base", lambda x: x.start)
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names("base").alias("base_labels"), names("found").alias("labels"), "score",
    )


def toxic_documents(spark: SparkSession, folder: str, sample: int = 8000) -> DataFrame:
    """Toxicity of every document, learned from at most ``sample`` of the labelled ones in four of five folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where("doc_id is not null and toxic is not null")
    known = labels.where(part("doc_id", 5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    machine = toxicity.fit(docs.join(F.broadcast(known), "doc_id"))
    scored = toxicity.score(docs, machine)
    held_out = F.coalesce(part("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors that point nearly the same way."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell a document whose second half was replaced from another document."""
    docs = table(spark, folder, "documents")
    lexicon = spark.sparkContext.broadcast(imatch.lexicon(docs))

    def compare(texts: list[str]) -> pa.RecordBatch:
        pairs = list(zip(texts, texts[1:], strict=False))
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in pairs]
        own = imatch.fingerprints(pa.array(texts, pa.string()), lexicon.value)
        other = imatch.fingerprints(pa.array(edited, pa.string()), lexicon.value)
        columns = {
            "n_chars": np.array([len(a) for a, _ in pairs], np.int64),
            "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
            "fingerprint": imatch.to_text(own[:-1]),
            "edited_fingerprint": imatch.to_text(other),
            "near_edited": imatch.likeness(own[:-1], other),
            "near_next": imatch.likeness(own[:-1], own[1:]),
        }
        return pa.RecordBatch.from_pydict(columns)

    schema = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return neighbours.with_next(docs, "doc_id", "text", compare, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(part("doc_id", 4) == 2, F.lit(False))
    net = languages.fit(docs.where(~held_out))
    found = languages.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), net)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixture.words("text").alias("size"))
    mixed = mixture.mix(docs, F.col("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    groups = simhash.group_copies(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document shares with earlier ones, and a digest of the rest."""
    cut = passages.cut_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compact token files, 2 after each, and reads them back: places, sizes and checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = tokenfiles.encode(table(spark, folder, "documents"), tokenizer, width=2)
    path = tokenfiles.write(ids, output_dir(spark, "tokens"), width=2)
    return tokenfiles.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the sixteen principal components, in standard deviations."""
    whitened = whitening.whiten(table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like those of the benchmark."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
