"""Prepares a corpus of documents for language-model training.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.llm import languages, mixture, passages, simhash, tokens

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any readable text and labels the others with the language they are found to have."""
    found = languages.identify(docs, languages.fit(docs)).where(F.col("lang_pred") != languages.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one(docs).select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document with nothing left goes."""
    cut = passages.cut_repeats(docs).where("n_words > n_removed or n_removed = 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some of them twice, so that sources come near their target sizes."""
    return mixture.repeated(mixture.mix(docs, mixture.words("text"))).select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids that a model is trained on."""
    return tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("repeated passages", without_repeats),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    own = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{own}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
