"""Finding licence statements by the places of their rarest words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence statement: ``phrase`` must be there, ``before`` and ``after`` usually are."""

    label: str
    phrase: str
    before: str = ""
    after: str = ""


#: Statements that every scan looks for.
BASE = (
    Template("cc-by", "cc by", "licensed under"),
    Template("gpl", "general public license", "licensed under the gnu", "version"),
    Template("reserved", "all rights reserved"),
)
TEMPLATES = (
    Template("apache", "apache license", "licensed under the", "version 2 0"),
    Template("mit", "mit license", "under the"),
    Template("mit", "permission is hereby granted free of charge"),
    Template("bsd", "bsd license", "under the"),
    Template("bsd", "redistribution and use in source and binary forms"),
    Template("mpl", "mozilla public license", "under the", "version"),
    Template("lgpl", "lesser general public license", "under the gnu", "version"),
    Template("agpl", "affero general public license", "under the gnu", "version"),
    Template("isc", "isc license", "under the"),
    Template("creative-commons", "creative commons attribution", "under the"),
    Template("public-domain", "released into the public domain"),
)


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _words(text: str) -> Column:
    parts = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), GAP)
    return F.filter(parts, lambda word: word != "")


def document_frequency(docs: DataFrame, text: str, words: list[str]) -> dict[str, int]:
    """In how many documents each of the words is."""
    held = docs.select(F.explode(F.array_intersect(_words(text), _strings(words))).alias("word"))
    return {row.word: row["count"] for row in held.groupBy("word").count().collect()}


def scan(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Adds ``n_words``, ``found`` and ``score`` to each document.

    ``found`` lists all places of licence phrases as (label, start, share) in
    the order of the templates, ``BASE`` first: the phrase's first word, from 0,
    and the share of the whole statement that stands around it.  ``score`` is
    the largest share, 0 without any.

    Each phrase is looked up by the one of its words that is in the fewest
    documents.  Where that word is, the others must stand at their distances
    from it.  A null text has no words.
    """
    templates = (*BASE, *templates)
    frequency = document_frequency(docs, text, sorted({w for t in templates for w in t.phrase.split()}))
    rarest = [min(range(len(p)), key=lambda i, p=p: (frequency.get(p[i], 0), i)) for p in (t.phrase.split() for t in templates)]
    anchors = sorted({t.phrase.split()[i] for t, i in zip(templates, rarest, strict=True)})

    rows = docs.drop("n_words", "found", "score").withColumn("__words", _words(text))
    words = F.col("__words")
    placed = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x.w.isin(anchors))
    rows = rows.withColumn("__places", F.when(F.arrays_overlap(words, _strings(anchors)), placed))

    def places(template: Template, anchor: int) -> Column:
        phrase, before = template.phrase.split(), template.before.split()
        whole = [*before, *phrase, *template.after.split()]

        def stands(x: Column) -> Column:
            others = [F.get(words, x.i + (j - anchor)) == w for j, w in enumerate(phrase) if j != anchor]
            return reduce(lambda a, b: a & F.coalesce(b, F.lit(False)), others, x.w == phrase[anchor])

        def place(x: Column) -> Column:
            start = x.i - anchor
            near = [F.coalesce((F.get(words, start + (j - len(before))) == w).cast("int"), F.lit(0)) for j, w in enumerate(whole)]
            share = reduce(lambda a, b: a + b, near) / float(len(whole))
            return F.struct(F.lit(template.label).alias("label"), start.cast("long").alias("start"), share.alias("share"))

        return F.transform(F.filter("__places", stands), place)

    found = F.concat(*(places(t, i) for t, i in zip(templates, rarest, strict=True)))
    none = F.array().cast("array<struct<label:string,start:bigint,share:double>>")
    rows = rows.withColumn("found", F.coalesce(F.when(F.size("__places") > 0, found), none))
    rows = rows.withColumn("n_words", F.size("__words").cast("long")).drop("__words", "__places")
    return rows.withColumn("score", F.coalesce(F.array_max(F.transform("found", lambda x: x.share)), F.lit(0.0)))
