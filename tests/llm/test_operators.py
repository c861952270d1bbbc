"""Each operator on small invented rows, against plain Python or a brute-force version."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from rowscribe.llm import imatch, languages, licences, mixture, neighbours, passages, simhash, tokens, toxicity, vectors, wrappers
from rowscribe.llm.components import components

WORDS = "the river runs past old mills and quiet towns where people trade salt wool iron fish bread wine cloth tools".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented documents: nulls, empty and long texts, repeated rows and ids, copies and shared passages."""
    shared = prose(99, 20)
    rows = [(i, prose(i, 60)) for i in range(12)]
    rows += [(20, f"{prose(20, 15)} {shared} {prose(21, 5)}"), (21, f"{shared}\n{prose(22, 15)}"), (22, shared), (22, shared)]
    rows += [(30, prose(0, 60)), (31, prose(1, 60) + " end"), (22, prose(3, 40)), (None, prose(0, 60)), (None, None)]
    rows += [(40, None), (41, ""), (42, " \t\n "), (43, "one"), (44, prose(5, 4000)), (45, "Ünïcode 日本語 😀  's 12½")]
    return [(i, t, None, f"s{k % 3}" if k % 7 else None, len(t or "")) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_the_public_encoder(spark, docs, texts):
    known = {t: i for i, t in enumerate(tokens.read_ranks(ranks()))}
    public = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=known, special_tokens={})
    rows = tokens.decode(tokens.encode(docs, ranks()), ranks()).select("text", "token_ids", "decoded").collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == public.encode_ordinary(text or "") and decoded == (text or "")


def test_utf8_stream_over_any_cut():
    data = "aé日😀z".encode() + b"\xff\xe6\x97a\xed\xa0\x80\xf0\x9f"
    for cut in range(len(data)):
        stream = tokens.Utf8Stream()
        assert stream.feed(data[:cut]) + stream.feed(data[cut:]) + stream.end() == data.decode("utf-8", "replace")


def test_licences_at_all_places(spark):
    rows = [(1, "Licensed under CC-BY 4.0. All  rights\nreserved; all rights reserved"), (2, "GNU General Public License, version 3"), (3, None), (4, "cc x by all rights")]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(x.label, x.start) for x in found[1].found] == [("cc-by", 2), ("reserved", 6), ("reserved", 9)]
    assert [x.label for x in found[2].found] == ["gpl"] and 0.5 < found[2].score < 1
    assert [found[i].n_words for i in (1, 2, 3, 4)] == [12, 6, 0, 5]
    assert found[3].found == found[4].found == [] and found[4].score == 0


def test_toxicity_learns_a_pair_of_words(spark):
    """Invented words: either alone is harmless, both together aren't."""
    rows = [(i, f"{prose(i, 20)} {'mud' if i & 1 else ''} {'folk' if i & 2 else ''}", int(i & 3 == 3)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(labelled, toxicity.fit(labelled.where("doc_id < 900"))).where("doc_id >= 900").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.95
    odd = toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), toxicity.fit(labelled)).collect()
    assert all(0 <= r.score <= 1 for r in odd)


@pytest.mark.parametrize("size", [3, 10, 16])
def test_near_vectors_match_brute_force(spark, size):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, size))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base[:30] + rng.normal(size=(30, size)) * 0.25, base[:5], base[:3] * 2]))]
    rows += [(200, None), (201, [0.0] * size), (202, [float("nan")] * size), (203, [None] * size), (204, [])]
    unit = np.array([v for _, v in rows[:98]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(98, dtype=bool)
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    root = np.arange(98)
    for _ in range(98):
        root = np.array([min(root[i], *root[near[i]], 98) for i in range(98)])
    assert [found[i].n_links for i in range(98)] == near.sum(1).tolist()
    assert [found[i].component_id for i in range(98)] == root.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(200, 205))


def test_pages_lose_what_surrounds_the_article(spark):
    """Invented pages of one host, with null, empty and cut ones."""
    page = "<body><div class='top'>Site &amp; name</div><nav>Menu</nav><div><h1>{0} title</h1><p>{0}  &lt;text&gt;<p>more<b>bold</b></div><div class='comments'>Nice!</div><script>'</p>'</script></body>"
    rows = [(i, f"https://a.example/{i}", page.format(f"own{i}")) for i in range(4)]
    rows += [(8, "https://a.example/8", None), (9, None, ""), (10, "x", "<p>cut &am")]
    found = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"own{i} title own{i} <text> morebold" for i in range(4)]
    assert found[8] == found[9] == "" and found[10] == "cut &am"


def test_articles_keep_what_stands_beside_their_largest_part(spark):
    """Invented pages: a headline and a closing line around one long part."""
    page = "<body><div>Site name</div><article><h1>Title {0}</h1><div><ul><li>{1}</ul></div><p>End {0}</article></body>"
    rows = [(i, f"https://b.example/{i}", page.format(i, prose(i, 60))) for i in range(3)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} {prose(i, 60)} End {i}" for i in range(3)}


def test_fingerprints_tell_edited_texts_from_others(spark, docs):
    terms = imatch.lexicon(docs, band=(0.0, 1.0))
    long = [prose(i, 60) for i in range(12)]
    edited = [a[: len(a) * 3 // 4] + b[: len(a) // 4] for a, b in zip(long, long[1:] + long[:1], strict=True)]
    own, other = (imatch.fingerprints(pa.array(t), terms) for t in (long, edited))
    assert (own == imatch.fingerprints(pa.array(long), terms)).all()
    assert imatch.likeness(own, other).mean() > 3 * imatch.likeness(own, np.roll(own, 1, 0)).mean()


def test_every_document_meets_the_next_one(spark, docs, texts):
    pair = lambda held: pa.RecordBatch.from_pydict({"own": held[:-1], "next": held[1:]})
    found = neighbours.with_next(docs, "doc_id", "text", pair, "own string, next string").collect()
    assert Counter((r.doc_id, r.own) for r in found) == Counter((t[0], t[1] or "") for t in texts)
    assert Counter(r.next for r in found) == Counter(t[1] or "" for t in texts)
    ids = {t[1]: t[0] for t in texts if t[0] is not None and t[0] < 12}
    assert all(ids[r.next] == r.doc_id + 1 for r in found if r.doc_id is not None and r.doc_id < 11)


def test_languages_of_whole_texts(spark):
    """Two invented languages that differ in their endings."""
    rows = [(" ".join(w + ("en" if i % 2 else "ou") for w in prose(i, 30).split()), "xa" if i % 2 else "xb") for i in range(200)]
    rows = [(t.translate(str.maketrans("", "", "0123456789")), lang) for t, lang in rows]
    labelled = spark.createDataFrame([*rows[:150], (None, "xa"), ("", None)], "text string, lang string")
    held = spark.createDataFrame([*rows[150:], (None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    found = languages.identify(held, languages.fit(labelled)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(r.score == 0 for r in found if r.lang == "und") and {r.lang_pred for r in found if r.lang == "und"} == {"und"}


def test_languages_are_learned_from_different_texts_and_all_their_parts(spark, monkeypatch):
    """Invented texts: many copies of one, and a long one that ends unlike it begins."""
    seen = {}
    monkeypatch.setattr(languages, "train", lambda texts, labels: seen.update(zip(texts, labels, strict=True)))
    long = "a" * 9000 + "z" * 1000
    rows = [(t, "xa") for t in ["copy"] * 50 + [f"own {i}" for i in range(8)]] + [(long, "xb")]
    languages.fit(spark.createDataFrame(rows, "text string, lang string"), sample=10)
    assert len(seen) == 10 and {b"copy", b"own 7"} < set(seen)
    assert [t.count(b"z") for t, lang in seen.items() if lang == "xb"] == [400]


def test_mixture_meets_its_targets(spark):
    rows = [(i, source, 5 + i % 11) for i in range(3000) for source in ["b", "a", None][: 1 + (i % 3 == 0) + (i % 10 == 0)]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = mixture.mix(docs, docs.words).toPandas()
    groups = {g[0]: g[1] for g in [(k if isinstance(k, str) else None, v) for k, v in mixed.groupby("source", dropna=False)]}
    sizes = {s: int(g["size"].sum()) for s, g in groups.items()}
    target, open_sources, left = {}, {"a": 3.0, "b": 1.0, None: 2.0}, 1.5 * sum(sizes.values())
    while full := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * sizes[s]]:
        for s in full:
            target[s] = 2 * sizes[s]
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    target |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    for source, group in groups.items():
        assert group.target.iloc[0] == pytest.approx(target[source])
        assert (group.copies * group["size"]).sum() == pytest.approx(target[source], rel=0.02)
        assert group.copies.max() <= 2
    assert mixture.repeated(mixture.mix(docs, docs.words)).count() == mixed.copies.sum()
    assert mixture.mix(docs.limit(0), docs.words).count() == 0


def test_near_copies_match_brute_force(spark, docs, texts):
    def bits(text: str) -> int:
        words = text.encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t[1] or "") for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    least = {r: min((t[0] for t, q in zip(texts, root, strict=True) if q == r and t[0] is not None), default=None) for r in root}
    found = simhash.group_copies(docs).collect()
    assert Counter((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in found) == Counter(
        (t[0], p, least[r]) for t, p, r in zip(texts, prints, root, strict=True)
    )


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 3000, np.uint64)
    b = a ^ np.uint64(1) << rng.integers(0, 64, 3000, np.uint64) ^ np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)
    assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(simhash.golay_keys(a), simhash.golay_keys(b), strict=True))


def test_repeated_passages_match_brute_force(spark, docs, texts):
    first: dict = {}
    order = lambda t: 1 << 62 if t[0] is None else t[0]
    for t in texts:
        words = (t[1] or "").split()
        for i in range(len(words) - 12):
            first[tuple(words[i : i + 13])] = min(first.get(tuple(words[i : i + 13]), 1 << 62), order(t))
    wanted = Counter()
    for t in texts:
        words = (t[1] or "").split()
        starts = [i for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < order(t)]
        gone = {j for i in starts for j in range(i, i + 13)}
        wanted[t[0], " ".join(w for j, w in enumerate(words) if j not in gone), len(gone)] += 1
    found = passages.cut_repeats(docs).collect()
    assert Counter((r.doc_id, " ".join((r.text or "").split()), r.n_removed) for r in found) == wanted
    assert sum(r.n_removed > 0 for r in found) >= 5


def test_passages_repeated_within_a_document(spark):
    """Invented texts: a passage that an earlier document has stands twice in a later one, and in two rows of one id."""
    shared = prose(99, 20)
    late = [(2, f"{shared} then {shared} end"), (3, f"a {prose(98, 20)} b {prose(98, 20)}"), (4, f"c {shared}"), (4, f"d {shared}")]
    rows = spark.createDataFrame([(1, shared), *late], "doc_id long, text string")
    found = passages.cut_repeats(rows.repartitionByRange(4, "doc_id"))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, shared), (2, "then end"), late[1], (4, "c"), (4, "d")]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pipeline_corrects_wrong_languages(spark, monkeypatch):
    """Invented texts in two languages; one has the other's label."""
    ending = {"xa": "en", "xb": "ou"}
    text = lambda i, lang: " ".join(w.rstrip("0123456789") + ending[lang] for w in prose(i, 30).split())
    known = ["xa", "xb"] * 60
    net = languages.train([text(i, lang).encode() for i, lang in enumerate(known)], known)
    monkeypatch.setattr(languages, "fit", lambda docs: net)
    rows = [(500, text(500, "xa"), "xb", "s", 1), (501, "12 !", "xa", "s", 1)]
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert found[500] == "xa" and 501 not in found


def test_pipeline_runs_its_stages(spark, docs, tmp_path):
    rows = docs.collect() + [(500 + i, f"Das ist ein Satz {prose(i, 30)}", "de", "s1", 1) for i in range(5)]
    labelled = spark.createDataFrame([(r[0], r[1], r[2] or "en", r[3], r[4]) for r in rows], SCHEMA)
    labelled.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    digest = {hashlib.sha256(r.text.encode()).hexdigest() for r in out}
    assert out and all(r.token_ids for r in out) and len(digest) <= len(rows) and not any(r.doc_id in (40, 41, 42, 30) for r in out)
