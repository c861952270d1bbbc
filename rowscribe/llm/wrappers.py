"""Main text of web pages, found by comparing pages of the same host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.components import saved

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end the text before them; white space elsewhere is the text's own.
BLOCK = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead"
    " title tr ul".split()
)
#: Blocks that hold text rather than other blocks.
LEAF = frozenset("br dd dt figcaption h1 h2 h3 h4 h5 h6 hr li option p pre summary td th title tr".split())
#: Elements that never hold a page's main text.
OTHER = frozenset("aside button dialog embed footer form head iframe nav noscript object script select style svg template textarea title".split())
#: Words of classes, ids and roles that mark the same.
MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer form header masthead menu modal nav navbar navigation newsletter notice popup promo related replies respond share"
    " sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_WORDS = re.compile(r"[a-z]+")
#: Tags, comments and scripts; one that never ends reaches to the page's end.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)|<[^>]*+"


class Node:
    __slots__ = ("tag", "kind", "other", "parts", "varying")

    def __init__(self, tag: str, kind: str, other: bool):
        self.tag, self.kind, self.other, self.parts, self.varying = tag, kind, other, [], 0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def text(self) -> str:
        return "".join(p for p in self.parts if isinstance(p, str)).strip()


class Tree(HTMLParser):
    """The elements of a page; tolerates missing and crossed end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK and tag != "br":
            self._end({"p"} | ({tag} if tag in LEAF else set()), BLOCK - LEAF)
        kind = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        other = tag in OTHER or bool(kind) and not MARKS.isdisjoint(_WORDS.findall(kind)) and tag not in ("html", "body", "article", "main")
        node = Node(tag, kind, other)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset() if tag in BLOCK else BLOCK - {"br"})

    def _end(self, tags: set[str], within: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def match(a: Node, b: Node) -> int:
    """Simple tree matching: adds to each node of ``a`` how much text under it differs from ``b``.

    Roots are alike; children are aligned in order so that most of them meet
    one of their kind.  Text that meets the same text belongs to the template.
    Returns the characters of ``a`` that vary.
    """
    own = a.text()
    varying = 0 if own == b.text() else len(own)
    left, right = a.children(), b.children()
    kinds = [(n.tag, n.kind) for n in left], [(n.tag, n.kind) for n in right]
    start = 0
    while start < min(len(left), len(right)) and kinds[0][start] == kinds[1][start]:
        start += 1
    pairs = {i: i for i in range(start)}
    rest = range(start, len(left)), range(start, len(right))
    if rest[0] and rest[1]:
        best = [[0] * (len(rest[1]) + 1) for _ in range(len(rest[0]) + 1)]
        for i in reversed(range(len(rest[0]))):
            for j in reversed(range(len(rest[1]))):
                same = kinds[0][start + i] == kinds[1][start + j]
                best[i][j] = best[i + 1][j + 1] + 1 if same else max(best[i + 1][j], best[i][j + 1])
        i = j = 0
        while i < len(rest[0]) and j < len(rest[1]):
            if kinds[0][start + i] == kinds[1][start + j]:
                pairs[start + i] = start + j
                i, j = i + 1, j + 1
            elif best[i + 1][j] >= best[i][j + 1]:
                i += 1
            else:
                j += 1
    for i, child in enumerate(left):
        if not child.other:
            varying += match(child, right[pairs[i]]) if i in pairs else everything(child)
    a.varying += varying
    return varying


def everything(a: Node) -> int:
    """As ``match`` for a part without a counterpart: all its text varies."""
    varying = len(a.text()) + sum(everything(c) for c in a.children() if not c.other)
    a.varying += varying
    return varying


def content(root: Node) -> Node:
    """The slot that holds the page's own text: the innermost container with all that varies."""
    node = root
    while True:
        inner = max((c for c in node.children() if not c.other and c.tag not in LEAF), key=lambda c: c.varying, default=None)
        if inner is None or inner.tag not in BLOCK or inner.varying < max(node.varying, 1):
            return node
        node = inner


def text_of(slot: Node) -> str:
    """The slot's blocks in page order, joined by single spaces, without what never is main text."""
    out: list[str] = []
    todo: list = [slot]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.other or part is slot:
            edge = [" "] if part.tag in BLOCK else []
            todo += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(out).split())


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", peers: int = 3) -> DataFrame:
    """(page_id, url, text) for every page.

    Each page is aligned with up to ``peers`` reference pages of its host, two
    of which have different text if any pages of the host do.  What it shares
    with all of them is the host's template; the innermost part that holds all
    that varies is the main text and is returned whole, also where it quotes
    another page.  Menus, adverts, forms, comments and the like are left out by
    their elements and class names.  A page that differs from none of its
    references counts as varying throughout.

    Null pages give an empty text; pages without a url form a host of their own.
    A large host is dealt to many tasks, each with the same reference pages.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/]+://([^/?#]*)", 1))
    rows = pages.select(host.alias("host"), F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()

    ranked = rows.where("html is not null").select("host", "html", F.xxhash64(F.regexp_replace("html", _MARKUP, "")).alias("rank"))
    picks = [F.min_by("html", "rank"), F.max_by("html", "rank"), *(F.min_by("html", F.xxhash64("rank", F.lit(i))) for i in range(2, peers))]
    hosts = saved(ranked.groupBy("host").agg(F.count("*").alias("n"), F.array_distinct(F.array(*picks)).alias("peers")).where("n > 1"))
    # at most eight shares for each task, so few hosts have several
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(100, (hosts.agg(F.sum("n")).first()[0] or 0) // (8 * parts))
    hosts = hosts.withColumn("shares", F.ceil(F.col("n") / share))
    large = F.broadcast(hosts.where("shares > 1").select("host", "shares"))
    dealt = rows.join(large, "host", "left").withColumn("share", F.pmod(F.xxhash64("page_id", "url", "html"), F.coalesce("shares", F.lit(1))))
    leading = hosts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).select("host", "share", "peers")
    both = leading.unionByName(dealt.drop("shares"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, known = None, []
        for batch in batches:
            texts, page = [], batch.column("peers").is_null()
            for name, others, value in zip(*(batch.column(c).to_pylist() for c in ("host", "peers", "html")), strict=True):
                if others is not None:
                    if name != at:
                        at, known = name, [Tree(other).root for other in others]
                    continue
                root = Tree(value or "").root
                if not sum([match(root, other) for other in known if name == at]):
                    everything(root)
                texts.append(text_of(content(root)))
            ids, urls = (batch.column(c).filter(page) for c in ("page_id", "url"))
            yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    spread = both.repartition("host", "share").sortWithinPartitions("host", "share", F.col("peers").isNull())
    return spread.mapInArrow(run, f"page_id {kind}, url string, text string")
