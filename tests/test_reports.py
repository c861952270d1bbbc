"""Volumes, personal archives, the sales report and the charset survey, each rebuilt in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from rowscribe import Dialect, export_groups
from rowscribe.functions.charsets import repertoire
from rowscribe.jobs import deliveries
from rowscribe.plans.repertoires import charset_losses
from rowscribe.sinks.text import read_document
from tests.test_deliveries import number, rows, when, written  # fixtures and helpers
from tests.test_wide_tables import record


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_volumes_hold_the_whole_export_in_order(spark, folder, written):
    lines = [(a.id, record([a.id, a.title, a.body])) for a in sorted(rows(spark, folder, "articles"), key=lambda a: a.id)]
    before, volumes = 0, defaultdict(list)
    for i, line in lines:
        volumes[before // 50_000 + 1].append((i, line))
        before += len(line.encode())
    wanted = {(v, 2, i, line) for v, own in volumes.items() for i, line in own} | {(v, 1, 0, "id,title,body\n") for v in volumes}
    found = deliveries.export_articles_in_volumes(spark, folder, size=50_000).collect()
    assert set(map(tuple, found)) == wanted and len(found) == len(wanted)
    for v, own in volumes.items():
        assert read_document(spark, f"{written()}/volume={v}").decode() == "id,title,body\n" + "".join(line for _, line in own)


def test_every_author_gets_what_is_held_on_them(spark, folder, written):
    authors = {a.id: a for a in rows(spark, folder, "authors")}
    wanted = Counter((i, 1, i, record([i, a.name, a.email, when(a.created)])) for i, a in authors.items())
    for a in rows(spark, folder, "articles"):
        if a.author_id in authors:
            flag = None if a.featured is None else "1" if a.featured else ""
            cells = [a.id, a.author_id, a.title, a.body, a.published, when(a.created), when(a.modified), float_text(a.rating), a.views, flag]
            wanted[a.author_id, 2, a.id, record(cells)] += 1
    for r in rows(spark, folder, "user_records"):
        if r.account and r.account.id in authors:
            item = r.item or {}
            cells = [r.rec_id, r.account.username, when(r.account.created), item.get("name"), item.get("type"), r.extra]
            wanted[r.account.id, 3, r.rec_id, record(cells)] += 1
    assert Counter(map(tuple, deliveries.export_personal_archives(spark, folder).collect())) == wanted
    one = sorted(k for k in wanted.elements() if k[0] == 1)
    document = read_document(spark, f"{written()}/author_id=1").decode()
    assert len(document) == sum(len(k[3]) for k in one) and document.startswith(one[0][3])
    places = [document.index(k[3]) for k in one if wanted[k] == 1]
    assert sorted(places) == places


def float_text(x: float | None) -> str | None:
    """14 significant digits; an exponent has at least one decimal before it and no zeros in front."""
    text = number(x)
    if text is None or "e" not in text:
        return text
    digits, exponent = text.split("e")
    return f"{digits if '.' in digits else digits + '.0'}E{int(exponent):+d}"


def test_sales_report_sums_up_every_line_item(spark, folder, written):
    by = lambda name: {r[0]: r for r in rows(spark, folder, name)}
    orders, customers, nations, regions = map(by, ("orders", "customer", "nation", "region"))
    get = lambda table, key, name: getattr(table.get(key), name, None)
    sums = defaultdict(lambda: [0, Decimal("0.00")])
    for item in rows(spark, folder, "lineitem"):
        order = orders.get(item.l_orderkey)
        nation = get(customers, order and order.o_custkey, "c_nationkey")
        year = order and order.o_orderdate and order.o_orderdate.year
        place = (get(regions, get(nations, nation, "n_regionkey"), "r_name"), get(nations, nation, "n_name"), year)
        for key in {place, (*place[:2], "all"), (place[0], "all"), ("all",)}:
            sums[key][0] += 1
            sums[key][1] += Decimal(repr(item.l_extendedprice or 0.0)).quantize(Decimal("0.01"))
    low = lambda x: (x is not None, x)
    wanted = []
    places = sorted((k for k in sums if len(k) == 3 and k[2] != "all"), key=lambda k: tuple(map(low, k)))
    for region, own in groupby(places, key=lambda k: k[0]):
        for nation, years in groupby(own, key=lambda k: k[1]):
            wanted += [record([*k, *sums[k]]) for k in years]
            wanted.append(record([region, nation, "Totals", *sums[region, nation, "all"]]))
        wanted.append(record([region, "Totals", None, *sums[region, "all"]]))
    wanted.append(record(["Totals", None, None, *sums["all",]]))
    found = sorted(map(tuple, deliveries.export_sales_report(spark, folder).collect()))
    assert found == list(enumerate(wanted, 1))
    assert read_document(spark, written()).decode() == "".join(wanted)


def test_charsets_that_hold_the_data(spark, folder):
    held = {c: set(repertoire(c)) for c in deliveries.JUDGED}
    wanted = {}
    for name in ("authors", "articles", "contacts"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        texts = df.select([c for c, kind in df.dtypes if kind == "string"]).toPandas()
        for column in texts:
            own = texts[column].dropna()
            for charset in held:
                lost = [{c for c in t if not c.isascii()} - held[charset] for t in own]
                wanted[name, column, charset] = (len(own), sum(map(bool, lost)), sorted(set().union(*lost)))
    found = deliveries.find_usable_charsets(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == wanted and len(found) == len(wanted)


def test_repertoires():
    assert set("éÿ\x80") <= set(repertoire("iso-8859-1")) and "€" not in repertoire("ISO-8859-1")
    assert "€" in repertoire("ISO-8859-15") and "\x81" not in repertoire("Windows-1252") and "Ж" in repertoire("Windows-1251")
    assert set("あｱ亜〜−―—‾¥") <= set(repertoire("Shift_JIS")) and not set("～－①é") & set(repertoire("Shift_JIS"))


def test_survey_of_columns_without_text(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, note string")
    found = charset_losses({"a": df, "b": df.select("id")}, ["Shift_JIS"]).collect()
    assert [tuple(r) for r in found] == [("a", "note", "Shift_JIS", 0, 0, [])]
    assert charset_losses({"b": df.select("id")}, ["Shift_JIS"]).count() == 0


def test_marks_of_documents_with_positions_of_their_own(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, kind string")
    with pytest.raises(ValueError, match="byte-order mark"):
        export_groups(df, "kind", extract=["id"], position="id", dialect=Dialect(bom=True))
    doc = export_groups(df, "kind", extract=["id"], position="id", header=["id"], dialect=Dialect(bom=True))
    assert sorted(r.line for r in doc.lines.collect()) == ["1\n", "2\n", "﻿id\n", "﻿id\n"]
