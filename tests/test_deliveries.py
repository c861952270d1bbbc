"""Values of reports, archives, dumps and converted messages, each rebuilt in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from rowscribe.jobs import deliveries
from rowscribe.sinks.text import read_document
from tests.test_wide_tables import record


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def written(spark, out_dir):
    """The folder that the jobs of a test write to."""
    spark.conf.set("rowscribe.output.dir", out_dir)
    yield lambda: os.path.join(out_dir, "rowscribe-exports", *os.listdir(os.path.join(out_dir, "rowscribe-exports")))
    spark.conf.unset("rowscribe.output.dir")


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def when(t):
    return t and t.strftime("%Y-%m-%d %H:%M:%S")


def number(x):
    return x if x is None else f"{x:.14g}"


def test_each_month_is_a_whole_document(spark, folder, written):
    months = defaultdict(list)
    for a in sorted(rows(spark, folder, "articles"), key=lambda a: (a.created, a.id)):
        months[a.created.strftime("%Y-%m")].append(a)
    found = defaultdict(dict)
    for r in deliveries.archive_articles_by_month(spark, folder).collect():
        assert found[r.month].setdefault((r.section, r.position), r.line) is r.line
    assert found.keys() == months.keys()
    for month, own in months.items():
        wanted = ["\ufeffsep=,\n", "id,title,created,views\n"]
        wanted += [record([a.id, a.title, when(a.created), a.views]) for a in own]
        wanted.append(record(["Totals", len(own), sum(a.views for a in own)]))
        assert [line for _, line in sorted(found[month].items())] == wanted
        assert read_document(spark, f"{written()}/month={month}").decode() == "".join(wanted)


def test_each_table_of_the_report_keeps_its_order(spark, folder, written):
    authors = sorted(sorted(rows(spark, folder, "authors"), key=lambda a: a.id), key=lambda a: a.created, reverse=True)
    articles = sorted(rows(spark, folder, "articles"), key=lambda a: (-a.views, a.id))
    wanted = [(2, 1, i, record([a.id, a.name, when(a.created)])) for i, a in enumerate(authors, 1)]
    wanted += [(2, 2, i, record([a.id, a.title, a.views])) for i, a in enumerate(articles, 1)]
    assert sorted(map(tuple, deliveries.export_activity_report(spark, folder).collect())) == wanted
    assert read_document(spark, written()).decode() == "".join(w[3] for w in wanted)


def test_authors_list_their_latest_titles(spark, folder):
    titles = defaultdict(list)
    for a in sorted(rows(spark, folder, "articles"), key=lambda a: (a.created, a.id), reverse=True):
        titles[a.author_id].append(a.title)
    wanted = {a.id: record([a.id, a.name, *(titles[a.id] + [None] * 3)[:3]]) for a in rows(spark, folder, "authors")}
    found = deliveries.export_authors_with_latest_articles(spark, folder).collect()
    assert {r.position: r.line for r in found} == wanted and len(found) == len(wanted)


def test_ledger_keeps_every_line_item(spark, folder):
    by = lambda name: {r[0]: r for r in rows(spark, folder, name)}
    orders, customers, nations, parts, suppliers = map(by, ("orders", "customer", "nation", "part", "supplier"))
    get = lambda row, name: None if row is None else row[name]
    wanted = Counter()
    for item in rows(spark, folder, "lineitem"):
        order = orders.get(item.l_orderkey)
        customer = customers.get(get(order, "o_custkey"))
        wanted[record([
            item.l_orderkey, item.l_linenumber, order and when(order.o_orderdate), get(customer, "c_name"),
            get(nations.get(get(customer, "c_nationkey")), "n_name"), get(parts.get(item.l_partkey), "p_name"),
            get(suppliers.get(item.l_suppkey), "s_name"), number(item.l_quantity), number(item.l_extendedprice),
        ])] += 1
    assert Counter(r.line for r in deliveries.export_sales_ledger(spark, folder).collect()) == wanted


def test_manifest_tells_what_was_written(spark, folder, written):
    found = {r.dataset: r for r in deliveries.dump_tables_with_manifest(spark, folder).collect()}
    assert list(found) == list(deliveries.DUMPED)
    for name, r in found.items():
        data = read_document(spark, f"{written()}/{name}")
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        assert (r.columns, r.records, r.bytes) == (len(table.columns), table.count(), len(data))
        assert data.startswith(record(table.columns).encode())
    assert read_document(spark, f"{written()}/manifest").count(b"\n") == len(found) + 1


def test_messages_reach_their_receivers(spark, folder, written):
    java = {"shift_jis": "shift_jis", "windows-1252": "cp1252", "windows-1250": "cp1250", "windows-1251": "cp1251"}
    wanted, lost = {}, set()
    for m in rows(spark, folder, "feed_messages"):
        source, target = m.data_encoding.lower(), m.csv_encoding.lower()
        if target not in [c.lower() for c in deliveries.RECEIVED]:
            lost.add(m.message_id)
            continue
        try:
            subject, body = (None if b is None else bytes(b).decode(java.get(source, source)) for b in (m.subject, m.body))
        except (LookupError, UnicodeDecodeError):
            lost.add(m.message_id)
            continue
        line = record([m.message_id, subject, body]).encode(java.get(target, target), "replace")
        wanted[target.upper(), 2, m.message_id] = line.hex().upper()
    for charset in {k[0] for k in wanted}:
        mark = "\ufeff" if charset.startswith("UTF") else ""
        header = f"{mark}message_id,subject,body\n".encode(java.get(charset.lower(), charset))
        wanted[charset, 1, 0] = header.hex().upper()
    found = deliveries.deliver_feed_messages(spark, folder).collect()
    assert {tuple(r[:3]): r.line_hex for r in found} == wanted and len(found) == len(wanted)
    assert {r.message_id for r in spark.read.parquet(f"{written()}/quarantine").collect()} == lost
    for charset in {k[0] for k in wanted}:
        own = [bytes.fromhex(line) for key, line in sorted(wanted.items()) if key[0] == charset]
        assert read_document(spark, f"{written()}/{charset}") == b"".join(own)
