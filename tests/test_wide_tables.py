"""Values of the exports whose width comes from the data."""

from __future__ import annotations

import os
from collections import Counter

from rowscribe.jobs import tables


def record(cells: list) -> str:
    texts = ["" if c is None else str(c).replace("\r\n", "\n").replace("\r", "\n") for c in cells]
    quoted = []
    for t in texts:
        if any(c in t for c in ', \t\n\\"'):
            t = t.replace('"', '""').replace('\\""', '\\"')
            t = f'"{t}"'
        quoted.append(t)
    return ",".join(quoted) + "\n"


def test_contacts_keep_every_column(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/contacts.parquet").collect()
    found = tables.export_wide_text_table(spark, folder).collect()
    assert {r.position: r.line for r in found} == {r.id: record(list(r)) for r in rows} and len(found) == len(rows)


def test_item_attributes_have_a_column_for_each_key(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/user_records.parquet").collect()
    keys = sorted({k for r in rows for k in r.item or {}})
    wanted = Counter((2, r.rec_id, record([r.rec_id, *((r.item or {}).get(k) for k in keys)])) for r in rows)
    wanted[1, 0, record(["rec_id", *keys])] += 1
    assert Counter(map(tuple, tables.export_item_attributes(spark, folder).collect())) == wanted
