"""Paths through nested records and the checks of column specs and option
sets."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from rowscribe import NestedCellError, PathError, export
from rowscribe.jobs import specs
from rowscribe.operators.paths import failing_paths, valid_path_regex
from rowscribe.sources.tables import read_table


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), "user_records")


def test_paths_against_python_walk(spark, records):
    rows = records.collect()
    doc = export(records, extract=["account.username", "item.name", "item.Name", "tags.0", "tags.2", "extra.ref.code"],
                 keep=["rec_id"], dialect=__import__("rowscribe").Dialect(enclosure="", delimiter="\x1f", newline="\n"))
    got = sorted((r.rec_id, r.line) for r in doc.lines.collect())

    def member(extra, *keys):
        try:
            v = json.loads(extra)
            for k in keys:
                v = v[k]
        except (TypeError, ValueError, KeyError, IndexError):
            return ""
        return "" if v is None else str(v)

    want = []
    for r in rows:
        acc = r.account
        item = dict(r.item) if r.item is not None else {}
        tags = r.tags or []
        cells = [
            (acc.username if acc is not None else None) or "",
            item.get("name") or "",
            item.get("Name") or "",
            (tags[0] if len(tags) > 0 else None) or "",
            (tags[2] if len(tags) > 2 else None) or "",
            member(r.extra, "ref", "code"),
        ]
        cells = [c.replace("\r\n", "\n").replace("\r", "\n") for c in cells]
        want.append((r.rec_id, "\x1f".join(cells) + "\n"))
    assert got == sorted(want)


def test_strict_and_nested_checks(spark, records):
    with pytest.raises(PathError) as e:
        export(records, extract=["rec_id", "acount.username", "item.name", "item.Name", "tags.5", "account.nickname"], strict=True)
    assert e.value.paths == ["acount.username", "account.nickname"]
    with pytest.raises(NestedCellError) as e:
        export(records, extract=["rec_id", "account", "tags"])
    assert e.value.paths == ["account", "tags"]


def test_spec_regex_agrees_with_resolver(spark, records):
    pattern = valid_path_regex(records.schema)
    paths = ["rec_id", "acount.username", "item.name", "item.Name", "tags.5", "account.nickname", "account",
             "account.id", "account.id.x", "rec_id.x", "tags.x", "tags.0.a", "extra.ref.code", "item.a.b", "Rec_id", "tags"]
    for p in paths:
        assert bool(failing_paths(records.schema, [p])) == (re.match(pattern, p) is None), p


def test_validate_export_specs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.spec_id: (r.valid, list(r.problems)) for r in specs.validate_export_specs(spark, folder).collect()}
    raw = read_table(spark, folder, "export_specs").collect()
    from rowscribe.functions.charsets import CHARSETS

    schemas = {n: read_table(spark, folder, n).schema for n in specs.EXPORTABLE}
    for s in raw:
        want = []
        if s.dataset not in schemas:
            want.append("unknown_dataset")
        if s.delimiter == "" or (s.enclosure != "" and len(s.delimiter) > 1):
            want.append("bad_delimiter")
        if len(s.enclosure) > 1:
            want.append("bad_enclosure")
        if s.csv_encoding.lower() not in CHARSETS or s.data_encoding.lower() not in CHARSETS:
            want.append("unknown_charset")
        if s.dataset in schemas and s.extract and failing_paths(schemas[s.dataset], [e.path for e in s.extract]):
            want.append("unknown_path")
        assert got[s.spec_id] == (not want, want), s.spec_id


def test_export_by_spec_runs_each_valid_spec(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = specs.export_by_spec(spark, folder)
    valid = {r.spec_id for r in specs.validate_export_specs(spark, folder).where("valid").collect()}
    assert {r.spec_id for r in out.select("spec_id").distinct().collect()} <= valid
    sizes = {r.spec_id: r.n for r in out.groupBy("spec_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes[1] == read_table(spark, folder, "articles").count() + 1


def test_columns_as_cells(spark):
    df = spark.createDataFrame([(1, 2.5)], "id long, n double")
    doc = export(df, extract=["id", F.col("n") * 2, F.lit("a b")])
    assert [r.line for r in doc.lines.collect()] == ['1,5,"a b"\n']
