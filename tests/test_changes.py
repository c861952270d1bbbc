"""Documents read back, and what changed between two of them."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowscribe import Dialect, DialectError, export
from rowscribe.plans.changes import record_changes
from rowscribe.sources.documents import PLAIN, read_records

SCHEMA = "id long, title string, n double"


def printed(text: str | None) -> str:
    return (text or "").replace("\r\n", "\n").replace("\r", "\n")


cells = st.none() | st.text(st.sampled_from("ab\"',\\ \t\n\r;é😀"), max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(-5, 30), cells, max_size=12), st.dictionaries(st.integers(-5, 30), cells, max_size=12))
def test_changes_lead_from_the_old_document_to_the_table(spark, out_dir, before, after):
    old, new = ([(i, t, i / 2) for i, t in rows.items()] for rows in (before, after))
    path = export(spark.createDataFrame(old, SCHEMA), position="id", dialect=PLAIN).write(f"{out_dir}/{hash(str(old))}")
    read = read_records(spark, path, ["id", "title", "n"])
    records, wanted = ({str(i): (printed(t), f"{n:.14g}") for i, t, n in rows} for rows in (old, new))
    assert {r.id: (r.title or "", r.n) for r in read.collect()} == records
    changes = record_changes(read, spark.createDataFrame(new, SCHEMA).repartition(3), "id").collect()
    assert len(changes) == sum(records.get(k) != wanted.get(k) for k in {*records, *wanted})
    for r in changes:
        assert (r.change == "A") == (r.id not in records)
        if r.change == "D":
            assert records.pop(r.id) == (printed(r.title), r.n)
        else:
            records[r.id] = (printed(r.title), r.n)
    assert records == wanted


def test_documents_in_other_dialects(spark, out_dir):
    rows = spark.createDataFrame([(1, "a|b 'c'", None), (2, "", 1.5)], SCHEMA)
    d = Dialect(delimiter="|", enclosure="'", escape=None, csv_encoding="UTF-16LE")
    path = export(rows, position="id", dialect=d).write(f"{out_dir}/utf16")
    assert [tuple(r) for r in read_records(spark, path, ["a", "b", "c"], d).orderBy("a").collect()] == [("1", "a|b 'c'", None), ("2", None, "1.5")]
    with pytest.raises(DialectError):
        read_records(spark, path, ["a"], Dialect(bom=True))
