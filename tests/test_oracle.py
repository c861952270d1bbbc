"""Each job with a DuckDB statement of its result returns the same rows as
that statement, on the regular tables and on the copy with nulls,
repeated rows and repeated keys."""

import collections
import os

import duckdb
import pytest

from rowscribe.jobs import cells, documents, paths, tables
from rowscribe.jobs.oracle import ORACLE_SQL

MODULES = [cells, documents, paths, tables]
TABLES = ["articles", "authors", "user_records", "sheet_rows", "legacy_texts", "export_specs", "region", "nation",
          "supplier", "customer", "part", "orders", "lineitem", "events", "documents", "labels", "pages",
          "conversations", "embeddings", "benchmark"]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def normalise(value):
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, duck, name):
    got_df = job(name)(spark, folder)
    cols = got_df.columns
    got = collections.Counter(tuple(normalise(v) for v in r) for r in got_df.collect())
    res = duck.execute(ORACLE_SQL[name])
    want_cols = [d[0] for d in res.description]
    assert want_cols == cols
    want = collections.Counter(tuple(normalise(v) for v in r) for r in res.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]!r} unexpected {list(extra)[:2]!r}"
    )
