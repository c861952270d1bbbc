"""Streaming exports: batches appended as they complete, progress kept in
the checkpoint, a restart neither loses nor repeats records."""

import os

from rowscribe.sinks.text import read_document
from rowscribe.streaming import read_record_index, start_export
from rowscribe.streaming.export import stream_source

SCHEMA = "id bigint, title string"


def deliver(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_restart_from_checkpoint(spark, out_dir):
    inbox, out, ck, idx = (f"{out_dir}/{n}" for n in ("inbox", "out", "checkpoint", "records"))
    # made-up rows for the test, with a repeated record and line breaks
    first = [(1, "a"), (2, "b, c"), (2, "b, c")]
    second = [(3, 'say "hi"'), (4, "two\r\nlines"), (5, None)]
    deliver(spark, first, inbox, "part1")

    def run():
        src = stream_source(spark, inbox + "/*", SCHEMA, max_files_per_trigger=1)
        q = start_export(src, out, ck, extract=["id", "title"], position="id", record_index=idx)
        q.awaitTermination()

    run()
    deliver(spark, second, inbox, "part2")
    run()
    run()
    got = sorted(r.line for r in read_record_index(spark, idx).collect())
    assert got == sorted(["1,a\n", '2,"b, c"\n', '2,"b, c"\n', '3,"say ""hi"""\n', '4,"two\nlines"\n', "5,\n"])
    batches = sorted(os.listdir(out))
    assert [b for b in batches if b.startswith("batch=")] == batches and len(batches) == 2
    text = b"".join(read_document(spark, f"{out}/{b}") for b in batches).decode()
    assert sorted(text.replace('"two\nlines"', "TWO").splitlines()) == sorted(
        ["1,a", '2,"b, c"', '2,"b, c"', '3,"say ""hi"""', "4,TWO", "5,"]
    )


def test_stream_rejects_document_level_options(spark, out_dir):
    import pytest

    from rowscribe import Dialect

    os.makedirs(out_dir + "/empty")
    src = stream_source(spark, out_dir + "/empty", SCHEMA)
    with pytest.raises(ValueError):
        start_export(src, out_dir + "/o", out_dir + "/c", dialect=Dialect(bom=True))


def test_stream_shift_jis_job(spark, data_dir):
    from rowscribe import export
    from rowscribe.jobs.streams import SHIFT_JIS_STREAM, stream_export_shift_jis
    from rowscribe.sources.tables import read_table

    folder = os.path.join(data_dir, "sf0.01")
    got = {r.position: bytes.fromhex(r.line_hex) for r in stream_export_shift_jis(spark, folder).collect()}
    doc = export(read_table(spark, folder, "articles"), extract=["id", "title"], position="id", dialect=SHIFT_JIS_STREAM)
    want = {r.position: bytes(r.data) for r in doc.encoded.select("position", "data").collect()}
    assert got == want
    assert all(b.endswith(b"\r\n") for b in got.values())


def test_stream_shift_jis_bytes_on_disk(spark, out_dir):
    from rowscribe.jobs.streams import SHIFT_JIS_STREAM

    inbox, out, ck, idx = (f"{out_dir}/{n}" for n in ("inbox", "out", "checkpoint", "records"))
    # made-up rows for the test: kana, a CJK character, an emoji Shift_JIS lacks, a line break
    deliver(spark, [(1, "あい"), (2, "日 \U0001f600")], inbox, "part1")
    deliver(spark, [(3, "two\nlines")], inbox, "part2")
    src = stream_source(spark, inbox + "/*", SCHEMA, max_files_per_trigger=1)
    start_export(src, out, ck, extract=["id", "title"], position="id", dialect=SHIFT_JIS_STREAM, record_index=idx).awaitTermination()
    batches = sorted(os.listdir(out))
    assert len(batches) == 2
    first = read_document(spark, f"{out}/{batches[0]}")
    second = read_document(spark, f"{out}/{batches[1]}")
    assert sorted(first.split(b"\r\n")) == sorted([b"", b"1,\x82\xa0\x82\xa2", b'2,"\x93\xfa ?"'])
    assert second == b'3,"two\r\nlines"\r\n'


def test_late_events_reach_their_day_and_its_total(spark, out_dir):
    """Made-up events in three deliveries: one day gets more a delivery later, one event has no time, one comes twice."""
    import datetime as dt

    from rowscribe.jobs.streams import run_event_stream

    schema = "event_id long, ts timestamp_ntz, note string"
    day = lambda d: dt.datetime(2024, 1, d, 5, 6, 7, 890000)
    deliveries = [[(1, day(1), "a"), (2, day(2), "b")], [(3, day(2), "two\r\nlines"), (4, None, None)], [(5, day(1), "late"), (5, day(1), "late")]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out_dir}/inbox/{i}")
        run_event_stream(spark, stream_source(spark, f"{out_dir}/inbox/*", schema), f"{out_dir}/log")
    found = run_event_stream(spark, stream_source(spark, f"{out_dir}/inbox/*", schema), f"{out_dir}/log").collect()
    line = '{0},"2024-01-0{1} 05:06:07",{2}\n'
    wanted = {
        "2024-01-01": [line.format(1, 1, "a"), *[line.format(5, 1, "late")] * 2, "Totals,3\n"],
        "2024-01-02": [line.format(2, 2, "b"), line.format(3, 2, '"two\nlines"'), "Totals,2\n"],
        None: ["4,,\n", "Totals,1\n"],
    }
    header = "event_id,ts,note\n"
    assert sorted((str(r.day), r.section, r.line) for r in found) == sorted(
        (str(d), s, text) for d, own in wanted.items() for s, text in [(1, header), *((2, t) for t in own[:-1]), (3, own[-1])]
    )
    for name, own in wanted.items():
        folder = f"{out_dir}/log/documents/day={name or '__HIVE_DEFAULT_PARTITION__'}"
        text = b"".join(read_document(spark, f"{folder}/{part}") for part in sorted(os.listdir(folder)) if part.startswith("part")).decode()
        assert text == header + "".join(own)


def test_a_repeated_batch_replaces_what_it_wrote(spark, out_dir):
    """A batch whose end was not noted in the checkpoint is run again."""
    import glob
    import shutil

    from rowscribe.jobs.streams import run_event_stream

    schema = "event_id long, ts timestamp_ntz"
    for i in range(2):
        spark.sql(f"select {i}L event_id, timestamp_ntz'2024-01-01 00:00:00' ts").coalesce(1).write.parquet(f"{out_dir}/inbox/{i}")
        first = run_event_stream(spark, stream_source(spark, f"{out_dir}/inbox/*", schema), f"{out_dir}/log").collect()
    for name in glob.glob(f"{out_dir}/log/checkpoint/commits/*1*"):
        shutil.move(name, f"{out_dir}/{os.path.basename(name)}.gone")
    for name in glob.glob(f"{out_dir}/log/checkpoint/commits/.*1*"):
        shutil.move(name, f"{out_dir}/{os.path.basename(name)}.gone")
    again = run_event_stream(spark, stream_source(spark, f"{out_dir}/inbox/*", schema), f"{out_dir}/log").collect()
    assert sorted(first) == sorted(again) and sum(r.section == 2 for r in again) == 2
