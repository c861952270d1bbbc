"""Written documents: folders whose files concatenate to the document, one
file, one document per group, replaced on rerun with identical bytes."""

import os

import pytest
from pyspark.sql import functions as F
from rowscribe import Dialect, export
from rowscribe.errors import NestedCellError, PathError
from rowscribe.sinks.text import document_size, part_files, read_document, same_document


def concat_lines(doc):
    return "".join(r.line for r in doc.lines.orderBy("section", "dataset", "position").collect())


@pytest.fixture()
def articles(spark, data_dir):
    from rowscribe.sources.tables import read_table

    return read_table(spark, os.path.join(data_dir, "sf0.01"), "articles")


def test_folder_concatenation_is_the_document(spark, articles, out_dir):
    doc = export(articles.repartition(5), extract=["id", "title", "body"], header=["id", "title", "body"], footer=["end"],
                 position="id", dialect=Dialect(bom=True))
    doc.write(out_dir + "/doc")
    data = read_document(spark, out_dir + "/doc")
    assert data == concat_lines(doc).encode("utf-8")
    assert data.startswith("\ufeffid,title,body\n".encode()) and data.endswith(b"end\n")


def test_rerun_replaces_folder_with_same_bytes(spark, articles, out_dir):
    path = out_dir + "/doc"
    export(articles, extract=["id"], position="id").write(path)
    doc = export(articles, extract=["id", "title"], position="id")
    doc.write(path)
    first = read_document(spark, path)
    doc.write(path + "2")
    assert first == concat_lines(doc).encode()
    assert same_document(spark, path, path + "2")


def test_non_utf8_folder(spark, articles, out_dir):
    doc = export(articles, extract=["id", "title"], position="id", dialect=Dialect(csv_encoding="UTF-16LE", bom=True, eol="\r\n"))
    doc.write(out_dir + "/doc")
    data = read_document(spark, out_dir + "/doc")
    assert data[:2] == b"\xff\xfe"
    assert data.decode("utf-16-le") == concat_lines(doc)


def test_unordered_document_keeps_header_and_footer_outside(spark, articles, out_dir):
    doc = export(articles, extract=["id"], header=["h"], footer=["f"], dialect=Dialect(bom=True))
    doc.write(out_dir + "/doc")
    text = read_document(spark, out_dir + "/doc").decode()
    assert text.startswith("\ufeffh\n") and text.endswith("f\n")
    body = text[len("\ufeffh\n"):-len("f\n")]
    assert sorted(int(x) for x in body.split("\n")[:-1]) == sorted(r.id for r in articles.select("id").collect())


def test_unordered_bom_written_as_its_own_first_file(spark, articles, out_dir):
    doc = export(articles, extract=["id"], dialect=Dialect(bom=True))
    doc.write(out_dir + "/doc")
    files = part_files(spark, out_dir + "/doc")
    assert files[0][0].endswith("part-0-bom") and files[0][1] == 3
    assert read_document(spark, out_dir + "/doc").count("\ufeff".encode()) == 1


def test_empty_document_is_zero_bytes(spark, articles, out_dir):
    doc = export(articles.where("false"), extract=["id"], position="id", dialect=Dialect(bom=True, set_separator=True))
    doc.write(out_dir + "/doc")
    assert document_size(spark, out_dir + "/doc") == 0


def test_single_file(spark, articles, out_dir):
    path = out_dir + "/articles.csv"
    doc = export(articles.repartition(4), extract=["id", "title"], position="id")
    doc.write_single_file(path)
    doc.write_single_file(path)
    with open(path, "rb") as fh:
        assert fh.read() == concat_lines(doc).encode()
    assert sorted(os.listdir(out_dir)) == ["articles.csv"]


def test_one_document_per_group(spark, data_dir, out_dir):
    from rowscribe.sources.tables import read_table

    sheets = read_table(spark, os.path.join(data_dir, "odd"), "sheet_rows")
    doc = export(sheets, cells="cells", position="row_no", keep=["sheet_id", "row_no"])
    doc.write_partitioned(out_dir + "/sheets", by="sheet_id")
    lines = doc.lines.collect()
    for sheet in {r.sheet_id for r in lines}:
        data = read_document(spark, f"{out_dir}/sheets/sheet_id={sheet}").decode()
        mine = sorted((r.row_no, r.line) for r in lines if r.sheet_id == sheet)
        assert sorted(data_lines_by_row(data, mine)) == mine


def data_lines_by_row(data, expected):
    """Split a sheet document back into its records using the expected
    records' lengths (records may hold line breaks); row numbers must come
    out non-decreasing."""
    out, pos = [], 0
    pool = list(expected)
    while pos < len(data):
        match = next(((r, l) for r, l in pool if data.startswith(l, pos)), None)
        assert match is not None, data[pos:pos + 80]
        pool.remove(match)
        out.append(match)
        pos += len(match[1])
    rows = [r for r, _ in out]
    assert rows == sorted(rows)
    return out


def test_dealing_out_keeps_results(spark, articles):
    a = export(articles, extract=["id", "title"], position="id").lines
    b = export(articles, extract=["id", "title"], position="id", tasks=5).lines
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(bom=True, csv_encoding="UTF-16LE"), Dialect(set_separator=True)])
def test_ranked_document_written_in_rank_order(spark, articles, out_dir, dialect):
    doc = export(articles.repartition(7), extract=["id", "created", "title"], order_by=["created", "id"],
                 header=["id", "created", "title"], footer=["end"], dialect=dialect)
    doc.write(out_dir + "/doc")
    files = part_files(spark, out_dir + "/doc")
    assert len(files) > 3
    data = read_document(spark, out_dir + "/doc")
    want = b"".join(bytes(r.data) for r in doc.encoded.orderBy("section", "dataset", "position").collect())
    assert data == want


def test_ranked_positions_follow_the_order(spark, articles):
    doc = export(articles.repartition(7), extract=["id"], order_by=["created", "id"])
    got = [int(r.line) for r in doc.lines.orderBy("position").collect()]
    want = [r.id for r in articles.orderBy("created", "id").collect()]
    assert got == want


def test_unordered_document_has_header_first_and_footer_last(spark, out_dir):
    rows = spark.range(0, 1000, 1, 11)
    doc = export(rows, extract=["id"], header=["id"], footer=["end"], dialect=Dialect(bom=True))
    doc.write(out_dir + "/doc")
    data = read_document(spark, out_dir + "/doc").decode()
    assert data.startswith("\ufeffid\n") and data.endswith("\nend\n") and data.count("\ufeff") == 1
    assert sorted(map(int, data.split("\n")[1:-2])) == list(range(1000))


def test_ordered_documents_refuse_more_files_than_names_can_order(spark, articles, out_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100_001)
    try:
        with pytest.raises(ValueError, match="100000"):
            export(articles, extract=["id"], position="id").write(out_dir + "/doc")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_mark_for_records_that_share_the_first_position(spark, out_dir):
    # made-up rows for the test: identical records at the lowest position
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "k long, v string")
    export(rows, extract=["v"], position="k", dialect=Dialect(bom=True)).write(out_dir + "/doc")
    data = read_document(spark, out_dir + "/doc").decode()
    assert data.startswith("\ufeff") and data.count("\ufeff") == 1 and len(data.splitlines()) == 4


def test_one_marked_line_for_records_that_share_the_first_position(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, "A")], "k long, v string")
    lines = [r.line for r in export(rows, extract=["k", "v"], position="k", dialect=Dialect(bom=True)).lines.collect()]
    assert sorted(lines) == ["1,a\n", "1,b\n", "2,A\n", "\ufeff1,\n"]


def test_bad_columns_are_refused_before_ranking(spark, articles, monkeypatch):
    def rank(*args, **kwargs):
        raise AssertionError("ranked first")

    monkeypatch.setattr("rowscribe.plans.document.with_rank", rank)
    with pytest.raises(PathError):
        export({"a": articles, "b": articles}, extract={"a": ["id"], "b": ["idd"]}, order_by=["id"], strict=True)
    with pytest.raises(NestedCellError):
        export(articles.select("id", F.array("id").alias("ids")), order_by=["id"])


def test_same_document_whatever_the_file_boundaries(spark, out_dir):
    lines = [(i, f"line {i % 50}") for i in range(500)]
    one = spark.createDataFrame(lines, "i long, value string").orderBy("i").select("value")
    one.coalesce(1).write.text(out_dir + "/a")
    spark.createDataFrame(lines, "i long, value string").repartitionByRange(7, "i").sortWithinPartitions("i").select("value").write.text(out_dir + "/b")
    lines[3], lines[4] = (3, lines[4][1]), (4, lines[3][1])
    spark.createDataFrame(lines, "i long, value string").coalesce(1).sortWithinPartitions("i").select("value").write.text(out_dir + "/c")
    assert same_document(spark, out_dir + "/a", out_dir + "/b")
    assert not same_document(spark, out_dir + "/a", out_dir + "/c")


@pytest.mark.parametrize("charset", ["Shift_JIS", "Windows-1252", "UTF-32LE", "UTF-32BE", "UTF-16BE", "ISO-8859-1", "US-ASCII"])
def test_binary_cells_are_decoded_from_each_charset(spark, charset):
    text = "日本" if charset == "Shift_JIS" else "plain" if charset == "US-ASCII" else "é"
    rows = spark.createDataFrame([(bytearray(text.encode(charset)),)], "raw binary")
    assert export(rows, extract=["raw"], dialect=Dialect(data_encoding=charset)).lines.first().line == text + "\n"


def test_hot_position_split_between_range_partitions(spark, out_dir):
    # made-up rows for the test: a third of all rows share one position
    rows = [(7, f"hot {i}") for i in range(600)] + [(i, f"cold {i}") for i in range(1200)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(4)
    doc = export(df, extract=["k", "v"], position="k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        doc.write(out_dir + "/doc")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = part_files(spark, out_dir + "/doc")
    data = read_document(spark, out_dir + "/doc").decode()
    got = data.splitlines()
    keys = [int(line.split(",")[0]) for line in got]
    assert keys == sorted(keys) and sorted(got) == sorted(f"{k},\"{v}\"" for k, v in rows)
    per_file = [spark.read.text(p).where("value LIKE '7,%'").count() for p, _ in files]
    assert sum(per_file) == 601 and max(per_file) < 600


def test_ranked_ties_split_between_range_partitions(spark):
    from pyspark.sql import functions as F

    # made-up rows for the test: a third of all rows tie on the order key
    rows = [(7, "same")] * 600 + [(i, f"v{i}") for i in range(1200)]
    df = spark.createDataFrame(rows, "k long, v string").coalesce(1)
    from rowscribe.plans.ordering import with_rank

    ranked = with_rank(df, ["k"])
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 1801))
    hot = ranked.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) > 1


def test_in_place_join_falls_back_where_unsupported(spark, articles, out_dir):
    from rowscribe.sinks.text import _join_in_place, _supports_concat

    doc = export(articles, extract=["id", "title"], position="id")
    doc.write(out_dir + "/doc")
    before = read_document(spark, out_dir + "/doc")
    assert not _supports_concat(spark, out_dir + "/doc")
    assert _join_in_place(spark, part_files(spark, out_dir + "/doc")) in (None, part_files(spark, out_dir + "/doc")[0][0])
    assert read_document(spark, out_dir + "/doc") == before


def test_many_documents_start_no_process_each(spark, out_dir):
    def started() -> int:
        with open("/proc/stat") as file:
            return next(int(line.split()[1]) for line in file if line.startswith("processes "))

    doc = export(spark.range(3000), position="id", keep=["id"])
    before = started()
    doc.write_partitioned(f"{out_dir}/each", by="id")
    assert started() - before < 3000
    assert len(os.listdir(f"{out_dir}/each")) == 3000 + 1  # and the mark of success
    assert read_document(spark, f"{out_dir}/each/id=2999") == b"2999\n"


def test_documents_lie_where_spark_would_put_them(spark, out_dir):
    values = [None, "", "a b", "a/b", "50%", "x=y:[z]^{}", "\x01\x1f\x7f\n", "'\"#*?\\", "é<>|~", "."]
    rows = spark.createDataFrame([(v, i, f"é{i}") for i, v in enumerate(values * 2)], "`k=` string, i long, text string")
    rows.select("k=", "text").write.partitionBy("k=").text(f"{out_dir}/spark")
    doc = export(rows, extract=["text"], position="i", keep=["k="], dialect=Dialect(csv_encoding="UTF-16LE"))
    for _ in range(2):  # the second time replaces the first
        doc.write_partitioned(f"{out_dir}/own", by="k=")
        own, wanted = ({n for n in os.listdir(f"{out_dir}/{d}") if not n.endswith(".crc")} for d in ("own", "spark"))
        assert own == wanted
    assert read_document(spark, f"{out_dir}/own/k%3D=a%2Fb").decode("utf-16-le") == "é3\né13\n"
    assert os.listdir(out_dir).count("own") == 1 and not [n for n in os.listdir(out_dir) if n.startswith(".own")]
