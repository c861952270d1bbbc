"""Byte-exact documents for the small inputs of the original test suite and
the derived edge cases, read back from written files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowscribe import Dialect, NotTabularError, UnknownDatasetError, export, layout
from rowscribe.sinks.text import read_document


def rows(spark, data, partitions=1):
    df = spark.createDataFrame([(i + 1, r) for i, r in enumerate(data)], "p long, cells array<string>")
    return df.repartition(partitions) if partitions > 1 else df.coalesce(1)


def written(doc, path):
    doc.write(path)
    return read_document(doc.spark, path)


ONE_ROW = [["user", "fake", "list", "item1", "item2"]]
WORDS = [["test"], ["test2"], ["test3"]]
GRID = [["a", "b", "c"], ["1", "2", "3"], ["you", "and", "me"]]
JAPANESE = [["a", "b", "c"], ["1", "2", "3"], ["あなた", "と", "私"]]
SPACES = [["user", "fake apple", "list", "a b c", "item2"]]
NULLS = [["a", "b", "c"], ["1", "2", None], ["you", None, "me"]]


def test_one_flat_row(spark, out_dir):
    doc = export(rows(spark, ONE_ROW), cells="cells", position="p")
    assert written(doc, out_dir) == b"user,fake,list,item1,item2\n"


def test_utf16le_with_bom(spark, out_dir):
    doc = export(rows(spark, WORDS[:1]), cells="cells", position="p", dialect=Dialect(bom=True, csv_encoding="UTF-16LE"))
    assert written(doc, out_dir) == bytes.fromhex("FFFE 7400 6500 7300 7400 0A00")


@pytest.mark.parametrize("partitions", [1, 3])
def test_one_bom_over_rows(spark, out_dir, partitions):
    doc = export(rows(spark, WORDS, partitions), cells="cells", position="p", dialect=Dialect(bom=True))
    assert written(doc, out_dir) == "\ufefftest\ntest2\ntest3\n".encode()


def test_bom_before_header(spark, out_dir):
    doc = export(rows(spark, WORDS[:2]), cells="cells", position="p", header=["column1"], dialect=Dialect(bom=True))
    assert written(doc, out_dir) == "\ufeffcolumn1\ntest\ntest2\n".encode()


def test_select_by_name_and_all(spark, out_dir):
    catalog = {"data": rows(spark, GRID)}
    by_name = export(catalog, select="data", cells="cells", position="p")
    every = export(catalog, select=True, cells="cells", position="p")
    assert written(by_name, out_dir + "/a") == b"a,b,c\n1,2,3\nyou,and,me\n"
    assert written(every, out_dir + "/b") == b"a,b,c\n1,2,3\nyou,and,me\n"


def test_tilde_terminator(spark, out_dir):
    doc = export(rows(spark, GRID), cells="cells", position="p", dialect=Dialect(eol="~"))
    assert written(doc, out_dir) == b"a,b,c~1,2,3~you,and,me~"


def test_shift_jis(spark, out_dir):
    doc = export(rows(spark, JAPANESE), cells="cells", position="p", dialect=Dialect(csv_encoding="Shift_JIS"))
    assert written(doc, out_dir) == bytes.fromhex("612C622C630A 312C322C330A 82A082C882BD2C82C62C8E840A")


def test_template_layout(spark, out_dir):
    doc = layout(rows(spark, GRID), lambda df: df.agg(F.lit("TEST OUTPUT\n").alias("line")))
    assert written(doc, out_dir) == b"TEST OUTPUT\n"


def test_nested_paths_timestamp_null(spark, out_dir):
    df = spark.createDataFrame(
        [(1, ("jose", dt.datetime(2010, 1, 5)), ("beach",)), (2, ("drew", None), ("ball",))],
        "p long, User struct<username:string,created:timestamp_ntz>, Item struct<name:string>",
    )
    doc = export(df, extract=["User.username", "User.created", "Item.name"], position="p")
    assert written(doc, out_dir) == b'jose,"2010-01-05 00:00:00",beach\ndrew,,ball\n'


def test_missing_key_and_integer_format(spark, out_dir):
    df = spark.createDataFrame(
        [(1, (1, "jose"), {"type": "beach"}), (2, (2, "drew"), {"name": "ball", "type": "fun"})],
        "p long, User struct<id:int,username:string>, Item map<string,string>",
    )
    doc = export(df, extract=[("User.id", "%d"), "User.username", "Item.name", "Item.type"], position="p")
    assert written(doc, out_dir) == b"1,jose,,beach\n2,drew,ball,fun\n"


def test_callable_column(spark, out_dir):
    df = spark.createDataFrame(
        [(1, "jose", dt.datetime(2010, 1, 5), ("beach",)), (2, "drew", None, ("ball",))],
        "p long, username string, created timestamp_ntz, item struct<name:string>",
    )
    doc = export(
        df,
        extract=["username", "created", lambda rec: F.concat(F.lit("my-"), rec["item.name"])],
        position="p",
    )
    assert written(doc, out_dir) == b'jose,"2010-01-05 00:00:00",my-beach\ndrew,,my-ball\n'


def test_special_characters(spark, out_dir):
    df = spark.createDataFrame(
        [
            (1, ("José",), (None, "äöü")),
            (2, ("Including,Comma",), ('Containing"char', "Containing'char")),
            (3, ("Some Space",), ("A\nNewline", "A\tTab")),
        ],
        "p long, User struct<username:string>, Item struct<name:string,type:string>",
    )
    doc = export(df, extract=["User.username", "Item.name", "Item.type"], position="p")
    expected = 'José,,äöü\n"Including,Comma","Containing""char",Containing\'char\n"Some Space","A\nNewline","A\tTab"\n'
    assert written(doc, out_dir) == expected.encode()


def test_association(spark, out_dir):
    from rowscribe.plans.associations import nest_one

    articles = spark.createDataFrame(
        [(1, 1, "First Article", "First Article Body", "Y"), (2, 3, "Second Article", "Second Article Body", "Y"),
         (3, 1, "Third Article", "Third Article Body", "Y")],
        "id int, author_id int, title string, body string, published string",
    )
    authors = spark.createDataFrame([(1, "mariano"), (2, "nate"), (3, "larry"), (4, "garrett")], "id int, name string")
    doc = export(nest_one(articles, authors, "author_id", "id", "author"), extract=["title", "body", "author.name"], position="id")
    assert written(doc, out_dir) == (
        b'"First Article","First Article Body",mariano\n"Second Article","Second Article Body",larry\n'
        b'"Third Article","Third Article Body",mariano\n'
    )


@pytest.mark.parametrize(
    "enclosure,expected",
    [('"', b'user,"fake apple",list,"a b c",item2\n'), ("'", b"user,'fake apple',list,'a b c',item2\n"),
     ("", b"user,fake apple,list,a b c,item2\n")],
)
def test_enclosures(spark, out_dir, enclosure, expected):
    doc = export(rows(spark, SPACES), cells="cells", position="p", dialect=Dialect(enclosure=enclosure))
    assert written(doc, out_dir) == expected


def test_null_token(spark, out_dir):
    doc = export(rows(spark, NULLS), cells="cells", position="p", dialect=Dialect(null="NULL", eol="~"))
    assert written(doc, out_dir) == b"a,b,c~1,2,NULL~you,NULL,me~"


def test_scalar_dataset_raises(spark):
    with pytest.raises(NotTabularError):
        export({"invaliddata": "invaliddata"}, select="invaliddata")


def test_unknown_dataset_raises_before_any_job(spark):
    with pytest.raises(UnknownDatasetError) as e:
        export({"a": rows(spark, GRID)}, select=["a", "b"])
    assert e.value.names == ["b"]


# derived cases


def test_footer(spark, out_dir):
    doc = export(rows(spark, [["a"]]), cells="cells", position="p", footer=["All rows", "1"])
    assert written(doc, out_dir) == b'a\n"All rows",1\n'


def test_two_datasets(spark, out_dir):
    catalog = {"one": rows(spark, [["a", "b"]]), "two": rows(spark, [["1"]])}
    doc = export(catalog, select=["one", "two"], cells="cells", position="p")
    assert written(doc, out_dir) == b"a,b\n1\n"


def test_hint_with_bom(spark, out_dir):
    doc = export(rows(spark, [["a", "b"]]), cells="cells", position="p", dialect=Dialect(delimiter=";", set_separator=True, bom=True))
    assert written(doc, out_dir) == "\ufeffsep=;\na;b\n".encode()


def test_empty_and_null_rows(spark, out_dir):
    df = spark.createDataFrame([(1, []), (2, [None]), (3, ["a"]), (4, None)], "p long, cells array<string>")
    doc = export(df, cells="cells", position="p")
    assert written(doc, out_dir) == b"\na\n"


def test_no_rows_no_bom_no_hint(spark, out_dir):
    df = rows(spark, [["a"]]).where("false")
    doc = export(df, cells="cells", position="p", dialect=Dialect(bom=True, set_separator=True))
    assert written(doc, out_dir) == b""
    assert doc.lines.count() == 0


@pytest.mark.parametrize(
    "cell,dialect,expected",
    [
        ("a\r\nb\rc", Dialect(), b'"a\nb\nc"\n'),
        ("a\nb", Dialect(newline="\r\n"), b'"a\r\nb"\n'),
        ("a\r\r\nb", Dialect(newline="\r\n"), b'"a\r\n\r\nb"\n'),
        ("a\nb", Dialect(eol="~"), b'"a~b"~'),
        ('a\\"b', Dialect(), b'"a\\"b"\n'),
        ('a\\"b', Dialect(escape=None), b'"a\\""b"\n'),
        ("a\nb", Dialect(newline=" "), b"\"a b\"\n"),
    ],
)
def test_cell_rules(spark, out_dir, cell, dialect, expected):
    doc = export(rows(spark, [[cell]]), cells="cells", position="p", dialect=dialect)
    assert written(doc, out_dir) == expected


def test_quoted_and_zero_null_tokens(spark, out_dir):
    doc = export(rows(spark, [[None, ""]]), cells="cells", position="p", dialect=Dialect(null="n a"))
    assert written(doc, out_dir + "/a") == b'"n a",\n'
    doc = export(rows(spark, [[None]]), cells="cells", position="p", dialect=Dialect(null="0"))
    assert written(doc, out_dir + "/b") == b"0\n"


def test_formatted_null(spark, out_dir):
    df = spark.createDataFrame([(1, None)], "p long, n int")
    doc = export(df, extract=[("n", "%d")], position="p", dialect=Dialect(null="NULL"))
    assert written(doc, out_dir) == b"0\n"


def test_typed_cells(spark, out_dir):
    df = spark.createDataFrame([(1, True, False, 17.0, 0.1 + 0.2)], "p long, a boolean, b boolean, c double, d double")
    doc = export(df, extract=["a", "b", "c", "d"], position="p")
    assert written(doc, out_dir) == b"1,,17,0.3\n"


@pytest.mark.parametrize(
    "policy,expected",
    [("replace", b"?\na\n"), ("drop", b"a\n")],
)
def test_unmappable_policies(spark, out_dir, policy, expected):
    doc = export(rows(spark, [["é"], ["a"]]), cells="cells", position="p", dialect=Dialect(csv_encoding="US-ASCII", on_unmappable=policy))
    assert written(doc, out_dir) == expected


def test_unmappable_error(spark, out_dir):
    from rowscribe import UnmappableError

    doc = export(rows(spark, [["é"], ["a"]]), cells="cells", position="p", dialect=Dialect(csv_encoding="US-ASCII"))
    with pytest.raises(UnmappableError) as e:
        doc.write(out_dir)
    assert [r.position for r in e.value.rows.collect()] == [1]
