"""Plan checks: rendering stays in JVM expressions, reads only the columns
it needs, lets filters reach the scan and adds no shuffle of its own."""

import os

from pyspark.sql import functions as F

from rowscribe import export
from rowscribe.plans.associations import nest_one
from rowscribe.sources.tables import read_table


def plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_rendering_is_jvm_only_and_unshuffled(spark, data_dir, capsys):
    arts = read_table(spark, os.path.join(data_dir, "sf0.01"), "articles")
    doc = export(arts, extract=["id", "created", "rating", "featured", "title"], position="id")
    text = plan(doc.lines, capsys)
    assert "Exchange" not in text
    assert "EvalPython" not in text and "ArrowEval" not in text
    assert "WholeStageCodegen" in text or "codegen id" in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir, capsys):
    arts = read_table(spark, os.path.join(data_dir, "sf0.01"), "articles").where(F.col("views") > 100)
    doc = export(arts, extract=["id", "title"], position="id")
    text = plan(doc.lines, capsys)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "title" in read and "id" in read and "body" not in read and "rating" not in read
    assert "GreaterThan(views,100)" in text


def test_nested_paths_prune_struct_fields(spark, data_dir, capsys):
    recs = read_table(spark, os.path.join(data_dir, "sf0.01"), "user_records")
    doc = export(recs, extract=["account.username"], keep=["rec_id"])
    read = [line for line in plan(doc.lines, capsys).splitlines() if line.startswith("ReadSchema")][0]
    assert "username" in read and "created" not in read and "tags" not in read and "extra" not in read


def test_inputs_are_dealt_out_only_on_request(spark, data_dir, capsys):
    arts = read_table(spark, os.path.join(data_dir, "sf0.01"), "articles")
    assert "Exchange" not in plan(export(arts, extract=["id"]).lines, capsys)
    assert export(arts, extract=["id"], tasks=5).lines.rdd.getNumPartitions() == 5


def test_null_keys_bypass_the_association_join(spark, data_dir, capsys):
    folder = os.path.join(data_dir, "odd")
    arts = read_table(spark, folder, "articles")
    authors = read_table(spark, folder, "authors").select("id", "name")
    nested = nest_one(arts, authors, "author_id", "id", "author")
    assert nested.count() == arts.count()
    assert plan(nested, capsys).count("ReadSchema") <= 4  # each table once, in the tree and in its details
    assert nested.where("author_id is null and author is not null").isEmpty()
    assert nested.where("author.id != author_id").isEmpty() and not nested.where("author is not null").isEmpty()


def test_partitions_unknown_after_a_shuffle(spark):
    from rowscribe.plans.partitions import known_partitions

    df = spark.range(0, 100, 1, 3)
    assert known_partitions(df) == 3
    assert known_partitions(df.groupBy((df.id % 7).alias("k")).count()) is None


def test_partitions_unknown_after_a_shuffle_without_adaptive_execution(spark):
    from rowscribe.plans.partitions import known_partitions

    df = spark.range(0, 100, 1, 3)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert known_partitions(df.where("id > 5")) == 3
        assert known_partitions(df.groupBy((df.id % 7).alias("k")).count()) is None
        assert known_partitions(df.join(df.withColumnRenamed("id", "j"), F.col("id") == F.col("j"))) is None
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
