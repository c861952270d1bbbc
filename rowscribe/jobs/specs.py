"""Jobs driven by the table of export option sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.jobs.common import output_dir, table
from rowscribe.plans.specs import bad_delimiter, bad_enclosure, plan_spec, validate_specs

EXPORTABLE = ("articles", "authors", "user_records", "sheet_rows")
POSITIONS = {"articles": "id", "authors": "id", "user_records": None, "sheet_rows": ["sheet_id", "row_no"]}
CELLS = {"sheet_rows": "cells"}


def _specs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "export_specs")


def _datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: table(spark, folder, name) for name in EXPORTABLE}


def reject_bad_enclosure(spark: SparkSession, folder: str) -> DataFrame:
    """Per option set: rejected when its quoting options cannot work."""
    specs = _specs(spark, folder)
    rejected = bad_enclosure(F.col("enclosure")) | bad_delimiter(F.col("delimiter"), F.col("enclosure"))
    return specs.select(F.col("spec_id").cast("string").alias("name"), rejected.alias("rejected"))


def validate_export_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every option set, before any export runs."""
    schemas = {name: df.schema for name, df in _datasets(spark, folder).items()}
    return validate_specs(_specs(spark, folder), schemas)


def export_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid option set; each writes its own document.

    The option-set table is configuration (a handful of rows), so it is read
    on the driver to plan one distributed export per valid row.  Returns the
    records of all documents as (spec_id, section, dataset, position,
    line_hex).
    """
    datasets = _datasets(spark, folder)
    specs = _specs(spark, folder)
    checked = validate_specs(specs, {n: df.schema for n, df in datasets.items()})
    valid = specs.join(checked.where("valid").select("spec_id"), "spec_id").orderBy("spec_id").collect()
    out = output_dir(spark, "export_by_spec")
    # all are planned before any is written, so one that can't run leaves no others behind
    planned = [(row.spec_id, plan_spec(row.asDict(recursive=False), datasets, POSITIONS, CELLS)) for row in valid]
    result = None
    for spec_id, doc in planned:
        doc.write(f"{out}/spec_id={spec_id}")
        part = doc.hex_lines().select(F.lit(spec_id).cast("long").alias("spec_id"), "section", "dataset", "position", "line_hex")
        result = part if result is None else result.unionByName(part)
    if result is None:
        return spark.createDataFrame([], "spec_id bigint, section int, dataset int, position bigint, line_hex string")
    return result
