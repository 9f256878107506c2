"""Import of raw CSV exports into typed tables, with damaged records set aside.

Columns are matched by the names in each file's header, in any order. A record is rejected
whole if it has a wrong number of fields or a value that doesn't fit its column's type; it
then goes to a table of rejected records, with its text and the reason. Empty text becomes
null, all other text stays as it is, line breaks and quotes included.

A table is one CSV file or a folder of them. As a field may contain line breaks, a file is
read by one task, so large exports should come in several files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.tables import OPTIONAL_COLUMNS, RAW_TABLES, SCHEMAS, table_path

#: Inner quotes are doubled, and fields may hold line breaks.
FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}

REJECTED = "_rejected"


class Imported(NamedTuple):
    tables: dict[str, DataFrame]
    rejected: DataFrame  # table_name, record, reason


def _unfit(name: str, kind: T.DataType) -> Column:
    return F.when(F.col(name).isNotNull() & F.col(name).try_cast(kind).isNull(), F.lit(f"{name} is no {kind.simpleString()}"))


def checked_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All records of one table: its typed columns, the record's text, and why it is rejected (null if it isn't)."""
    schema = SCHEMAS[name]
    header = spark.read.options(**FORMAT).csv(path).columns
    missing = [c for c in schema.names if c not in header and c not in OPTIONAL_COLUMNS.get(name, ())]
    if missing:
        raise ValueError(f"{path} lacks {', '.join(missing)}")
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, REJECTED]])
    rows = (spark.read.options(**FORMAT, columnPruning="false", columnNameOfCorruptRecord=REJECTED)
            .schema(as_text).csv(path))
    rows = rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header], REJECTED)
    typed = [field for field in schema if field.name in header]
    reason = F.when(F.col(REJECTED).isNotNull(), F.lit("wrong number of fields")).otherwise(
        F.nullif(F.concat_ws(", ", *[_unfit(field.name, field.dataType) for field in typed]), F.lit("")))
    record = F.coalesce(REJECTED, F.to_csv(F.struct(*[F.col(f"`{c}`") for c in header]), {"quote": '"', "escape": '"'}))
    values = [(F.col(field.name).try_cast(field.dataType) if field in typed else F.lit(None).cast(field.dataType)).alias(field.name)
              for field in schema]
    return rows.select(*values, record.alias("_record"), reason.alias("_reason"))


def import_export(spark: SparkSession, source: str, target: str, names: tuple[str, ...] = RAW_TABLES) -> Imported:
    """Write the typed tables of the export in ``source``, and all rejected records, to the new folder ``target``."""
    tables = {}
    for name in names:
        records = checked_records(spark, table_path(source, name, "csv"), name)
        columns = SCHEMAS[name].names
        records.filter("_reason is null").select(*columns).write.parquet(table_path(target, name))
        tables[name] = spark.read.schema(SCHEMAS[name]).parquet(table_path(target, name))
        (records.filter("_reason is not null")
         .select(F.lit(name).alias("table_name"), F.col("_record").alias("record"), F.col("_reason").alias("reason"))
         .write.mode("append").parquet(f"{target}/rejected"))
    return Imported(tables, spark.read.schema("table_name string, record string, reason string").parquet(f"{target}/rejected"))


def column_figures(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, loaded_rows, nulls, distinct_values, characters) of each column.

    Equal values are counted before they meet, so no task gets a whole column.
    """
    def as_text(field: T.StructField) -> Column:
        # Adding zero makes minus zero the same value as zero.
        value = F.col(field.name) + F.lit(0.0) if field.dataType == T.DoubleType() else F.col(field.name)
        return F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"))

    values = table.select(F.explode(F.array(*map(as_text, table.schema))).alias("each")).groupBy("each.column_name", "each.value").agg(
        F.count("*").alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("loaded_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.col("n") * F.length("value")), F.lit(0)).alias("characters"))
    columns = table.sparkSession.createDataFrame([(f.name, f.dataType == T.StringType()) for f in table.schema],
                                                 "column_name string, is_text boolean")
    figures = columns.join(found, "column_name", "left").na.fill(0)
    return figures.select(F.lit(name).alias("table_name"), "column_name", "loaded_rows", "nulls", "distinct_values",
                          F.when(F.col("is_text"), F.col("characters")).alias("characters"))


def import_report(imported: Imported) -> DataFrame:
    """Rows loaded and rejected of each table, with the figures of each of its columns."""
    parts = [column_figures(name, table) for name, table in imported.tables.items()]
    figures = parts[0]
    for part in parts[1:]:
        figures = figures.unionByName(part)
    rejected = imported.rejected.groupBy("table_name").agg(F.count("*").alias("rejected_rows"))
    return figures.join(rejected, "table_name", "left").select(
        "table_name", "column_name", "loaded_rows", F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"), "nulls",
        "distinct_values", "characters")
