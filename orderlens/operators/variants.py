"""Comparing two versions of a table column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Doubles are equal if they differ by no more than this share of the larger one.
TOLERANCE = 1e-9


def _equal(a: Column, b: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.DoubleType):
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= F.lit(TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def differing_values(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key, column_name, left_value, right_value) wherever the two tables differ.

    Both have one row per key. A null differs from any value, and a missing row counts as nulls.
    """
    a, b = left.select(key, F.struct(*columns).alias("a")), right.select(key, F.struct(*columns).alias("b"))
    kinds = {f.name: f.dataType for f in left.schema.fields}
    entries = [F.when(~_equal(F.col(f"a.{c}"), F.col(f"b.{c}"), kinds[c]), F.struct(
        F.lit(c).alias("column_name"), F.col(f"a.{c}").cast("string").alias("left_value"),
        F.col(f"b.{c}").cast("string").alias("right_value"))) for c in columns]
    return a.join(b, key, "full").select(key, F.explode(F.array_compact(F.array(*entries))).alias("e")).select(key, "e.*")
