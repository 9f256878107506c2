"""Merging batches into the stored master table, against a build over all rows."""
from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators.master import build_master
from orderlens.plans.master_updates import merge_batch, read_merged
from orderlens.session import scratch_path
from orderlens.sources.tables import load_tables

from comparison import rows_of


def part(tables, number, parts=2):
    """A share of every table's rows, so that orders, their items and their lookup rows come apart.

    Copies of a row stay together, and so do the rows of one product, seller or customer.
    """
    return {name: df.filter(F.pmod(F.xxhash64(df.columns[0]) if name in ("customers", "products", "sellers")
                                   else F.xxhash64(*df.columns), F.lit(parts)) == number) for name, df in tables.items()}


def test_batches_equal_a_rebuild(spark, small_dir):
    tables = load_tables(spark, small_dir)
    store = scratch_path(spark, "merge-test")
    assert read_merged(spark, store).count() == 0
    merge_batch(spark, store, "a", part(tables, 0))
    assert rows_of(read_merged(spark, store)) == rows_of(build_master(part(tables, 0)))
    expected = rows_of(build_master(tables))
    assert rows_of(merge_batch(spark, store, "b", part(tables, 1))) == expected
    assert rows_of(merge_batch(spark, store, "b", part(tables, 1))) == expected


def test_stopped_merge_changes_nothing_and_can_be_repeated(spark, small_dir):
    tables = load_tables(spark, small_dir)
    store = scratch_path(spark, "merge-test")
    june = F.col("order_purchase_timestamp") < "2024-06"
    old = tables | {"market_orders": tables["market_orders"].filter(june)}
    new = {name: df.limit(0) for name, df in tables.items()} | {
        "market_orders": tables["market_orders"].filter(~june | june.isNull())}
    before = rows_of(merge_batch(spark, store, "old", old))
    files = set(read_merged(spark, store).inputFiles())
    # Made to fail after the raw rows of the other tables were written.
    broken = new | {"category_translation": tables["category_translation"].withColumn(
        "product_category_name", F.raise_error(F.lit("stopped")).cast("string"))}
    with pytest.raises(Exception, match="stopped"):
        merge_batch(spark, store, "new", broken)
    assert rows_of(read_merged(spark, store)) == before
    merged = merge_batch(spark, store, "new", new)
    assert rows_of(merged) == rows_of(build_master(tables))
    assert files & set(merged.inputFiles()), "months without changes keep their files"
