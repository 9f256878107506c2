"""Checks that the raw tables of an export fit together before anything is built from them.

Each link is a full join of key counts: the child's rows are counted by key before the
shuffle, so a key that a third of all rows share is one row per task. What matched is summed
up on the way; only keys without a partner stay as rows of their own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Link(NamedTuple):
    child: str
    column: str
    parent: str
    parent_column: str


LINKS = (
    Link("market_orders", "customer_id", "customers", "customer_id"),
    Link("order_items", "order_id", "market_orders", "order_id"),
    Link("order_payments", "order_id", "market_orders", "order_id"),
    Link("order_reviews", "order_id", "market_orders", "order_id"),
    Link("order_items", "product_id", "products", "product_id"),
    Link("order_items", "seller_id", "sellers", "seller_id"),
    Link("products", "product_category_name", "category_translation", "product_category_name"),
    Link("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Link("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def link_counts(tables: dict[str, DataFrame], links: tuple[Link, ...] = LINKS) -> DataFrame:
    """(child, parent, key, child_rows, null_rows, unused_parent_keys) of all links.

    There is a row for each key that finds no parent, and one without a key for all other
    rows of the link. Keys compare exactly, and repeated rows count.
    """
    parts = []
    for link in links:
        rows = tables[link.child].groupBy(F.col(link.column).cast("string").alias("key")).agg(F.count("*").alias("n"))
        parents = (tables[link.parent].select(F.col(link.parent_column).cast("string").alias("parent_key"))
                   .filter("parent_key is not null").distinct())
        met = rows.join(parents, rows["key"] == parents["parent_key"], "full")
        alone = F.when(F.col("parent_key").isNull(), F.col("key"))
        parts.append(met.groupBy(alone.alias("key")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.count_if(F.col("n").isNull()).alias("unused_parent_keys"),
        ).select(F.lit(link.child).alias("child"), F.lit(link.parent).alias("parent"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unmatched_keys(counts: DataFrame) -> DataFrame:
    """(child, parent, key, rows): the keys that find no parent and how many child rows have them."""
    return counts.filter("key is not null").select("child", "parent", "key", F.col("child_rows").alias("rows"))


def link_summary(spark: SparkSession, counts: DataFrame, links: tuple[Link, ...] = LINKS) -> DataFrame:
    """One row for each link, also where its tables are empty."""
    named = spark.createDataFrame([(link.child, link.parent) for link in links], "child string, parent string")
    sums = counts.groupBy("child", "parent").agg(
        F.sum("child_rows").alias("child_rows"), F.sum("null_rows").alias("null_rows"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("child_rows"))).alias("unmatched_rows"),
        F.count("key").alias("unmatched_keys"), F.sum("unused_parent_keys").alias("unused_parent_keys"))
    return named.join(sums, ["child", "parent"], "left").na.fill(0)


LINK_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS child, '{p}' AS parent, count(*) AS child_rows, count(*) - count({k}) AS null_rows,
  count_if({k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS unmatched_rows,
  count(DISTINCT CASE WHEN {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) THEN {k} END) AS unmatched_keys,
  (SELECT count(DISTINCT {pk}) FROM {p} WHERE {pk} NOT IN (SELECT {k} FROM {c} WHERE {k} IS NOT NULL)) AS unused_parent_keys
FROM {c}""" for c, k, p, pk in LINKS)
