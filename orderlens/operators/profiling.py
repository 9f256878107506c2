"""First profile of a raw export: row counts, key uniqueness, nulls, fan-out distributions.

Each profile is a single aggregation pass per table (nulls of every column
are counted together), and the distributions are two chained aggregations
whose second stage works on the already-reduced per-key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.core import round_half_away

PROFILED_TABLES = ("customers", "market_orders", "order_items", "order_payments", "order_reviews",
                   "products", "sellers", "geolocation")


def table_row_counts(tables: dict[str, DataFrame], names: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    parts = [tables[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("tbl"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS tbl, count(*) AS rows FROM {n}" for n in PROFILED_TABLES)


def key_uniqueness(df: DataFrame, tbl: str, key: str) -> DataFrame:
    """total rows, distinct non-null keys, and UNIQUE or DUPLICATES (a null key gives DUPLICATES)."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct(key).alias("unique_keys")).select(
        F.lit(tbl).alias("tbl"), "total", "unique_keys",
        F.when(F.col("total") == F.col("unique_keys"), "UNIQUE").otherwise("DUPLICATES").alias("status"))


KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, count(*) AS total, count(DISTINCT {k}) AS unique_keys, "
    f"CASE WHEN count(*) = count(DISTINCT {k}) THEN 'UNIQUE' ELSE 'DUPLICATES' END AS status FROM {t}"
    for t, k in (("customers", "customer_id"), ("market_orders", "order_id")))


def milestone_null_counts(orders: DataFrame) -> DataFrame:
    """Stored nulls of three milestones (unparsed text), with the row count, in one pass."""
    return orders.agg(
        F.count_if(F.col("order_approved_at").isNull()).alias("null_approved"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("null_carrier"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("null_delivered"),
        F.count(F.lit(1)).alias("total_rows"))


MILESTONE_NULL_COUNTS_SQL = """
SELECT count_if(order_approved_at IS NULL) AS null_approved,
  count_if(order_delivered_carrier_date IS NULL) AS null_carrier,
  count_if(order_delivered_customer_date IS NULL) AS null_delivered, count(*) AS total_rows
FROM market_orders"""


def column_profile(df: DataFrame, tbl: str) -> DataFrame:
    """Type, stored null count, row and column count for every column of one table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(df.schema.fields)]
    return stats.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        F.lit(tbl).alias("tbl"), "e.column_name", "e.data_type", "e.null_count",
        F.col("_rows").alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def sample_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """A few rows to look at, as the profile shows them."""
    return df.limit(n)


def orders_per_customer(orders: DataFrame) -> DataFrame:
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_per_customer"))
    return per.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("num_customers"))


ORDERS_PER_CUSTOMER_SQL = """
SELECT orders_per_customer, count(*) AS num_customers
FROM (SELECT customer_id, count(*) AS orders_per_customer FROM market_orders GROUP BY customer_id) GROUP BY 1"""


def items_per_order(items: DataFrame) -> DataFrame:
    per = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_per_order"))
    return per.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("num_orders"))


ITEMS_PER_ORDER_SQL = """
SELECT items_per_order, count(*) AS num_orders
FROM (SELECT order_id, count(*) AS items_per_order FROM order_items GROUP BY order_id) GROUP BY 1"""


def payment_methods_per_order(payments: DataFrame) -> DataFrame:
    per = payments.groupBy("order_id").agg(F.count_distinct("payment_type").alias("methods_per_order"))
    return per.groupBy("methods_per_order").agg(F.count(F.lit(1)).alias("num_orders"))


PAYMENT_METHODS_PER_ORDER_SQL = """
SELECT methods_per_order, count(*) AS num_orders
FROM (SELECT order_id, count(DISTINCT payment_type) AS methods_per_order FROM order_payments GROUP BY order_id)
GROUP BY 1"""


def review_score_share(reviews: DataFrame) -> DataFrame:
    counts = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("cnt"))
    total = reviews.agg(F.count(F.lit(1)).alias("_total"))
    # The total is one row.
    return counts.crossJoin(F.broadcast(total)).select(
        "review_score", "cnt",
        round_half_away(F.lit(100.0) * F.col("cnt") / F.col("_total"), 1).alias("pct"))


REVIEW_SCORE_SHARE_SQL = """
SELECT review_score, count(*) AS cnt,
  (sign(100.0 * count(*) / sum(count(*)) OVER ()) * floor(abs(100.0 * count(*) / sum(count(*)) OVER ()) * 10.0 + 0.5)
   / 10.0) AS pct
FROM order_reviews GROUP BY review_score"""


def geo_zip_duplicates(geo: DataFrame, k: int = 10) -> DataFrame:
    per = geo.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("dups"))
    return per.groupBy("dups").agg(F.count(F.lit(1)).alias("num_zips")).orderBy("dups").limit(k)


GEO_ZIP_DUPLICATES_SQL = """
SELECT dups, count(*) AS num_zips
FROM (SELECT geolocation_zip_code_prefix, count(*) AS dups FROM geolocation GROUP BY 1)
GROUP BY dups ORDER BY dups LIMIT 10"""
