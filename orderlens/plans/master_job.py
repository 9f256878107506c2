"""Jobs that build the master table and its parts from one raw export folder.

``stored_master`` is the entry point the reports use: it builds the master
table once per export (keyed by the input files), writes it to the shared work
folder and returns a scan of the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import master as mo
from orderlens.session import scratch_path
from orderlens.sources.master_store import add_version, last_version, read_master, stored_table_path
from orderlens.sources.tables import RAW_TABLES, load_tables, read_table
from orderlens.sources.timestamps import milestone_quarantine, parse_timestamps

#: The version of the master table in use, by the folder that holds its versions.
_IN_USE: dict[str, str] = {}


def stored_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table of ``data_dir``, built and stored on first use, then read back typed.

    A session stays with the version it met first until it builds one itself, so its reports agree.
    """
    root = stored_table_path(spark, "master", data_dir, RAW_TABLES)
    if root not in _IN_USE:
        _IN_USE[root] = last_version(spark, root) or add_version(spark, mo.build_master(load_tables(spark, data_dir)), root)
    return read_master(spark, _IN_USE[root])


def build_master_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the master table, store it as the newest version below ``root`` and return it read back with its types."""
    root = root or stored_table_path(spark, "master", data_dir, RAW_TABLES)
    _IN_USE[root] = add_version(spark, mo.build_master(load_tables(spark, data_dir)), root)
    return read_master(spark, _IN_USE[root])


MASTER_ORDERS_SPARK_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_status,
    {ts_purchase} AS order_purchase_timestamp,
    {ts_approved} AS order_approved_at,
    {ts_carrier} AS order_delivered_carrier_date,
    {ts_delivered} AS order_delivered_customer_date,
    {ts_estimated} AS order_estimated_delivery_date
  FROM raw_market_orders),
it AS (SELECT /*+ REPARTITION(order_id) */ DISTINCT * FROM raw_order_items),
ir AS (
  SELECT order_id, CAST(max(order_item_id) AS INT) AS order_item_count,
    CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_price,
    CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS total_freight,
    CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS avg_item_price,
    min(product_id) AS product_id, min(seller_id) AS seller_id
  FROM it GROUP BY order_id),
pr AS (
  SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment_value,
    CAST(max(payment_installments) AS INT) AS payment_installments,
    min(payment_type) AS payment_type,
    CAST(max(payment_sequential) AS INT) AS payment_methods_count
  FROM (SELECT /*+ REPARTITION(order_id) */ DISTINCT * FROM raw_order_payments) GROUP BY order_id),
rv AS (SELECT /*+ REPARTITION(order_id) */ DISTINCT order_id, review_id, review_score, review_comment_message
       FROM raw_order_reviews),
gc AS (
  SELECT geolocation_zip_code_prefix AS zip,
    CAST(sum(CAST(geolocation_lat AS DECIMAL(20,10))) AS DOUBLE) / count(geolocation_lat) AS lat,
    CAST(sum(CAST(geolocation_lng AS DECIMAL(20,10))) AS DOUBLE) / count(geolocation_lng) AS lng
  FROM raw_geolocation GROUP BY geolocation_zip_code_prefix),
j AS (
  SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
    ir.order_item_count, ir.total_price, ir.total_freight, ir.avg_item_price,
    try_divide(ir.total_freight, ir.total_price) AS freight_ratio,
    pr.total_payment_value, pr.payment_installments, pr.payment_type, pr.payment_methods_count,
    rv.review_score, rv.review_comment_message,
    p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_photos_qty,
    p.product_description_lenght AS product_description_length,
    s.seller_zip_code_prefix, s.seller_city, s.seller_state,
    g1.lat AS customer_lat, g1.lng AS customer_lng, g2.lat AS seller_lat, g2.lng AS seller_lng,
    CAST(timestampdiff(SECOND, o.order_purchase_timestamp, o.order_delivered_customer_date) AS DOUBLE) / 86400.0D
      AS delivery_time_days,
    CAST(timestampdiff(SECOND, o.order_estimated_delivery_date, o.order_delivered_customer_date) AS DOUBLE) / 86400.0D
      AS delivery_delta_days,
    p.product_category_name
  FROM o
  LEFT JOIN ir ON ir.order_id = o.order_id
  LEFT JOIN pr ON pr.order_id = o.order_id
  LEFT JOIN rv ON rv.order_id = o.order_id
  LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
  LEFT JOIN raw_products p ON p.product_id = ir.product_id
  LEFT JOIN raw_sellers s ON s.seller_id = ir.seller_id
  LEFT JOIN gc g1 ON g1.zip = c.customer_zip_code_prefix
  LEFT JOIN gc g2 ON g2.zip = s.seller_zip_code_prefix)
SELECT {columns_no_flags},
  CASE WHEN delivery_delta_days > 0 THEN 1 ELSE 0 END AS is_late,
  CASE WHEN customer_state = seller_state THEN 1 ELSE 0 END AS same_state,
  product_category_name
FROM j
"""


def build_master_table_sql(spark: SparkSession, data_dir: str, view: str = "master_orders") -> DataFrame:
    """The SQL form of the master table (smallest-value picks, raw category, 40 columns),
    published as the temporary view ``view``."""
    tables = load_tables(spark, data_dir)
    for name, df in tables.items():
        df.createOrReplaceTempView(f"raw_{name}")
    from orderlens.sources.timestamps import MILESTONE_PATTERN

    def ts(c: str) -> str:
        return f"CASE WHEN {c} RLIKE r'{MILESTONE_PATTERN}' THEN try_cast({c} AS TIMESTAMP_NTZ) END"

    flags = ("is_late", "same_state", "product_category_name")
    sql = MASTER_ORDERS_SPARK_SQL.format(
        ts_purchase=ts("order_purchase_timestamp"), ts_approved=ts("order_approved_at"),
        ts_carrier=ts("order_delivered_carrier_date"), ts_delivered=ts("order_delivered_customer_date"),
        ts_estimated=ts("order_estimated_delivery_date"),
        columns_no_flags=", ".join(c for c in mo.MASTER_SQL_COLUMNS if c not in flags))
    df = spark.sql(sql)
    df.createOrReplaceTempView(view)
    return spark.table(view)


def parse_order_timestamps(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """market_orders with the five milestones parsed (bad text to null).

    The texts that failed to parse are written to ``quarantine_path``, by default a new folder of the work folder.
    """
    order_timestamp_quarantine(spark, data_dir).write.parquet(quarantine_path or scratch_path(spark, "milestone-quarantine"))
    return parse_timestamps(read_table(spark, data_dir, "market_orders"))


def order_timestamp_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, column, raw_text) of every milestone text that failed to parse."""
    return milestone_quarantine(read_table(spark, data_dir, "market_orders"))


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.item_rollup(read_table(spark, data_dir, "order_items"), "first")


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.payment_rollup(read_table(spark, data_dir, "order_payments"), "first")


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.zip_centroids(read_table(spark, data_dir, "geolocation"))


def order_review_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.order_review_lowest(read_table(spark, data_dir, "order_reviews"))


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.delivery_metrics(read_table(spark, data_dir, "market_orders"))


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("market_orders", "customers", "order_items", "sellers", "geolocation")
    return mo.seller_customer_distance(load_tables(spark, data_dir, names))


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.category_labels(read_table(spark, data_dir, "products"),
                              read_table(spark, data_dir, "category_translation"))


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = parse_timestamps(read_table(spark, data_dir, "market_orders"), ("order_purchase_timestamp",))
    return mo.calendar_features(orders).select(
        "order_id", "purchase_hour", "purchase_dayofweek", "purchase_month", "is_weekend")
