"""Order-level rollups and the master table.

The master table has one row per order and distinct review of that order; it
is the input of every report, feature and model. Joins are all left outer
equi-joins on one key, so no order is ever dropped. Buyers are joined to the
orders, and products and sellers to the item rollup, before these meet on
``order_id``: the rows that travel for a lookup hold neither the other lookups
nor review texts. Items, payments and reviews are each hash-partitioned on
``order_id`` before de-duplication, so rollups and joins reuse that
partitioning. Small lookup sides are left to AQE to broadcast; skewed seller
and product keys are split by its skew-join handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.core import money_sum, safe_div, title_case
from orderlens.sources.timestamps import parse_timestamps

DEG = math.pi / 180.0
COORD = "decimal(20,10)"

MASTER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_count", "total_price", "total_freight", "avg_item_price", "product_id", "seller_id",
    "freight_ratio", "total_payment_value", "payment_installments", "payment_type", "payment_methods_count",
    "review_score", "review_comment_message", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_photos_qty", "product_description_length", "product_name_lenght",
    "product_category", "seller_zip_code_prefix", "seller_city", "seller_state", "customer_lat",
    "customer_lng", "seller_lat", "seller_lng", "delivery_time_days", "estimated_delivery_days",
    "delivery_delta_days", "is_late", "seller_customer_distance_km", "same_state",
)

MASTER_SQL_COLUMNS = tuple(
    c for c in MASTER_COLUMNS
    if c not in ("customer_id", "product_id", "seller_id", "product_name_lenght", "estimated_delivery_days",
                 "product_category", "seller_customer_distance_km")
) + ("product_category_name",)


def _by_order(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Hash-partition on order_id and drop copies of the same (order_id, ...) key.

    Rows equal on the key are identical copies, so de-duplicating on the key
    is exact. The de-duplication and the later per-order aggregate and joins
    all reuse the one ``order_id`` shuffle.
    """
    return df.repartition("order_id").dropDuplicates(list(key))


def item_rollup(items: DataFrame, pick: str = "first") -> DataFrame:
    """One row per order with items: count (largest item id), price and freight totals,
    mean price, primary product and seller, freight ratio (null at zero price).

    ``pick='first'`` takes product and seller from the lowest ``order_item_id``;
    ``pick='min'`` takes the smallest product and the smallest seller separately.
    """
    it = _by_order(items, ("order_id", "order_item_id"))
    if pick == "first":
        primary = F.min_by(F.struct("product_id", "seller_id"), "order_item_id")
        prim_cols = [F.col("_p.product_id").alias("product_id"), F.col("_p.seller_id").alias("seller_id")]
        aggs = [primary.alias("_p")]
    elif pick == "min":
        aggs = [F.min("product_id").alias("product_id"), F.min("seller_id").alias("seller_id")]
        prim_cols = ["product_id", "seller_id"]
    else:
        raise ValueError("pick must be 'first' or 'min'")
    out = it.groupBy("order_id").agg(
        F.max("order_item_id").cast("int").alias("order_item_count"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
        F.count("price").alias("_n"),
        *aggs,
    )
    return out.select(
        "order_id", "order_item_count", "total_price", "total_freight",
        safe_div("total_price", "_n").alias("avg_item_price"),
        *prim_cols,
        safe_div("total_freight", "total_price").alias("freight_ratio"),
    )


def payment_rollup(payments: DataFrame, pick: str = "first") -> DataFrame:
    """One row per paid order: total paid, most installments, primary type, highest sequence number."""
    pay = _by_order(payments, ("order_id", "payment_sequential"))
    if pick == "first":
        ptype = F.min_by("payment_type", "payment_sequential")
    elif pick == "min":
        ptype = F.min("payment_type")
    else:
        raise ValueError("pick must be 'first' or 'min'")
    return pay.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").cast("int").alias("payment_installments"),
        ptype.alias("payment_type"),
        F.max("payment_sequential").cast("int").alias("payment_methods_count"),
    )


def zip_centroids(geo: DataFrame) -> DataFrame:
    """One coordinate, city and state per zip prefix (means of all rows; smallest names)."""
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        (F.sum(F.col("geolocation_lat").cast(COORD)).cast("double")
         / F.count("geolocation_lat")).alias("lat"),
        (F.sum(F.col("geolocation_lng").cast(COORD)).cast("double")
         / F.count("geolocation_lng")).alias("lng"),
        F.min("geolocation_city").alias("city"),
        F.min("geolocation_state").alias("state"),
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with copies removed: (order_id, review_id) identifies a review row."""
    return _by_order(reviews, ("order_id", "review_id"))


def order_review_lowest(reviews: DataFrame) -> DataFrame:
    """One review per order: the lowest score, and the smallest comment among reviews with it
    (a null comment counts as smallest)."""
    lowest = F.min(F.struct(
        F.col("review_score").alias("s"),
        F.col("review_comment_message").isNotNull().alias("has"),
        F.col("review_comment_message").alias("c"),
    ))
    return (reviews.groupBy("order_id").agg(lowest.alias("_r"))
            .select("order_id", F.col("_r.s").alias("review_score"),
                    F.col("_r.c").alias("review_comment_message")))


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in fractional days from the exact difference in seconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e).cast("double") / F.lit(86400.0)


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Adds delivery_time_days, estimated_delivery_days, delivery_delta_days and is_late."""
    return orders.withColumns({
        "delivery_time_days": days_between("order_purchase_timestamp", "order_delivered_customer_date"),
        "estimated_delivery_days": days_between("order_purchase_timestamp", "order_estimated_delivery_date"),
        "delivery_delta_days": days_between("order_estimated_delivery_date", "order_delivered_customer_date"),
    }).withColumn("is_late", F.when(F.col("delivery_delta_days") > 0, 1).otherwise(0))


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Per order: delivery, promised and late/early days, and the lateness flag."""
    parsed = parse_timestamps(orders)
    return with_delivery_metrics(parsed).select(
        "order_id", "delivery_time_days", "estimated_delivery_days", "delivery_delta_days", "is_late")


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Haversine distance; the same arithmetic steps as the SQL form, so both agree bit for bit."""
    la1, lo1, la2, lo2 = (F.col(c) * F.lit(DEG) for c in (lat1, lng1, lat2, lng2))
    s1 = F.sin((la2 - la1) / 2)
    s2 = F.sin((lo2 - lo1) / 2)
    h = s1 * s1 + F.cos(la1) * F.cos(la2) * s2 * s2
    return F.lit(2 * 6371.0) * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))


def same_state_flag(a: str = "customer_state", b: str = "seller_state") -> Column:
    """1 when both states are present and equal as stored, else 0."""
    return F.when(F.col(a) == F.col(b), 1).otherwise(0)


def category_labels(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Readable label per raw category: English name if translated, underscores to spaces, title case."""
    cats = products.where(F.col("product_category_name").isNotNull()).select("product_category_name").distinct()
    tr = translation.dropDuplicates(["product_category_name"])
    # The translation is a fixed list of categories, bounded by the catalogue.
    joined = cats.join(F.broadcast(tr), "product_category_name", "left")
    label = title_case(F.translate(F.coalesce("product_category_name_english", "product_category_name"), "_", " "))
    return joined.select("product_category_name", label.alias("product_category"))


def _geo_side(centroids: DataFrame, prefix: str) -> DataFrame:
    return centroids.select(
        F.col("zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
        F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))


def _with_centroid(df: DataFrame, centroids: DataFrame, prefix: str) -> DataFrame:
    return df.join(_geo_side(centroids, prefix), f"{prefix}_zip_code_prefix", "left")


def build_master(tables: dict[str, DataFrame]) -> DataFrame:
    """The order-level master table (46 columns, first-item picks, translated category).

    Buyers, products and sellers are looked up while rows are narrow; only then do the parts
    of an order meet, in one shuffle each. Review texts are never shuffled again.
    """
    centroids = zip_centroids(tables["geolocation"])
    customers = _with_centroid(tables["customers"], centroids, "customer").repartition("customer_id").dropDuplicates(["customer_id"])
    labels = category_labels(tables["products"], tables["category_translation"])
    products = tables["products"].select(
        "product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", "product_photos_qty",
        F.col("product_description_lenght").alias("product_description_length"), "product_name_lenght").join(
        labels, "product_category_name", "left").drop("product_category_name").repartition("product_id").dropDuplicates(["product_id"])
    sellers = _with_centroid(tables["sellers"], centroids, "seller").repartition("seller_id").dropDuplicates(["seller_id"])

    orders = parse_timestamps(tables["market_orders"]).join(customers, "customer_id", "left")
    items = item_rollup(tables["order_items"], "first").join(products, "product_id", "left").join(sellers, "seller_id", "left")
    pays = payment_rollup(tables["order_payments"], "first")
    reviews = distinct_reviews(tables["order_reviews"]).select("order_id", "review_score", "review_comment_message")

    m = orders.join(items, "order_id", "left").join(pays, "order_id", "left").join(reviews, "order_id", "left")
    m = with_delivery_metrics(m).withColumns({
        "seller_customer_distance_km": distance_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"),
        "same_state": same_state_flag(),
    })
    return m.select(*MASTER_COLUMNS)


def seller_customer_distance(tables: dict[str, DataFrame]) -> DataFrame:
    """Per order: distance between customer and primary-seller zip centroids, and the same-state flag."""
    orders = tables["market_orders"].select("order_id", "customer_id")
    customers = tables["customers"].dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_zip_code_prefix", "customer_state")
    items = item_rollup(tables["order_items"], "first").select("order_id", "seller_id")
    sellers = tables["sellers"].dropDuplicates(["seller_id"]).select(
        "seller_id", "seller_zip_code_prefix", "seller_state")
    centroids = zip_centroids(tables["geolocation"])
    m = (orders.join(items, "order_id", "left")
         .join(customers, "customer_id", "left")
         .join(sellers, "seller_id", "left")
         .join(_geo_side(centroids, "customer"), "customer_zip_code_prefix", "left")
         .join(_geo_side(centroids, "seller"), "seller_zip_code_prefix", "left"))
    return m.select(
        "order_id", "customer_state", "seller_state",
        distance_km("customer_lat", "customer_lng", "seller_lat", "seller_lng").alias("seller_customer_distance_km"),
        same_state_flag().alias("same_state"))


def calendar_features(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Adds purchase_hour, purchase_dayofweek (Monday 0), purchase_month and is_weekend."""
    dow = F.weekday(F.col(ts))
    return df.withColumns({
        "purchase_hour": F.hour(ts).cast("int"),
        "purchase_dayofweek": dow.cast("int"),
        "purchase_month": F.month(ts).cast("int"),
        "is_weekend": F.when(dow.isin(5, 6), 1).otherwise(0),
    })


# Reference SQL (DuckDB dialect) for the master table, used to check the
# DataFrame plan. ``MASTER_ORDERS_CTES`` defines the relation ``m``; report
# checks append their own SELECT over it with ``master_query``.
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
       "THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) END")


def ts_sql(c: str) -> str:
    return _TS.format(c=c)


_DAYS = "date_diff('second', {a}, {b}) / 86400.0"
_DIST = """2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END))"""

MASTER_ORDERS_CTES = f"""
o AS (
  SELECT order_id, customer_id, order_status,
    {ts_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
    {ts_sql('order_approved_at')} AS order_approved_at,
    {ts_sql('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {ts_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
    {ts_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM market_orders),
it AS (SELECT DISTINCT * FROM order_items),
ir AS (
  SELECT order_id, CAST(max(order_item_id) AS INTEGER) AS order_item_count,
    CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_price,
    CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS total_freight,
    CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS avg_item_price,
    arg_min(product_id, order_item_id) AS product_id,
    arg_min(seller_id, order_item_id) AS seller_id
  FROM it GROUP BY order_id),
pr AS (
  SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment_value,
    CAST(max(payment_installments) AS INTEGER) AS payment_installments,
    arg_min(payment_type, payment_sequential) AS payment_type,
    CAST(max(payment_sequential) AS INTEGER) AS payment_methods_count
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
rv AS (SELECT DISTINCT order_id, review_id, review_score, review_comment_message FROM order_reviews),
gc AS (
  SELECT geolocation_zip_code_prefix AS zip,
    CAST(sum(CAST(geolocation_lat AS DECIMAL(20,10))) AS DOUBLE) / count(geolocation_lat) AS lat,
    CAST(sum(CAST(geolocation_lng AS DECIMAL(20,10))) AS DOUBLE) / count(geolocation_lng) AS lng
  FROM geolocation GROUP BY geolocation_zip_code_prefix),
cl AS (
  SELECT p.product_category_name,
    array_to_string(list_transform(regexp_extract_all(lower(replace(coalesce(t.product_category_name_english,
      p.product_category_name), '_', ' ')), '(\\p{{L}}+|[^\\p{{L}}]+)', 1), lambda r: upper(r[1]) || r[2:]), '')
      AS product_category
  FROM (SELECT DISTINCT product_category_name FROM products WHERE product_category_name IS NOT NULL) p
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
j AS (
  SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
    ir.order_item_count, ir.total_price, ir.total_freight, ir.avg_item_price, ir.product_id, ir.seller_id,
    CASE WHEN ir.total_price = 0 THEN NULL ELSE ir.total_freight / ir.total_price END AS freight_ratio,
    pr.total_payment_value, pr.payment_installments, pr.payment_type, pr.payment_methods_count,
    rv.review_score, rv.review_comment_message,
    p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_photos_qty,
    p.product_description_lenght AS product_description_length, p.product_name_lenght,
    cl.product_category,
    s.seller_zip_code_prefix, s.seller_city, s.seller_state,
    g1.lat AS customer_lat, g1.lng AS customer_lng, g2.lat AS seller_lat, g2.lng AS seller_lng,
    {_DAYS.format(a='o.order_purchase_timestamp', b='o.order_delivered_customer_date')} AS delivery_time_days,
    {_DAYS.format(a='o.order_purchase_timestamp', b='o.order_estimated_delivery_date')} AS estimated_delivery_days,
    {_DAYS.format(a='o.order_estimated_delivery_date', b='o.order_delivered_customer_date')} AS delivery_delta_days,
    p.product_category_name
  FROM o
  LEFT JOIN ir ON ir.order_id = o.order_id
  LEFT JOIN pr ON pr.order_id = o.order_id
  LEFT JOIN rv ON rv.order_id = o.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN products p ON p.product_id = ir.product_id
  LEFT JOIN cl ON cl.product_category_name = p.product_category_name
  LEFT JOIN sellers s ON s.seller_id = ir.seller_id
  LEFT JOIN gc g1 ON g1.zip = c.customer_zip_code_prefix
  LEFT JOIN gc g2 ON g2.zip = s.seller_zip_code_prefix),
jd AS (
  SELECT *, CASE WHEN delivery_delta_days > 0 THEN 1 ELSE 0 END AS is_late,
    customer_lat * {DEG!r} AS la1, customer_lng * {DEG!r} AS lo1,
    seller_lat * {DEG!r} AS la2, seller_lng * {DEG!r} AS lo2
  FROM j),
jh AS (
  SELECT *, sin((la2 - la1) / 2) * sin((la2 - la1) / 2)
      + cos(la1) * cos(la2) * sin((lo2 - lo1) / 2) * sin((lo2 - lo1) / 2) AS h
  FROM jd),
m AS (
  SELECT {', '.join(c for c in MASTER_COLUMNS if c not in ('seller_customer_distance_km', 'same_state'))},
    {_DIST} AS seller_customer_distance_km,
    CASE WHEN customer_state = seller_state THEN 1 ELSE 0 END AS same_state,
    product_category_name
  FROM jh)
"""


def master_query(select: str, ctes: str = "") -> str:
    """A DuckDB query over the master relation ``m`` plus optional extra CTEs."""
    extra = f", {ctes}" if ctes else ""
    return f"WITH {MASTER_ORDERS_CTES}{extra}\n{select}"


MASTER_ORDERS_SQL = master_query(f"SELECT {', '.join(MASTER_COLUMNS)} FROM m")

_MS = ", ".join(f"{ts_sql(c)} AS {c}" for c in (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date"))

PARSED_ORDERS_SQL = f"SELECT order_id, customer_id, order_status, {_MS} FROM market_orders"

ITEM_ROLLUP_SQL = master_query(
    "SELECT order_id, order_item_count, total_price, total_freight, avg_item_price, product_id, seller_id, "
    "CASE WHEN total_price = 0 THEN NULL ELSE total_freight / total_price END AS freight_ratio FROM ir")

PAYMENT_ROLLUP_SQL = master_query(
    "SELECT order_id, total_payment_value, payment_installments, payment_type, payment_methods_count FROM pr")

ZIP_CENTROIDS_SQL = master_query(
    "SELECT gc.zip AS zip_code_prefix, gc.lat, gc.lng, n.city, n.state FROM gc JOIN "
    "(SELECT geolocation_zip_code_prefix AS zip, min(geolocation_city) AS city, min(geolocation_state) AS state "
    "FROM geolocation GROUP BY 1) n ON n.zip = gc.zip")

ORDER_REVIEW_LOWEST_SQL = """
SELECT order_id, review_score, review_comment_message FROM (
  SELECT order_id, review_score, review_comment_message,
    row_number() OVER (PARTITION BY order_id ORDER BY review_score,
                       review_comment_message ASC NULLS FIRST) AS rn
  FROM order_reviews) WHERE rn = 1
"""

DELIVERY_METRICS_SQL = master_query(
    "SELECT order_id, delivery_time_days, estimated_delivery_days, delivery_delta_days, "
    "CASE WHEN delivery_delta_days > 0 THEN 1 ELSE 0 END AS is_late FROM ("
    f"SELECT order_id, {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_customer_date')} "
    "AS delivery_time_days, "
    f"{_DAYS.format(a='order_purchase_timestamp', b='order_estimated_delivery_date')} AS estimated_delivery_days, "
    f"{_DAYS.format(a='order_estimated_delivery_date', b='order_delivered_customer_date')} AS delivery_delta_days "
    "FROM o)")

SELLER_CUSTOMER_DISTANCE_SQL = master_query(
    "SELECT DISTINCT order_id, customer_state, seller_state, seller_customer_distance_km, same_state FROM m")

CATEGORY_LABELS_SQL = master_query("SELECT product_category_name, product_category FROM cl")

PURCHASE_CALENDAR_SQL = master_query(
    "SELECT order_id, CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour, "
    "CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek, "
    "CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month, "
    "CASE WHEN isodow(order_purchase_timestamp) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend FROM o")

_MIN_PICK_CTES = (MASTER_ORDERS_CTES
                  .replace("arg_min(product_id, order_item_id)", "min(product_id)")
                  .replace("arg_min(seller_id, order_item_id)", "min(seller_id)")
                  .replace("arg_min(payment_type, payment_sequential)", "min(payment_type)"))

MASTER_ORDERS_MIN_PICK_SQL = f"WITH {_MIN_PICK_CTES}\nSELECT {', '.join(MASTER_SQL_COLUMNS)} FROM m"
