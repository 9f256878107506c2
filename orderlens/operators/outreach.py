"""Lists and figures that support and logistics teams act on.

Open orders that run late, buyers who don't come back after a bad review, and product
categories that a state's customers get from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.core import SECONDS_PER_DAY
from orderlens.operators.features import labelled_orders, order_level
from orderlens.operators.master import ITEM_ROLLUP_SQL, PARSED_ORDERS_SQL, category_labels, item_rollup, order_review_lowest
from orderlens.sources.timestamps import parse_timestamps

#: Days past the estimate, and mean review of the seller, from which an open order needs attention.
LATE_DAYS, POOR_REVIEW = 5, 3.5


def open_order_alerts(orders: DataFrame, items: DataFrame, reviews: DataFrame, as_of: str,
                      late_days: float = LATE_DAYS, poor_review: float = POOR_REVIEW) -> DataFrame:
    """Orders under way at ``as_of``, with alerts for lateness and for a poorly reviewed seller.

    The seller's mean review covers orders delivered before ``as_of``. Orders without an
    estimate or a reviewed seller get no alert.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    sold = parse_timestamps(orders).join(item_rollup(items).select("order_id", "seller_id"), "order_id", "left")
    delivered = F.col("order_delivered_customer_date")
    reviewed = labelled_orders(orders, reviews).select("order_id", "review_score")
    sellers = (sold.filter((delivered < now) & F.col("seller_id").isNotNull()).join(reviewed, "order_id")
               .groupBy("seller_id").agg(F.avg("review_score").alias("seller_avg_review")))
    under_way = sold.filter((F.col("order_purchase_timestamp") <= now)
                            & ~F.col("order_status").isin("canceled", "unavailable")
                            & ((delivered > now) | (delivered.isNull() & (F.col("order_status") != "delivered"))))
    past = F.timestamp_diff("SECOND", "order_estimated_delivery_date", now) / SECONDS_PER_DAY
    return under_way.join(sellers, "seller_id", "left").select(
        "order_id", "seller_id", past.alias("days_past_estimate"), "seller_avg_review",
        F.coalesce(past > late_days, F.lit(False)).alias("late_alert"),
        F.coalesce(F.col("seller_avg_review") < poor_review, F.lit(False)).alias("seller_alert"))


def open_order_alerts_sql(as_of: str) -> str:
    return f"""
WITH o AS ({PARSED_ORDERS_SQL}), i AS ({ITEM_ROLLUP_SQL}),
sold AS (SELECT o.*, i.seller_id FROM o LEFT JOIN i USING (order_id)),
low AS (SELECT order_id, min(review_score) AS score FROM order_reviews GROUP BY order_id),
s AS (SELECT seller_id, avg(score) AS seller_avg_review FROM sold JOIN low USING (order_id)
      WHERE order_status = 'delivered' AND order_delivered_customer_date < TIMESTAMP '{as_of}' GROUP BY seller_id),
f AS (SELECT order_id, sold.seller_id, seller_avg_review,
        date_diff('second', order_estimated_delivery_date, TIMESTAMP '{as_of}') / 86400.0::DOUBLE AS days_past_estimate
      FROM sold LEFT JOIN s ON s.seller_id = sold.seller_id
      WHERE order_purchase_timestamp <= TIMESTAMP '{as_of}' AND order_status NOT IN ('canceled', 'unavailable')
        AND (order_delivered_customer_date > TIMESTAMP '{as_of}'
             OR order_delivered_customer_date IS NULL AND order_status <> 'delivered'))
SELECT order_id, seller_id, days_past_estimate, seller_avg_review, coalesce(days_past_estimate > {LATE_DAYS}, false) AS late_alert,
  coalesce(seller_avg_review < {POOR_REVIEW}, false) AS seller_alert
FROM f"""


def repeat_buyers_after_review(orders: DataFrame, customers: DataFrame, reviews: DataFrame, days: int = 180) -> DataFrame:
    """Share of new buyers who order again within ``days``, by month and by how they reviewed their first order.

    Buyers whose first order is too recent to tell are left out. Only each buyer's first two
    orders leave a task, so buyers with very many orders cost no more than others.
    """
    buyers = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_unique_id")
    bought = (parse_timestamps(orders.select("order_id", "customer_id", "order_purchase_timestamp"), ("order_purchase_timestamp",))
              .filter("order_purchase_timestamp is not null").join(buyers, "customer_id"))
    latest = bought.agg(F.max("order_purchase_timestamp").alias("latest"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    order = F.struct("order_purchase_timestamp", "order_id")
    first_two = (bought.withColumn("place", F.row_number().over(in_order)).filter("place <= 2").groupBy("customer_unique_id")
                 .agg(F.min(order).alias("first"), F.max(F.when(F.col("place") == 2, F.col("order_purchase_timestamp"))).alias("second"))
                 .select("first.*", "second"))
    within = F.expr(f"INTERVAL '{days}' DAY")
    first = F.col("order_purchase_timestamp")
    # The latest purchase is one row.
    old_enough = first_two.crossJoin(F.broadcast(latest)).filter(first + within <= F.col("latest"))
    lowest = order_review_lowest(reviews).select("order_id", "review_score")
    outcome = F.when(F.col("review_score").isNull(), "none").when(F.col("review_score") <= 2, "negative").otherwise("other")
    return (old_enough.join(lowest, "order_id", "left")
            .groupBy(F.date_format(first, "yyyy-MM").alias("month"), outcome.alias("outcome"))
            .agg(F.count("*").alias("buyers"), F.count_if(F.col("second") <= first + within).alias("returned"))
            .withColumn("return_pct", 100.0 * F.col("returned") / F.col("buyers")))


REPEAT_BUYERS_AFTER_REVIEW_SQL = f"""
WITH o AS (SELECT customer_unique_id AS buyer, order_id, order_purchase_timestamp AS bought
           FROM ({PARSED_ORDERS_SQL}) JOIN customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
f AS (SELECT buyer, arg_min(order_id, (bought, order_id)) AS order_id, min(bought) AS bought FROM o GROUP BY buyer),
r AS (SELECT order_id, min(review_score) AS score FROM order_reviews GROUP BY order_id),
b AS (SELECT f.bought, CASE WHEN score IS NULL THEN 'none' WHEN score <= 2 THEN 'negative' ELSE 'other' END AS outcome,
        EXISTS (SELECT 1 FROM o WHERE o.buyer = f.buyer AND o.order_id <> f.order_id
                AND o.bought <= f.bought + INTERVAL 180 DAY) AS again
      FROM f LEFT JOIN r USING (order_id) WHERE f.bought + INTERVAL 180 DAY <= (SELECT max(bought) FROM o))
SELECT strftime(bought, '%Y-%m') AS month, outcome, count(*) AS buyers, count_if(again) AS returned,
  100.0::DOUBLE * count_if(again) / count(*) AS return_pct
FROM b GROUP BY 1, 2"""


def regional_fulfilment_gaps(m: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
                             translation: DataFrame) -> DataFrame:
    """Per customer state and category: delivered orders, those from other states, and how many local sellers there are."""
    fields = ("order_id", "order_status", "customer_state", "seller_state", "product_category",
              "seller_customer_distance_km", "delivery_time_days")
    sold = order_level(m.select(*fields)).filter(
        "order_status = 'delivered' and customer_state is not null and product_category is not null")
    cross = F.col("seller_state") != F.col("customer_state")
    gaps = sold.groupBy("customer_state", "product_category").agg(
        F.count("*").alias("orders"), F.count_if(cross).alias("cross_state_orders"),
        F.avg(F.when(cross, F.col("seller_customer_distance_km"))).alias("avg_cross_km"),
        F.avg(F.when(cross, F.col("delivery_time_days"))).alias("avg_cross_days"))
    labels = products.dropDuplicates(["product_id"]).select("product_id", "product_category_name").join(
        F.broadcast(category_labels(products, translation)), "product_category_name").select("product_id", "product_category")
    # Each seller's products once: far fewer rows than items.
    offers = (items.select("seller_id", "product_id").distinct().join(labels, "product_id").select("seller_id", "product_category").distinct()
              .join(sellers.dropDuplicates(["seller_id"]).select("seller_id", F.col("seller_state").alias("customer_state")), "seller_id"))
    local = offers.groupBy("customer_state", "product_category").agg(F.count("*").alias("local_sellers"))
    return gaps.join(local, ["customer_state", "product_category"], "left").na.fill(0, ["local_sellers"])
