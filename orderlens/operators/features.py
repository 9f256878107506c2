"""Labels and model features for predicting a negative review.

Every fitted step (medians, dummy levels, target encodings, scaling) learns
only from training rows and is applied to train and test alike. Splits and
folds rank orders by md5(seed, order_id) within each class, which is
repeatable and independent of partitioning; the ranks come from the bucketed
helper, so the two classes never sit in two giant window partitions.

Seller history ``as_of`` an order is a running sum over the union of
outcome events (at delivery) and query events (at purchase), ordered per
seller by time; the running sums are bucketed, so one seller holding a large
share of all orders is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.core import keyed_hash, round_half_away
from orderlens.operators.master import MASTER_COLUMNS, calendar_features, master_query, order_review_lowest
from orderlens.operators.ranking import column_medians, global_row_number, running_sums
from orderlens.operators.reports import r_sql

REVIEW_COLUMNS = ("review_score", "review_comment_message")

FEATURE_NAMES = (
    "delivery_time_days", "estimated_delivery_days", "delivery_delta_days", "is_late",
    "order_item_count", "total_price", "total_freight", "freight_ratio", "avg_item_price",
    "payment_installments", "payment_methods_count",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "product_photos_qty",
    "seller_avg_review", "seller_order_count", "seller_avg_delivery_time", "seller_negative_pct",
    "seller_customer_distance_km", "same_state",
    "purchase_hour", "purchase_dayofweek", "purchase_month", "is_weekend",
    "payment_type_credit_card", "payment_type_debit_card", "payment_type_unknown", "payment_type_voucher",
    "product_category_encoded", "customer_state_encoded", "seller_state_encoded",
)
SELLER_FEATURES = ("seller_avg_review", "seller_order_count", "seller_avg_delivery_time", "seller_negative_pct")
ENCODED_COLUMNS = ("product_category", "customer_state", "seller_state")
#: What the features of a labelled order are made of.
FEATURE_INPUTS = ("order_id", "is_negative_review", "review_score", "seller_id", "order_purchase_timestamp",
                  "order_delivered_customer_date", "payment_type", *ENCODED_COLUMNS,
                  *(c for c in FEATURE_NAMES if c in MASTER_COLUMNS))
MEDIAN_COLUMNS = ("delivery_time_days", "delivery_delta_days", "product_weight_g", "product_photos_qty",
                  "seller_customer_distance_km")
STANDARDIZE_COLUMNS = ("delivery_time_days", "estimated_delivery_days", "delivery_delta_days", "is_late",
                       "order_item_count", "total_price", "total_freight", "freight_ratio", "avg_item_price")


# ---------------------------------------------------------------- labels
def labelled_orders(orders: DataFrame, reviews: DataFrame, max_negative: int = 2) -> DataFrame:
    """Delivered orders with a review: lowest score and the 0/1 negative-review target."""
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    low = order_review_lowest(reviews).select("order_id", "review_score")
    return delivered.join(low, "order_id").select(
        "order_id", "review_score",
        F.when(F.col("review_score") <= max_negative, 1).otherwise(0).alias("is_negative_review"))


def order_level(m: DataFrame) -> DataFrame:
    """One row per order of the master table with its order-level fields (review columns dropped)."""
    return m.drop(*REVIEW_COLUMNS).dropDuplicates(["order_id"])


def labelled_rows(m: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each labelled order with its order-level master fields."""
    return labelled.join(order_level(m), "order_id", "left")


# ---------------------------------------------------------------- seller history
def _secs(c: str) -> Column:
    return F.round(F.col(c) * F.lit(86400.0)).cast("bigint")


def seller_features_full(rows: DataFrame) -> DataFrame:
    """Seller figures over all labelled rows, joined back to each order (includes its own label)."""
    s = rows.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.avg("review_score").alias("_avg"), F.count(F.lit(1)).alias("seller_order_count"),
        F.sum(_secs("delivery_time_days")).alias("_secs"), F.count("delivery_time_days").alias("_nd"),
        F.avg("is_negative_review").alias("_neg"))
    s = s.select("seller_id", round_half_away(F.col("_avg"), 4).alias("seller_avg_review"),
                 "seller_order_count",
                 round_half_away(F.try_divide(F.col("_secs").cast("double"), F.nullif("_nd", F.lit(0)).cast("double"))
                                 / 86400.0, 4).alias("seller_avg_delivery_time"),
                 round_half_away(F.col("_neg"), 4).alias("seller_negative_pct"))
    return rows.select("order_id", "seller_id").join(s, "seller_id", "left").select("order_id", *SELLER_FEATURES)


def _epoch_secs(c: str) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def seller_history_events(rows: DataFrame) -> DataFrame:
    """Per (seller, instant) the labelled outcomes known from then on, and the orders bought then.

    Outcome rows sit at 2*delivered_seconds + 1 and purchase rows at
    2*purchase_seconds, so an outcome delivered in the same second as a purchase
    is not yet history for it (history is strictly before the purchase).
    """
    s = rows.where(F.col("seller_id").isNotNull())
    outcomes = s.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "seller_id", (_epoch_secs("order_delivered_customer_date") * 2 + 1).alias("t"),
        F.lit(1).cast("bigint").alias("n"), F.col("review_score").cast("bigint").alias("score"),
        F.coalesce(_secs("delivery_time_days"), F.lit(0)).alias("secs"),
        F.col("delivery_time_days").isNotNull().cast("bigint").alias("nd"),
        F.col("is_negative_review").cast("bigint").alias("neg"))
    queries = s.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "seller_id", (_epoch_secs("order_purchase_timestamp") * 2).alias("t"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("n", "score", "secs", "nd", "neg")])
    return outcomes.unionByName(queries).groupBy("seller_id", "t").agg(
        *[F.sum(c).alias(c) for c in ("n", "score", "secs", "nd", "neg")])


def seller_features_as_of(rows: DataFrame, buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Leak-free seller figures per labelled order, and the final per-seller totals for scoring."""
    ev = seller_history_events(rows)
    run = running_sums(ev, ["seller_id"], "t", ["n", "score", "secs", "nd", "neg"], buckets=buckets,
                       small_groups=False)
    at = rows.select("order_id", "seller_id", (_epoch_secs("order_purchase_timestamp") * 2).alias("t"))
    j = at.join(run.select("seller_id", "t", "cum_n", "cum_score", "cum_secs", "cum_nd", "cum_neg"),
                ["seller_id", "t"], "left")
    n = F.coalesce(F.col("cum_n"), F.lit(0))
    has = n > 0
    feats = j.select(
        "order_id",
        F.when(has, round_half_away(F.col("cum_score") / n, 4)).alias("seller_avg_review"),
        n.cast("bigint").alias("seller_order_count"),
        F.when(F.col("cum_nd") > 0, round_half_away(F.col("cum_secs") / F.col("cum_nd") / 86400.0, 4))
        .alias("seller_avg_delivery_time"),
        F.when(has, round_half_away(F.col("cum_neg") / n, 4)).alias("seller_negative_pct"))
    totals = ev.groupBy("seller_id").agg(*[F.sum(c).alias(c) for c in ("n", "score", "secs", "nd", "neg")]).select(
        "seller_id", round_half_away(F.col("score") / F.col("n"), 4).alias("seller_avg_review"),
        F.col("n").alias("seller_order_count"),
        round_half_away(F.try_divide(F.col("secs").cast("double"), F.nullif("nd", F.lit(0)).cast("double")) / 86400.0,
                        4).alias("seller_avg_delivery_time"),
        round_half_away(F.col("neg") / F.col("n"), 4).alias("seller_negative_pct")).where(
        F.col("seller_order_count") > 0)
    return feats, totals


# ---------------------------------------------------------------- split and folds
def hash_rank(df: DataFrame, label: str, key: str, seed: str) -> DataFrame:
    """1-based rank of each row within its class by md5(seed, key), then key."""
    h = keyed_hash(seed, key)
    ranked = df.withColumns({"_h": h, "_hn": F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint")})
    return global_row_number(ranked, [label], "_hn", ["_h", key]).drop("_h", "_hn")


def stratified_split(labelled: DataFrame, label: str = "is_negative_review", key: str = "order_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(test_size * n_c) test rows per class, chosen uniformly by keyed hash."""
    ranked = hash_rank(labelled.select(key, label), label, key, str(seed))
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # Two classes.
    j = ranked.join(F.broadcast(sizes), label)
    # Exact decimal product, so ceil(0.2 * 35) is 7 and not 8.
    quota = F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(str(test_size)).cast("decimal(10,6)"))
    return j.select(key, label, F.when(F.col("row_number") <= quota, "test").otherwise("train").alias("split"))


def stratified_folds(train: DataFrame, label: str = "is_negative_review", key: str = "order_id",
                     k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 per training row; within each class fold sizes differ by at most one."""
    ranked = hash_rank(train.select(key, label), label, key, f"fold|{seed}")
    return ranked.select(key, label, ((F.col("row_number") - 1) % k).cast("int").alias("fold"))


def class_weights(train: DataFrame, label: str = "is_negative_review") -> DataFrame:
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = train.agg(F.count(F.lit(1)).alias("_t"))
    # One-row total.
    return counts.crossJoin(F.broadcast(total)).select(
        label, "n", (F.col("_t") / (2.0 * F.col("n"))).alias("weight"))


# ---------------------------------------------------------------- fitted preprocessing
def fit_medians(train: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Exact interpolated median per column over training rows: (feature, median)."""
    return train.sparkSession.createDataFrame(list(column_medians(train, cols).items()), "feature string, median double")


def apply_medians(df: DataFrame, medians: dict[str, float | None], cols: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double"))
                           for c in cols})


def fit_levels(train: DataFrame, col: str) -> list[str]:
    """Sorted distinct training levels (nulls as 'unknown'); a short list such as payment types."""
    vals = train.select(F.coalesce(F.col(col), F.lit("unknown")).alias("v")).distinct().collect()
    return sorted(r["v"] for r in vals)


def one_hot(df: DataFrame, col: str, levels: list[str], prefix: str | None = None) -> DataFrame:
    """A 0/1 column per training level except the first; unseen levels are 0 everywhere."""
    prefix = prefix or f"{col}_"
    v = F.coalesce(F.col(col), F.lit("unknown"))
    return df.withColumns({f"{prefix}{lvl}": F.when(v == lvl, 1).otherwise(0) for lvl in levels[1:]})


def fit_target_encoding(train: DataFrame, cols: tuple[str, ...], target: str = "is_negative_review",
                        smoothing: float = 10.0) -> DataFrame:
    """(column, level, encoding) plus the global mean per column as level null.

    encoding = (sum + s * global) / (n + s), i.e. (n * mean + s * global) / (n + s).
    """
    g = train.agg(F.avg(target).alias("g"))
    parts = []
    for c in cols:
        lv = train.groupBy(F.coalesce(F.col(c), F.lit("unknown")).alias("level")).agg(
            F.sum(target).alias("s"), F.count(F.lit(1)).alias("n"))
        # One-row mean.
        enc = lv.crossJoin(F.broadcast(g)).select(F.lit(c).alias("column"), "level",
                                     ((F.col("s") + smoothing * F.col("g")) / (F.col("n") + smoothing)).alias("enc"))
        parts.append(enc.unionByName(g.select(F.lit(c).alias("column"), F.lit(None).cast("string").alias("level"),
                                              F.col("g").alias("enc"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A few hundred rows, which every later step reads again.
    return out.coalesce(1)


def apply_target_encoding(df: DataFrame, encodings: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Replace each column's level by its encoding; unseen levels get the global mean.

    The encoding table has one row per training level of a few categorical
    columns (categories, states), so it is broadcast.
    """
    out = df
    for c in cols:
        e = encodings.where(F.col("column") == c)
        lv = e.where(F.col("level").isNotNull()).select(F.col("level").alias(f"_l_{c}"), F.col("enc").alias(f"_e_{c}"))
        gm = e.where(F.col("level").isNull()).select(F.col("enc").alias(f"_g_{c}"))
        out = (out.withColumn(f"_l_{c}", F.coalesce(F.col(c), F.lit("unknown")))
               .join(F.broadcast(lv), f"_l_{c}", "left").crossJoin(F.broadcast(gm))
               .withColumn(f"{c}_encoded", F.coalesce(F.col(f"_e_{c}"), F.col(f"_g_{c}")))
               .drop(f"_l_{c}", f"_e_{c}", f"_g_{c}"))
    return out


def fit_scaler(train: DataFrame, cols: tuple[str, ...]) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population standard deviation per column (one aggregation row)."""
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def z_expr(c: str, mean: float | None, sd: float | None) -> Column:
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return x - F.lit(mean)
    return (x - F.lit(mean)) / F.lit(sd)


# ---------------------------------------------------------------- the feature matrix
def base_features(rows: DataFrame, seller_feats: DataFrame) -> DataFrame:
    """Labelled rows with seller history and calendar fields attached."""
    r = rows.join(seller_feats, "order_id", "left")
    return calendar_features(r)


def with_split(rows: DataFrame, split: DataFrame) -> DataFrame:
    return rows.join(split.select("order_id", "split"), "order_id")


class FittedPreprocessing:
    """The fitted steps of the feature matrix: medians, dummy levels, encodings, scaler.

    Small by construction (one value per feature or per category level), so it
    is kept on the driver and saved beside the model as JSON and Parquet.
    """

    def __init__(self, medians, levels, encodings, scaler, names=FEATURE_NAMES):
        self.medians = medians
        self.levels = levels
        self.encodings = encodings
        self.scaler = scaler
        self.names = tuple(names)

    def transform(self, rows: DataFrame) -> DataFrame:
        df = one_hot(rows, "payment_type", self.levels)
        for lvl in ("credit_card", "debit_card", "unknown", "voucher"):
            col = f"payment_type_{lvl}"
            if col not in df.columns:
                df = df.withColumn(col, F.lit(0))
        df = apply_target_encoding(df, self.encodings, ENCODED_COLUMNS)
        df = apply_medians(df, self.medians, self.names)
        zs = [z_expr(c, *self.scaler[c]) for c in self.names]
        return df.withColumn("features", F.array(*zs))

    def save(self, spark, path: str) -> None:
        import json

        meta = {"medians": self.medians, "levels": self.levels,
                "scaler": {k: list(v) for k, v in self.scaler.items()}, "names": list(self.names)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(
            path + "/meta")
        self.encodings.write.parquet(path + "/encodings")

    @classmethod
    def load(cls, spark, path: str) -> "FittedPreprocessing":
        import json

        meta = json.loads(spark.read.text(path + "/meta").first()[0])
        enc = spark.read.parquet(path + "/encodings")
        return cls(meta["medians"], meta["levels"], enc, {k: tuple(v) for k, v in meta["scaler"].items()},
                   meta["names"])


def fit_preprocessing(train_rows: DataFrame, names: tuple[str, ...] = FEATURE_NAMES) -> FittedPreprocessing:
    """Fit dummies, encodings, medians and the scaler on training rows only."""
    levels = fit_levels(train_rows, "payment_type")
    enc = fit_target_encoding(train_rows, ENCODED_COLUMNS).cache()
    df = one_hot(train_rows, "payment_type", levels)
    for lvl in ("credit_card", "debit_card", "unknown", "voucher"):
        if f"payment_type_{lvl}" not in df.columns:
            df = df.withColumn(f"payment_type_{lvl}", F.lit(0))
    df = apply_target_encoding(df, enc, ENCODED_COLUMNS)
    med = {r["feature"]: r["median"] for r in fit_medians(df, names).collect()}
    filled = apply_medians(df, med, names)
    scaler = fit_scaler(filled, names)
    return FittedPreprocessing(med, levels, enc, scaler, names)


def feature_matrix(rows: DataFrame, split: DataFrame, seller_feats: DataFrame
                   ) -> tuple[DataFrame, FittedPreprocessing]:
    """(order_id, split, is_negative_review, features array<double>) and the fitted preprocessing."""
    base = with_split(base_features(rows, seller_feats), split)
    prep = fit_preprocessing(base.where(F.col("split") == "train"))
    out = prep.transform(base).select("order_id", "split", "is_negative_review", "features")
    return out, prep


# Reference SQL (DuckDB dialect) for the label, split and seller-history steps.

LABELLED_CTES = """
lab AS (SELECT o.order_id, r.review_score, CASE WHEN r.review_score <= 2 THEN 1 ELSE 0 END AS is_negative_review
  FROM market_orders o JOIN (SELECT order_id, min(review_score) AS review_score FROM order_reviews GROUP BY 1) r
  ON r.order_id = o.order_id WHERE o.order_status = 'delivered'),
ol AS (SELECT DISTINCT ON (order_id) * EXCLUDE (review_score, review_comment_message) FROM m),
rows AS (SELECT lab.*, ol.* EXCLUDE (order_id) FROM lab LEFT JOIN ol ON ol.order_id = lab.order_id),
sp AS (SELECT order_id, is_negative_review, CASE WHEN row_number() OVER (PARTITION BY is_negative_review
  ORDER BY md5('42|' || order_id), order_id) <= ceil(0.2 * count(*) OVER (PARTITION BY is_negative_review))
  THEN 'test' ELSE 'train' END AS split FROM lab),
tr AS (SELECT rows.*, sp.split FROM rows JOIN sp ON sp.order_id = rows.order_id)"""

LABELLED_ORDERS_SQL = master_query("SELECT order_id, review_score, is_negative_review FROM lab", ctes=LABELLED_CTES)

STRATIFIED_SPLIT_SQL = master_query("SELECT order_id, is_negative_review, split FROM sp", ctes=LABELLED_CTES)

STRATIFIED_FOLDS_SQL = master_query("""
SELECT order_id, is_negative_review, CAST((row_number() OVER (PARTITION BY is_negative_review
  ORDER BY md5('fold|42|' || order_id), order_id) - 1) % 5 AS INTEGER) AS fold
FROM sp WHERE split = 'train'""", ctes=LABELLED_CTES)

CLASS_WEIGHTS_SQL = master_query("""
SELECT is_negative_review, count(*) AS n, CAST(sum(count(*)) OVER () AS DOUBLE) / (2.0 * count(*)) AS weight
FROM sp WHERE split = 'train' GROUP BY 1""", ctes=LABELLED_CTES)

_SECS = "round(delivery_time_days * 86400.0)"

SELLER_FEATURES_FULL_SQL = master_query(f"""
SELECT r.order_id, s.seller_avg_review, s.seller_order_count, s.seller_avg_delivery_time, s.seller_negative_pct
FROM rows r LEFT JOIN (
  SELECT seller_id, {r_sql('avg(review_score)', 4)} AS seller_avg_review, count(*) AS seller_order_count,
    {r_sql(f'CAST(sum({_SECS}) AS DOUBLE) / nullif(count(delivery_time_days), 0) / 86400.0', 4)}
      AS seller_avg_delivery_time,
    {r_sql('avg(is_negative_review)', 4)} AS seller_negative_pct
  FROM rows WHERE seller_id IS NOT NULL GROUP BY seller_id) s ON s.seller_id = r.seller_id""", ctes=LABELLED_CTES)

SELLER_FEATURES_AS_OF_SQL = master_query(f"""
SELECT a.order_id,
  CASE WHEN count(b.order_id) > 0 THEN {r_sql('CAST(sum(b.review_score) AS DOUBLE) / count(b.order_id)', 4)} END
    AS seller_avg_review,
  count(b.order_id) AS seller_order_count,
  CASE WHEN count(b.delivery_time_days) > 0 THEN
    {r_sql('CAST(sum(round(b.delivery_time_days * 86400.0)) AS DOUBLE) / count(b.delivery_time_days) / 86400.0', 4)}
    END AS seller_avg_delivery_time,
  CASE WHEN count(b.order_id) > 0 THEN
    {r_sql('CAST(sum(b.is_negative_review) AS DOUBLE) / count(b.order_id)', 4)} END AS seller_negative_pct
FROM rows a LEFT JOIN rows b ON b.seller_id = a.seller_id
  AND b.order_delivered_customer_date < a.order_purchase_timestamp
GROUP BY a.order_id""", ctes=LABELLED_CTES)

TARGET_ENCODE_SQL = master_query(" ".join([
    "SELECT t.order_id,",
    ", ".join(f"coalesce(e_{c}.enc, g.g) AS {c}_encoded" for c in ENCODED_COLUMNS),
    "FROM tr t CROSS JOIN (SELECT avg(is_negative_review) AS g FROM tr WHERE split = 'train') g",
    " ".join(f"""LEFT JOIN (SELECT coalesce({c}, 'unknown') AS lvl,
      (sum(is_negative_review) + 10.0 * (SELECT avg(is_negative_review) FROM tr WHERE split = 'train'))
      / (count(*) + 10.0) AS enc FROM tr WHERE split = 'train' GROUP BY 1) e_{c}
      ON e_{c}.lvl = coalesce(t.{c}, 'unknown')""" for c in ENCODED_COLUMNS)]), ctes=LABELLED_CTES)

ONE_HOT_PAYMENT_TYPE_SQL = master_query("""
SELECT t.order_id, 'payment_type_' || l.lvl AS column_name,
  CASE WHEN coalesce(t.payment_type, 'unknown') = l.lvl THEN 1 ELSE 0 END AS value
FROM tr t CROSS JOIN (SELECT lvl FROM (SELECT DISTINCT coalesce(payment_type, 'unknown') AS lvl FROM tr
  WHERE split = 'train') ORDER BY lvl OFFSET 1) l""", ctes=LABELLED_CTES)


def _median_sql(cols: tuple[str, ...]) -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM tr "
                               f"WHERE split = 'train' AND {c} IS NOT NULL" for c in cols)
    pos = "((n - 1) * 0.5)"
    lo = f"max(CASE WHEN rn = floor({pos}) THEN v END)"
    hi = f"max(CASE WHEN rn = ceil({pos}) THEN v END)"
    return f"""med AS (SELECT feature, {lo} + ({hi} - {lo}) * ({pos} - floor({pos})) AS median FROM (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS rn,
    count(*) OVER (PARTITION BY feature) AS n FROM ({parts})) GROUP BY feature, n)"""


IMPUTE_MEDIAN_SQL = master_query(
    "SELECT t.order_id, " + ", ".join(
        f"coalesce(CAST(t.{c} AS DOUBLE), (SELECT median FROM med WHERE feature = '{c}')) AS {c}"
        for c in MEDIAN_COLUMNS) + " FROM tr t",
    ctes=LABELLED_CTES + ",\n" + _median_sql(MEDIAN_COLUMNS))
