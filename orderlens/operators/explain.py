"""Model explanations: Shapley attributions, importance rankings, dependence data, extreme cases,
partial dependence and tree importances.

For a model whose margin is linear, z = b + sum_f w_f x_f, the exact Shapley
value of feature f against a background set is w_f (x_f - mean_f) and the base
value is the mean margin; ``linear_shap`` computes it with one aggregation
(the background means) and a narrow projection. Attributions are long
``(order_id, feature, value, shap)`` rows, so rankings are plain aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import linear_quantiles


def linear_shap(rows: DataFrame, intercept: float, weights: dict[str, float], background: DataFrame | None = None,
                key: str = "order_id") -> tuple[DataFrame, float]:
    """Exact Shapley values of a linear margin: (key, feature, value, shap) rows and the base value."""
    bg = background if background is not None else rows
    means = bg.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in weights]).first()
    base = float(intercept) + sum(w * (means[f] or 0.0) for f, w in weights.items())
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                        (F.lit(float(w)) * (F.col(f).cast("double") - F.lit(means[f]))).alias("shap"))
               for f, w in weights.items()]
    long = rows.select(key, F.explode(F.array(*entries)).alias("x")).select(key, "x.feature", "x.value", "x.shap")
    return long, base


def shap_importance(shap: DataFrame, k: int = 20) -> DataFrame:
    """Mean |shap| per feature, rank 1 for the largest (ties by name), top k."""
    imp = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    top = imp.orderBy(F.desc("mean_abs_shap"), F.asc("feature")).limit(k)
    # At most k rows.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def shap_dependence(shap: DataFrame, key: str = "order_id") -> DataFrame:
    """(value, shap) pairs per order and feature; rows without a value are dropped."""
    return shap.where(F.col("value").isNotNull()).select(key, "feature", "value", "shap")


def explain_extremes(scored: DataFrame, shap: DataFrame, base_value: float, k: int = 15,
                     key: str = "order_id") -> DataFrame:
    """Contributions of the highest- and lowest-risk orders, largest |shap| first, plus a remainder row."""
    hi = scored.orderBy(F.desc("prob"), F.asc(key)).limit(1).withColumn("which", F.lit("highest"))
    lo = scored.orderBy(F.asc("prob"), F.asc(key)).limit(1).withColumn("which", F.lit("lowest"))
    picks = hi.unionByName(lo).select("which", key, "prob", "is_negative_review")
    # Two orders.
    j = shap.join(F.broadcast(picks), key)
    w = Window.partitionBy("which").orderBy(F.desc(F.abs("shap")), F.asc("feature"))
    ranked = j.withColumn("position", F.row_number().over(w).cast("int"))
    top = ranked.where(F.col("position") <= k)
    rest = (ranked.groupBy("which", key, "prob", "is_negative_review")
            .agg(F.coalesce(F.sum(F.when(F.col("position") > k, F.col("shap"))), F.lit(0.0)).alias("shap"),
                 F.max(F.least(F.col("position"), F.lit(k))).alias("_n"))
            .select("which", (F.col("_n") + 1).cast("int").alias("position"), key, "prob", "is_negative_review",
                    F.lit("remainder").alias("feature"), "shap"))
    cols = ["which", "position", key, "prob", "is_negative_review", "feature", "shap"]
    return (top.select(*cols).unionByName(rest.select(*cols))
            .withColumn("base_value", F.lit(float(base_value)))
            .select("which", "position", key, "prob", "is_negative_review", "base_value", "feature", "shap"))


def partial_dependence(rows: DataFrame, predict: Callable[[DataFrame], DataFrame], features: tuple[str, ...],
                       grid: int = 50) -> DataFrame:
    """Mean predicted probability with one feature forced to each of ``grid`` values from its
    5th to 95th percentile (exact, linear interpolation); other inputs as they are."""
    spark = rows.sparkSession
    parts = []
    for f in features:
        q = linear_quantiles(rows.select(F.col(f).cast("double").alias("v"), F.lit(f).alias("feature")),
                             ["feature"], "v", {"p5": 0.05, "p95": 0.95}).first()
        if q is None:
            continue
        p5, p95 = q["p5"], q["p95"]
        pts = [(i, p5 + (p95 - p5) * i / (grid - 1) if grid > 1 else p5) for i in range(grid)]
        g = spark.createDataFrame(pts, "grid_index int, grid_value double")
        # grid values: a fixed, small list broadcast to every row.
        forced = rows.crossJoin(F.broadcast(g)).withColumn(f, F.col("grid_value"))
        pd_ = predict(forced).groupBy("grid_index", "grid_value").agg(F.avg("prob").alias("mean_prob"))
        parts.append(pd_.select(F.lit(f).alias("feature"), "grid_index", "grid_value", "mean_prob"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importances(model, names: tuple[str, ...], k: int = 15, spark=None) -> DataFrame:
    """A tree model's impurity importances (normalised to sum 1) with names, top k; none for linear models."""
    schema = "rank int, feature string, importance double"
    imp = getattr(model, "featureImportances", None)
    if imp is None:
        return spark.createDataFrame([], schema)
    vals = imp.toArray().tolist()
    total = sum(vals) or 1.0
    pairs = sorted(((n, v / total) for n, v in zip(names, vals)), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(pairs)], schema)


def recommendation_evidence(m: DataFrame, scored: DataFrame, importance: DataFrame, delta_days: float = 5.0,
                            seller_floor: float = 3.5) -> DataFrame:
    """One row of evidence behind the recommendations: late lift, same-state gap, worst-seller share,
    the model's top-20% capture, its three strongest drivers, and how many delivered orders each
    action rule touches (more than ``delta_days`` late; seller average below ``seller_floor``)."""
    from orderlens.operators import evaluation as ev
    from orderlens.operators import reports as rp

    lift = rp.late_lift(m).select("neg_pct_late", "neg_pct_on_time", "lift")
    gap = rp.same_state_gap(m).select("same_neg_pct", "cross_neg_pct", "neg_pct_gap")
    share = rp.worst_seller_share(m).select(F.col("share").alias("worst_seller_share"))
    cap = ev.capture_rate(scored).agg(F.max("capture").alias("capture_top20"))
    top = importance.orderBy("rank").limit(3).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda s: s["feature"]),
                     ", ").alias("top_drivers"))
    d = rp.delivered(m)
    sellers = (rp.reviewed(m).where(F.col("seller_id").isNotNull()).groupBy("seller_id")
               .agg(F.avg("review_score").alias("_avg")).where(F.col("_avg") < seller_floor))
    actions = d.agg(F.count_if(F.col("delivery_delta_days") > delta_days).alias("orders_late_over_threshold"))
    at_risk = d.join(sellers.select("seller_id"), "seller_id", "left_semi").agg(
        F.count(F.lit(1)).alias("orders_with_low_rated_seller"))
    # Each part is a one-row aggregate.
    out = lift
    for part in (gap, share, cap, top, actions, at_risk):
        out = out.crossJoin(part)
    return out
