"""Evaluation, features, scoring, text and model laws on small exports and made-up rows."""
from __future__ import annotations

import statistics

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from orderlens.operators import features as fe
from orderlens.operators import text as tx
from orderlens.operators.ranking import column_medians
from orderlens.plans import feature_jobs, text_jobs

from comparison import assert_same


def _scored(spark, labels, probs):
    return spark.createDataFrame([("m", i, y, p, int(p >= 0.5)) for i, (y, p) in enumerate(zip(labels, probs))],
                                 "model string, id int, label int, prob double, prediction int")


@pytest.mark.parametrize("name", ["labelled_orders", "seller_features_full", "seller_features_as_of",
                                  "stratified_split", "stratified_folds", "class_weights", "impute_median",
                                  "one_hot_payment_type", "target_encode"])
def test_features_match_sql(spark, small_dir, name):
    assert_same(getattr(feature_jobs, name)(spark, small_dir), small_dir, getattr(fe, f"{name.upper()}_SQL"))


def test_split_sizes(spark, small_dir):
    sp = feature_jobs.stratified_split(spark, small_dir)
    sizes = {(r.is_negative_review, r.split): r.n for r in sp.groupBy("is_negative_review", "split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for c in (0, 1):
        n = sizes.get((c, "train"), 0) + sizes.get((c, "test"), 0)
        assert sizes.get((c, "test"), 0) == -(-n * 2 // 10)
    again = feature_jobs.stratified_split(spark, small_dir).repartition(3)
    assert sorted(map(tuple, sp.collect())) == sorted(map(tuple, again.collect()))


def test_medians_encoding_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert fe.fit_medians(df, ("x",)).first().median == 2.5
    lab = spark.createDataFrame([("a", 0), ("a", 0), ("a", 1), ("b", 1)], "c string, is_negative_review int")
    enc = {r.level: r.enc for r in fe.fit_target_encoding(lab, ("c",)).collect()}
    assert enc["a"] == pytest.approx(6 / 13) and enc["b"] == pytest.approx(6 / 11) and enc[None] == 0.5
    sd = fe.fit_scaler(spark.createDataFrame([(float(v),) for v in range(4)], "x double"), ("x",))["x"][1]
    assert sd == pytest.approx(1.1180, abs=1e-4)


def test_medians_are_exact_however_values_repeat(spark):
    df = spark.range(20_001).select(
        F.rand(1).alias("spread"), (F.col("id") % 3 == 0).cast("int").alias("flag"), F.lit(None).cast("double").alias("empty"),
        F.when(F.col("id") < 20_000, F.col("id")).alias("even"), F.when(F.rand(2) < 0.3, F.col("id") % 7).alias("few")).cache()
    wanted = {c: statistics.median(v) for c in df.columns if (v := [r[0] for r in df.select(c).dropna().collect()])}
    assert column_medians(df, tuple(df.columns)) == wanted


def test_encodings_are_read_in_one_task(spark):
    levels = spark.range(1000).selectExpr("cast(id % 20 AS string) AS a", "cast(id % 7 AS string) AS b", "cast(id % 2 AS int) AS is_negative_review")
    assert fe.fit_target_encoding(levels, ("a", "b")).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("name, sql", [
    ("clean_review_text", tx.clean_review_text_sql), ("text_coverage", tx.text_coverage_sql),
    ("top_words_by_score", tx.top_words_by_score_sql), ("review_tfidf", tx.review_tfidf_sql)])
def test_text_matches_sql(spark, small_dir, name, sql):
    assert_same(getattr(text_jobs, name)(spark, small_dir), small_dir, sql(tx.portuguese_stopwords()))


def test_clean_text_rule(spark):
    # Made-up comment with mixed case, punctuation and a decomposed accent.
    df = spark.createDataFrame([("r", "o", 1, "Não recebi o produto!!! Entrega 10 dias ATRASADA"),
                                ("s", "o", 1, "Na\u0303o recebi o PRODUTO!!!\r\n Entrega 10 dias ATRASADA \U0001F600")],
                               "review_id string, order_id string, review_score int, review_comment_message string")
    got = [r.clean_text for r in tx.clean_review_text(df, tx.portuguese_stopwords(("recebi", "produto"))).collect()]
    assert got == ["entrega dias atrasada", "entrega dias atrasada"]


def test_tfidf_weights(spark):
    df = spark.createDataFrame([("1", "o", 1, "aaa bbb"), ("2", "o", 1, "aaa"), ("3", "o", 1, "ccc")],
                               "review_id string, order_id string, review_score int, clean_text string")
    w, _ = tx.tfidf(df, 1000, 1)
    first = {r.term: round(r.weight, 4) for r in w.where("review_id = '1'").collect()}
    assert first == {"aaa": 0.6053, "bbb": 0.796}


def test_nmf_laws(spark, small_dir):
    w, h, losses, x_sq = text_jobs.fit_topics(spark, small_dir, max_iter=40)
    assert h.where("weight < 0").count() == 0
    assert losses[-1] < x_sq
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))


def test_term_vectors_hold_only_the_terms_of_a_document(spark):
    docs = spark.createDataFrame([("r1", "o1", 1), ("r2", "o2", 0)], "review_id string, order_id string, label int")
    weights = spark.createDataFrame([("r1", "o1", 2990, 0.6), ("r1", "o1", 7, 0.8)],
                                    "review_id string, order_id string, term_index int, weight double")
    found = {r.review_id: r.features for r in text_jobs.with_term_vectors(docs, weights, 3000).collect()}
    assert found == {"r1": Vectors.sparse(3000, {7: 0.8, 2990: 0.6}), "r2": Vectors.sparse(3000, {})}
    assert [len(found[r].indices) for r in ("r1", "r2")] == [2, 0]


def test_stored_feature_rows_hold_only_what_features_need(spark, small_dir):
    rows, *_ = feature_jobs.feature_inputs(spark, small_dir)
    assert "customer_city" not in rows.columns and set(rows.columns) == set(fe.FEATURE_INPUTS)
    assert feature_jobs._train_rows(spark, small_dir, ("payment_type",)).columns == [
        "order_id", "is_negative_review", "payment_type", "split"]
