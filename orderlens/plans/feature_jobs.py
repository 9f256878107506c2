"""Label, split and feature jobs over one raw export folder.

``feature_inputs`` assembles the pieces every model job shares: labelled
rows with their master fields, the stratified split and the leak-free seller
history. ``feature_matrix`` fits preprocessing on training rows and stores it
with the ordered feature names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import features as fe
from orderlens.plans.master_job import stored_master
from orderlens.session import checkpoint, scratch_path
from orderlens.sources.master_store import add_version, stored_table_path
from orderlens.sources.tables import RAW_TABLES, read_table


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.labelled_orders(read_table(spark, data_dir, "market_orders"),
                              read_table(spark, data_dir, "order_reviews"))


def labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.labelled_rows(stored_master(spark, data_dir), labelled(spark, data_dir))


def split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return fe.stratified_split(labelled(spark, data_dir), seed=seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir)


def _train_rows(spark, data_dir, columns: tuple[str, ...]) -> DataFrame:
    # Reused by every fitted step of one job: materialised once with the columns it needs, lineage cut.
    return checkpoint(spark, labelled_rows(spark, data_dir).select("order_id", "is_negative_review", *columns).join(
        split(spark, data_dir).select("order_id", "split"), "order_id"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split(spark, data_dir).where(F.col("split") == "train")
    return fe.stratified_folds(train)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.class_weights(split(spark, data_dir).where(F.col("split") == "train"))


def seller_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.seller_features_full(labelled_rows(spark, data_dir))


def seller_totals_path(spark: SparkSession, data_dir: str) -> str:
    return stored_table_path(spark, "seller-totals", data_dir, RAW_TABLES)


def seller_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free seller history per labelled order; final per-seller totals are stored for scoring."""
    feats, totals = fe.seller_features_as_of(labelled_rows(spark, data_dir))
    add_version(spark, totals, seller_totals_path(spark, data_dir))
    return feats


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir, fe.MEDIAN_COLUMNS)
    med = {r["feature"]: r["median"] for r in
           fe.fit_medians(rows.where(F.col("split") == "train"), fe.MEDIAN_COLUMNS).collect()}
    return fe.apply_medians(rows, med, fe.MEDIAN_COLUMNS).select("order_id", *fe.MEDIAN_COLUMNS)


def one_hot_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir, ("payment_type",))
    levels = fe.fit_levels(rows.where(F.col("split") == "train"), "payment_type")
    oh = fe.one_hot(rows, "payment_type", levels)
    cols = [f"payment_type_{lvl}" for lvl in levels[1:]]
    if not cols:
        return oh.select("order_id", F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("int").alias("value")).where(F.lit(False))
    return oh.select("order_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in cols])).alias("x")
    ).select("order_id", "x.column_name", "x.value")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir, fe.ENCODED_COLUMNS)
    enc = fe.fit_target_encoding(rows.where(F.col("split") == "train"), fe.ENCODED_COLUMNS)
    out = fe.apply_target_encoding(rows, enc, fe.ENCODED_COLUMNS)
    return out.select("order_id", *[f"{c}_encoded" for c in fe.ENCODED_COLUMNS])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _train_rows(spark, data_dir, fe.STANDARDIZE_COLUMNS)
    train = rows.where(F.col("split") == "train")
    cols = fe.STANDARDIZE_COLUMNS
    med = {r["feature"]: r["median"] for r in fe.fit_medians(train, cols).collect()}
    filled = fe.apply_medians(rows, med, cols)
    scaler = fe.fit_scaler(fe.apply_medians(train, med, cols), cols)
    return filled.select("order_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), fe.z_expr(c, *scaler[c]).alias("z")) for c in cols])).alias("x")
    ).select("order_id", "x.feature", "x.z")


def feature_inputs(spark: SparkSession, data_dir: str):
    rows = checkpoint(spark, labelled_rows(spark, data_dir).select(*fe.FEATURE_INPUTS))
    sp = checkpoint(spark, split(spark, data_dir))
    feats, totals = fe.seller_features_as_of(rows)
    return rows, sp, checkpoint(spark, feats), totals


def preprocessing_path(spark: SparkSession, data_dir: str) -> str:
    return stored_table_path(spark, "preprocessing", data_dir, RAW_TABLES)


def build_feature_matrix(spark: SparkSession, data_dir: str):
    """The feature matrix, its fitted preprocessing (saved) and the per-seller totals (saved)."""
    rows, sp, feats, totals = feature_inputs(spark, data_dir)
    base = checkpoint(spark, fe.with_split(fe.base_features(rows, feats), sp))
    prep = fe.fit_preprocessing(base.where(F.col("split") == "train"))
    fm = prep.transform(base).select("order_id", "split", "is_negative_review", "features")
    prep.save(spark, f"{preprocessing_path(spark, data_dir)}/{uuid.uuid4().hex}")
    add_version(spark, totals, seller_totals_path(spark, data_dir))
    path = scratch_path(spark, "feature-matrix")
    fm.write.parquet(path)
    return spark.read.parquet(path), prep


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    fm, _ = build_feature_matrix(spark, data_dir)
    return fm
