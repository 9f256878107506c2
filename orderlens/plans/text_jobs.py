"""Review-text jobs over one raw export folder: coverage, cleaning, frequent words, TF-IDF,
topics of negative reviews, distinguishing terms and a comment-only classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import evaluation as ev
from orderlens.operators import features as fe
from orderlens.operators import nmf as nm
from orderlens.operators import text as tx
from orderlens.session import checkpoint
from orderlens.sources.tables import read_table


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "order_reviews")


def _docs(spark, data_dir) -> DataFrame:
    return checkpoint(spark, tx.kept_docs(_reviews(spark, data_dir)))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.clean_review_text(_reviews(spark, data_dir))


def text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.text_coverage(_reviews(spark, data_dir))


def top_words_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.top_words_by_score(_docs(spark, data_dir))


def review_tfidf(spark: SparkSession, data_dir: str, max_features: int = 1000, min_df: int = 5,
                 ngrams: tuple[int, ...] = (1,)) -> DataFrame:
    w, _ = tx.tfidf(_docs(spark, data_dir), max_features, min_df, ngrams=ngrams)
    return w.select("review_id", "order_id", "term", "weight")


def distinguishing_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.distinguishing_terms(_docs(spark, data_dir))


def fit_topics(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 300, seed: int = 42):
    """NMF of the TF-IDF matrix (1,000 terms, min_df 5) of negative reviews."""
    neg = checkpoint(spark, _docs(spark, data_dir).where(F.col("review_score") <= 2))
    weights, vocab = tx.tfidf(neg, 1000, 5)
    weights = checkpoint(spark, weights)
    vocab = checkpoint(spark, vocab)
    size = vocab.count()
    w, h, losses, x_sq = nm.nmf(weights, max(size, 1), k, max_iter, seed=seed)
    return w, nm.h_table(spark, h, vocab), losses, x_sq


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, h, _, _ = fit_topics(spark, data_dir)
    return h


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    _, h, _, _ = fit_topics(spark, data_dir)
    return tx.topic_terms(h)


def dominant_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    w, _, _, _ = fit_topics(spark, data_dir)
    return tx.dominant_topics(w)


def _doc_key() -> F.Column:
    return F.concat_ws("|", "review_id", "order_id")


def with_term_vectors(docs: DataFrame, weights: DataFrame, size: int) -> DataFrame:
    """``docs`` with the sparse vector ``features`` of their term weights, all zero for documents without terms."""
    @F.udf(VectorUDT())
    def vector(terms):
        return Vectors.sparse(size, [(t["term_index"], t["weight"]) for t in terms or ()])

    terms = weights.groupBy(*tx.DOC_KEYS).agg(F.collect_list(F.struct("term_index", "weight")).alias("_terms"))
    return docs.join(terms, list(tx.DOC_KEYS), "left").withColumn("features", vector("_terms")).drop("_terms")


def fit_text_classifier(spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = 42):
    """Balanced L2 logistic regression on 1-2-gram TF-IDF (3,000 terms, min_df 5) fitted on
    training documents; returns (test predictions, model, vocabulary)."""
    docs = _docs(spark, data_dir).withColumn("label", F.when(F.col("review_score") <= 2, 1).otherwise(0))
    docs = docs.withColumn("doc_key", _doc_key())
    sp = fe.stratified_split(docs.select("doc_key", "label"), label="label", key="doc_key", seed=seed)
    docs = checkpoint(spark, docs.join(sp.select("doc_key", "split"), "doc_key"))
    train = docs.where(F.col("split") == "train")
    n_train = train.count()
    terms = tx.doc_terms(docs, (1, 2))
    train_terms = terms.join(train.select(*tx.DOC_KEYS), list(tx.DOC_KEYS), "left_semi")
    vocab = checkpoint(spark, tx.fit_vocabulary(train_terms, n_train, 3000, 5))
    size = max(vocab.count(), 1)
    weights = tx.apply_tfidf(terms, vocab)
    data = with_term_vectors(docs.select(*tx.DOC_KEYS, "label", "split"), weights, size)
    cw = fe.class_weights(train, "label").select("label", "weight")
    data = checkpoint(spark, data.join(F.broadcast(cw), "label", "left"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=1000,
                            regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
                            tol=1e-6)
    model = lr.fit(data.where(F.col("split") == "train"))
    pred = model.transform(data.where(F.col("split") == "test")).select(
        *tx.DOC_KEYS, "label", vector_to_array("probability")[1].alias("prob"))
    pred = pred.withColumn("prediction", F.when(F.col("prob") >= 0.5, 1).otherwise(0))
    return pred, model, vocab


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    pred, _, _ = fit_text_classifier(spark, data_dir)
    return pred


def text_classifier_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Test ROC-AUC and the per-class report of the text classifier."""
    pred, _, _ = fit_text_classifier(spark, data_dir)
    scored = pred.withColumn("model", F.lit("text"))
    return ev.roc_auc(scored), ev.classification_report(scored)


def predictive_terms(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    _, model, vocab = fit_text_classifier(spark, data_dir)
    coef = model.coefficients.toArray().tolist()
    # One coefficient per vocabulary term (a few thousand at most).
    cdf = spark.createDataFrame(list(enumerate(coef)), "term_index int, coefficient double")
    j = vocab.select("term_index", "term").join(cdf, "term_index")
    return tx_top(j, k)


def tx_top(j: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    neg = j.orderBy(F.desc("coefficient"), F.asc("term")).limit(k)
    pos = j.orderBy(F.asc("coefficient"), F.asc("term")).limit(k)
    wn = Window.partitionBy(F.lit(1)).orderBy(F.desc("coefficient"), F.asc("term"))
    wp = Window.partitionBy(F.lit(1)).orderBy(F.asc("coefficient"), F.asc("term"))
    return (neg.select(F.lit("negative").alias("direction"), F.row_number().over(wn).cast("int").alias("rank"),
                       "term", "coefficient")
            .unionByName(pos.select(F.lit("positive").alias("direction"),
                                    F.row_number().over(wp).cast("int").alias("rank"), "term", "coefficient")))


def review_text_mining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every text step and returns one row per step with its headline figure."""
    rows = []
    cov = tx.text_coverage(_reviews(spark, data_dir)).agg(F.sum("reviews"), F.sum("with_text"),
                                                          F.sum("with_clean_text")).first()
    rows += [("coverage", "reviews", float(cov[0] or 0)), ("coverage", "with_text", float(cov[1] or 0)),
             ("coverage", "with_clean_text", float(cov[2] or 0))]
    words = tx.top_words_by_score(_docs(spark, data_dir)).count()
    rows.append(("top_words", "rows", float(words)))
    w, h, losses, x_sq = fit_topics(spark, data_dir)
    rows += [("topics", "final_loss", float(losses[-1]) if losses else None), ("topics", "zero_loss", float(x_sq)),
             ("topics", "iterations", float(len(losses)))]
    dist = tx.distinguishing_terms(_docs(spark, data_dir)).count()
    rows.append(("distinguishing_terms", "rows", float(dist)))
    pred, _, _ = fit_text_classifier(spark, data_dir)
    auc = ev.roc_auc(pred.withColumn("model", F.lit("text"))).first()["roc_auc"]
    rows.append(("text_classifier", "test_roc_auc", auc))
    return spark.createDataFrame(rows, "step string, metric string, value double")
