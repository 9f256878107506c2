"""Review-comment mining: cleaning, frequent words, TF-IDF, distinguishing terms, topics.

Documents are distinct (review_id, order_id) pairs with a comment, whatever the
order's status. Cleaning composes accents (Unicode NFC, the only step that
needs Python, run as an Arrow-batched pandas UDF), lower-cases, keeps only
the Portuguese alphabet, drops short tokens and stop words, and rejoins.
TF-IDF is a long ``(doc, term, weight)`` table: document frequencies are one
aggregation, the capped vocabulary (a few thousand terms at most) is
broadcast, and each document is normalised within its own window partition.
"""

from __future__ import annotations

import functools
import math
import os
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALPHABET = "a-záàâãéèêíïóôõöúçñ"
DOC_KEYS = ("review_id", "order_id")

def portuguese_stopwords(extra: tuple[str, ...] = ()) -> tuple[str, ...]:
    """Spark's Portuguese stop-word list plus the caller's own words."""
    path = os.path.join(os.path.dirname(os.path.dirname(__file__)), "functions", "portuguese_stopwords.txt")
    with open(path, encoding="utf-8") as fh:
        words = [w.strip() for w in fh if w.strip()]
    return tuple(dict.fromkeys(words + list(extra)))


def _compose(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


@functools.lru_cache(maxsize=1)
def _nfc_udf():
    return F.pandas_udf(_compose, T.StringType())


def nfc(text: Column) -> Column:
    """Unicode NFC composition (decomposed accents become single characters), in Arrow batches."""
    return _nfc_udf()(text)


def clean_tokens(text: Column, stopwords: tuple[str, ...]) -> Column:
    letters = F.regexp_replace(F.lower(nfc(text)), f"[^{ALPHABET}]", " ")
    tokens = F.split(letters, " ")
    stop = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(tokens, lambda t: (F.length(t) > 2) & ~F.array_contains(stop, t))


def review_docs(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, order_id) review rows with a non-null comment."""
    return (reviews.where(F.col("review_comment_message").isNotNull())
            .dropDuplicates(list(DOC_KEYS))
            .select(*DOC_KEYS, "review_score", "review_comment_message"))


def clean_review_text(reviews: DataFrame, stopwords: tuple[str, ...] | None = None) -> DataFrame:
    """(review_id, order_id, review_score, clean_text, kept); kept when clean_text has over 5 characters."""
    sw = stopwords if stopwords is not None else portuguese_stopwords()
    docs = review_docs(reviews)
    out = docs.select(*DOC_KEYS, "review_score",
                      F.array_join(clean_tokens(F.col("review_comment_message"), sw), " ").alias("clean_text"))
    return out.withColumn("kept", F.length("clean_text") > 5)


def kept_docs(reviews: DataFrame, stopwords: tuple[str, ...] | None = None) -> DataFrame:
    return clean_review_text(reviews, stopwords).where("kept").drop("kept")


def text_coverage(reviews: DataFrame, stopwords: tuple[str, ...] | None = None) -> DataFrame:
    pairs = reviews.dropDuplicates(list(DOC_KEYS))
    per = pairs.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_comment_message").alias("with_text"))
    clean = (clean_review_text(reviews, stopwords).where("kept").groupBy("review_score")
             .agg(F.count(F.lit(1)).alias("with_clean_text")))
    return per.join(clean, "review_score", "left").select(
        "review_score", "reviews", "with_text", (F.col("with_text") / F.col("reviews")).alias("text_share"),
        F.coalesce("with_clean_text", F.lit(0)).cast("bigint").alias("with_clean_text"))


def top_words_by_score(docs: DataFrame, scores: tuple[int, ...] = (1, 5), k: int = 100) -> DataFrame:
    """The k most frequent tokens per score; the rank filter plans as a per-partition group limit."""
    toks = (docs.where(F.col("review_score").isin(*scores))
            .select("review_score", F.explode(F.split("clean_text", " ")).alias("word"))
            .where(F.length("word") > 0))
    counts = toks.groupBy("review_score", "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("review_score").orderBy(F.desc("count"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("review_score", "rank", "word", "count"))


def doc_terms(docs: DataFrame, ngrams: tuple[int, ...] = (1,)) -> DataFrame:
    """(doc keys, term, tf): unigrams and/or bigrams of adjacent cleaned tokens."""
    toks = F.split("clean_text", " ")
    parts = []
    if 1 in ngrams:
        parts.append(toks)
    if 2 in ngrams:
        parts.append(F.transform(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                                 lambda t, i: F.concat_ws(" ", t, toks[i + 1])))
    terms = parts[0] if len(parts) == 1 else F.concat(*parts)
    return (docs.select(*DOC_KEYS, F.explode(terms).alias("term")).where(F.length("term") > 0)
            .groupBy(*DOC_KEYS, "term").agg(F.count(F.lit(1)).alias("tf")))


def fit_vocabulary(terms: DataFrame, n_docs: int, max_features: int, min_df: int, max_df: float = 0.8
                   ) -> DataFrame:
    """(term, df, idf, term_index): min_df <= df <= max_df * N, then the max_features most frequent."""
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    idf = F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    w = Window.partitionBy(F.lit(1)).orderBy("term")
    # At most max_features rows: the index window runs over the capped vocabulary.
    return top.select("term", "df", idf.alias("idf")).withColumn("term_index", F.row_number().over(w) - 1)


def apply_tfidf(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc keys, term, weight): tf * idf, L2-normalised per document."""
    j = terms.join(F.broadcast(vocab.select("term", "idf", "term_index")), "term")
    raw = j.withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*DOC_KEYS)))
    return raw.select(*DOC_KEYS, "term", "term_index", (F.col("_w") / norm).alias("weight"))


def tfidf(docs: DataFrame, max_features: int = 1000, min_df: int = 5, max_df: float = 0.8,
          ngrams: tuple[int, ...] = (1,)) -> tuple[DataFrame, DataFrame]:
    """TF-IDF weights of ``docs`` (long form) and the fitted vocabulary."""
    terms = doc_terms(docs, ngrams)
    n = docs.count()
    vocab = fit_vocabulary(terms, n, max_features, min_df, max_df)
    return apply_tfidf(terms, vocab), vocab


def distinguishing_terms(docs: DataFrame, a: int = 1, b: int = 5, k: int = 15, max_features: int = 500,
                         min_df: int = 10) -> DataFrame:
    """Mean TF-IDF in score-a minus score-b documents (absent terms count 0), k terms each way."""
    weights, vocab = tfidf(docs, max_features, min_df)
    counts = docs.agg(F.count_if(F.col("review_score") == a).alias("na"),
                      F.count_if(F.col("review_score") == b).alias("nb"))
    scored = weights.join(docs.select(*DOC_KEYS, "review_score"), list(DOC_KEYS))
    per = scored.groupBy("term").agg(
        F.sum(F.when(F.col("review_score") == a, F.col("weight")).otherwise(0.0)).alias("sa"),
        F.sum(F.when(F.col("review_score") == b, F.col("weight")).otherwise(0.0)).alias("sb"))
    # One row of class sizes.
    diff = (vocab.select("term").join(per, "term", "left").crossJoin(F.broadcast(counts))
            .select("term", (F.coalesce(F.try_divide(F.col("sa"), F.col("na").cast("double")), F.lit(0.0))
                             - F.coalesce(F.try_divide(F.col("sb"), F.col("nb").cast("double")), F.lit(0.0)))
                    .alias("diff")))
    neg = diff.orderBy(F.desc("diff"), F.asc("term")).limit(k)
    pos = diff.orderBy(F.asc("diff"), F.asc("term")).limit(k)
    wn = Window.partitionBy(F.lit(1)).orderBy(F.desc("diff"), F.asc("term"))
    wp = Window.partitionBy(F.lit(1)).orderBy(F.asc("diff"), F.asc("term"))
    return (neg.select(F.lit("negative").alias("direction"), F.row_number().over(wn).cast("int").alias("rank"),
                       "term", "diff")
            .unionByName(pos.select(F.lit("positive").alias("direction"),
                                    F.row_number().over(wp).cast("int").alias("rank"), "term", "diff")))


def topic_terms(h: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term"))
    return (h.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("topic", "rank", "term", "weight"))


def dominant_topics(w: DataFrame, n_topics: int = 5) -> DataFrame:
    """Each document's strongest topic (lowest on a tie) and documents per topic, zero included."""
    dom = w.select((F.array_position("w", F.array_max("w")) - 1).cast("int").alias("topic"))
    counts = dom.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"))
    spine = w.sparkSession.range(n_topics).select(F.col("id").cast("int").alias("topic"))
    return spine.join(counts, "topic", "left").select(
        "topic", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


def stopwords_sql_list(stopwords: tuple[str, ...]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stopwords) + "]"


def clean_text_sql(stopwords: tuple[str, ...]) -> str:
    """DuckDB form of the cleaning rule, for checking the Spark plan."""
    return (f"array_to_string(list_filter(string_split(regexp_replace(lower(nfc_normalize(review_comment_message)), "
            f"'[^{ALPHABET}]', ' ', 'g'), ' '), lambda t: length(t) > 2 AND NOT list_contains("
            f"{stopwords_sql_list(stopwords)}, t)), ' ')")


def _docs_sql(stopwords: tuple[str, ...]) -> str:
    return f"""docs AS (SELECT review_id, order_id, review_score, {clean_text_sql(stopwords)} AS clean_text
  FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews WHERE review_comment_message IS NOT NULL))"""


def clean_review_text_sql(stopwords: tuple[str, ...]) -> str:
    return (f"WITH {_docs_sql(stopwords)} SELECT review_id, order_id, review_score, clean_text, "
            f"length(clean_text) > 5 AS kept FROM docs")


def text_coverage_sql(stopwords: tuple[str, ...]) -> str:
    return f"""WITH {_docs_sql(stopwords)},
p AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews)
SELECT p.review_score, count(*) AS reviews, count(p.review_comment_message) AS with_text,
  CAST(count(p.review_comment_message) AS DOUBLE) / count(*) AS text_share,
  CAST(coalesce(max(c.n), 0) AS BIGINT) AS with_clean_text
FROM p LEFT JOIN (SELECT review_score, count(*) AS n FROM docs WHERE length(clean_text) > 5 GROUP BY 1) c
  ON c.review_score = p.review_score GROUP BY p.review_score"""


def top_words_by_score_sql(stopwords: tuple[str, ...]) -> str:
    return f"""WITH {_docs_sql(stopwords)},
t AS (SELECT review_score, unnest(string_split(clean_text, ' ')) AS word FROM docs
      WHERE length(clean_text) > 5 AND review_score IN (1, 5)),
c AS (SELECT review_score, word, count(*) AS count FROM t WHERE length(word) > 0 GROUP BY 1, 2)
SELECT review_score, rank, word, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY review_score ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM c) WHERE rank <= 100"""


def review_tfidf_sql(stopwords: tuple[str, ...], max_features: int = 1000, min_df: int = 5) -> str:
    return f"""WITH {_docs_sql(stopwords)},
k AS (SELECT * FROM docs WHERE length(clean_text) > 5),
n AS (SELECT count(*) AS n FROM k),
tt AS (SELECT review_id, order_id, term, count(*) AS tf FROM (
  SELECT review_id, order_id, unnest(string_split(clean_text, ' ')) AS term FROM k) WHERE length(term) > 0
  GROUP BY 1, 2, 3),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tt GROUP BY 1),
v AS (SELECT term, df, ln((1.0 + (SELECT n FROM n)) / (1.0 + df)) + 1.0 AS idf FROM st
  WHERE df >= {min_df} AND df <= 0.8 * (SELECT n FROM n) ORDER BY total DESC, term LIMIT {max_features}),
w AS (SELECT tt.review_id, tt.order_id, tt.term, tt.tf * v.idf AS w FROM tt JOIN v USING (term))
SELECT review_id, order_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id, order_id)) AS weight FROM w"""


def nmf_loss_bound(x_sq: float) -> float:
    """The squared error of W = 0, which every NMF fit must beat."""
    return x_sq if not math.isnan(x_sq) else float("inf")
