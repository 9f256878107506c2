"""Non-negative matrix factorisation X ~ W H of a long TF-IDF table (Lee and Seung, 2001).

X is documents x terms and stays distributed as one row per document holding
its term indices and weights; W (documents x k) lives beside it in the same
rows; H (k x terms) is small (k times the capped vocabulary) and is kept on
the driver and broadcast. One iteration is:

1. in ``mapInPandas``, each document updates its own row of W with the
   multiplicative rule  W <- W * (X H^T) / (W H H^T);
2. a second pass sums the k x terms matrix W^T X and the k x k matrix W^T W
   over partitions (an aggregation of fixed-size arrays);
3. the driver updates H <- H * (W^T X) / (W^T W H).

Both passes read the persisted document rows; lineage is cut with a
checkpoint every few iterations. The loop stops at ``max_iter`` or when the
relative change of the squared error falls below ``tol``. W starts from a
hash of each document key, H from the seed, so the same seed and data give
the same factors whatever the partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = 1e-10


def _doc_rows(weights: DataFrame, keys: tuple[str, ...], k: int, seed: int) -> DataFrame:
    grouped = weights.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("_tw"))
    init = F.array(*[
        (F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(f"{seed}:{j}"), *keys)), 1, 8), 16, 10).cast("double")
         / F.lit(float(16 ** 8))) for j in range(k)])
    return grouped.select(*keys, F.col("_tw.term_index").alias("idx"), F.col("_tw.weight").alias("x"),
                          init.alias("w"))


def nmf(weights: DataFrame, vocab_size: int, k: int = 5, max_iter: int = 300, tol: float = 1e-4,
        seed: int = 42, keys: tuple[str, ...] = ("review_id", "order_id"), checkpoint_every: int = 10):
    """Fit W and H. Returns (W rows: keys + w array<double>, H as a k x V numpy array, losses)."""
    spark = weights.sparkSession
    rng = np.random.RandomState(seed)
    h = rng.rand(k, vocab_size) + 0.01
    docs = _doc_rows(weights, keys, k, seed).persist()
    x_sq = docs.select(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v).alias("s")).agg(
        F.sum("s")).first()[0] or 0.0
    key_schema = ", ".join(f"{c} string" for c in keys)
    schema = f"{key_schema}, idx array<int>, x array<double>, w array<double>"
    losses = []
    for it in range(max_iter):
        hb = spark.sparkContext.broadcast(h)

        def update_w(batches, hb=hb):
            hh = hb.value
            hht = hh @ hh.T
            for pdf in batches:
                new_w = []
                for idx, x, w in zip(pdf["idx"], pdf["x"], pdf["w"]):
                    w = np.asarray(w, dtype=float)
                    xht = hh[:, np.asarray(idx, dtype=int)] @ np.asarray(x, dtype=float)
                    new_w.append(w * xht / (w @ hht + EPS))
                out = pdf.copy()
                out["w"] = new_w
                yield out

        new_docs = docs.mapInPandas(update_w, schema).persist()
        if (it + 1) % checkpoint_every == 0:
            new_docs = new_docs.checkpoint(eager=True)

        def partials(batches, k=k, v=vocab_size):
            wtx = np.zeros((k, v))
            wtw = np.zeros((k, k))
            for pdf in batches:
                for idx, x, w in zip(pdf["idx"], pdf["x"], pdf["w"]):
                    w = np.asarray(w, dtype=float)
                    np.add.at(wtx, (slice(None), np.asarray(idx, dtype=int)), np.outer(w, np.asarray(x, dtype=float)))
                    wtw += np.outer(w, w)
            yield pd.DataFrame({"wtx": [wtx.ravel().tolist()], "wtw": [wtw.ravel().tolist()]})

        # One fixed-size row per partition, summed element-wise.
        sums = new_docs.mapInPandas(partials, "wtx array<double>, wtw array<double>").agg(
            F.aggregate(F.collect_list("wtx"), F.array_repeat(F.lit(0.0), k * vocab_size),
                        lambda acc, a: F.zip_with(acc, a, lambda p, q: p + q)).alias("wtx"),
            F.aggregate(F.collect_list("wtw"), F.array_repeat(F.lit(0.0), k * k),
                        lambda acc, a: F.zip_with(acc, a, lambda p, q: p + q)).alias("wtw")).first()
        wtx = np.asarray(sums["wtx"]).reshape(k, vocab_size)
        wtw = np.asarray(sums["wtw"]).reshape(k, k)
        # ||X - WH||^2 = ||X||^2 - 2 <W^T X, H> + <W^T W, H H^T>, with the H the new W was fitted to.
        loss = x_sq - 2.0 * float((wtx * h).sum()) + float((wtw * (h @ h.T)).sum())
        h = h * wtx / (wtw @ h + EPS)
        docs.unpersist()
        docs = new_docs
        hb.unpersist()
        losses.append(loss)
        if it > 0 and abs(losses[-2] - loss) <= tol * max(abs(losses[-2]), EPS):
            break
    return docs.select(*keys, "w"), h, losses, x_sq


def h_table(spark, h: np.ndarray, vocab: DataFrame) -> DataFrame:
    """H in long form: (topic, term, weight) for every topic and vocabulary term."""
    terms = {r["term_index"]: r["term"] for r in vocab.select("term_index", "term").collect()}
    rows = [(int(t), terms[j], float(h[t, j])) for t in range(h.shape[0]) for j in range(h.shape[1]) if j in terms]
    return spark.createDataFrame(rows, "topic int, term string, weight double")
