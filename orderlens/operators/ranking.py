"""Exact global ranks, running sums and order statistics without a single-partition window.

A window ordered over a whole table (or over a two-valued label) puts every
row in one task. Instead, rows are first collapsed to distinct values with
their multiplicities, the value range of each group is cut into ``buckets``
at approximate quantiles, bucket totals are summed (a table of groups x
buckets, small), their exclusive prefix sums are broadcast back, and the
running sum is finished by a window inside each (group, bucket). Every task
holds about 1/buckets of one group's distinct values, and hot values collapse
to one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64

#: Shares of the rows between which a median is looked for, and the accuracy of the approximate quantiles there.
NEAR_MEDIAN, ACCURACY = (0.499, 0.501), 10_000


def _bucket_of(value: Column, bounds: Column, descending: bool) -> Column:
    if descending:
        return F.size(F.filter(bounds, lambda b: b > value))
    return F.size(F.filter(bounds, lambda b: b < value))


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                 descending: bool = False, buckets: int = DEFAULT_BUCKETS, small_groups: bool = True) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order within each group.

    ``df`` must hold one row per (group, order value); the result adds
    ``cum_<col>`` for each summed column. Ties in ``order_col`` must already be
    collapsed, so the running sum at a value counts every row up to and
    including it.

    With ``small_groups`` (a handful of models or scores) the per-group bucket
    bounds and offsets are broadcast; with many groups (sellers) they are
    joined by a shuffle on the group key instead.
    """
    probs = [i / buckets for i in range(1, buckets)]
    hint = F.broadcast if small_groups else (lambda d: d)
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(order_col, probs, 10000).alias("_bounds"))
    with_b = (df.join(hint(bounds), group_cols, "left") if group_cols
              else df.crossJoin(F.broadcast(bounds)))
    with_b = with_b.withColumn("_bucket", _bucket_of(F.col(order_col), F.col("_bounds"), descending)).drop("_bounds")
    totals = with_b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    # groups x buckets rows: bounded by the bucket count for a fixed set of groups.
    joined = with_b.join(hint(offsets), [*group_cols, "_bucket"], "left")
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = (Window.partitionBy(*group_cols, "_bucket").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.sum(c).over(w_in)).alias(f"cum_{c}") for c in sum_cols])


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """(group, value, cnt) for the non-null values of ``value_col``."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt")))


def values_at_ranks(df: DataFrame, group_cols: list[str], value_col: str, ranks: DataFrame,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The value of 0-based ascending rank ``k`` per group, for each row of ``ranks``.

    ``ranks`` has the group columns, a ``rank_id`` and ``k``; the result has the
    group columns, ``rank_id`` and ``value``. Ranks count repeated values.
    """
    vc = value_counts(df, group_cols, value_col)
    run = running_sums(vc, group_cols, value_col, ["cnt"], buckets=buckets)
    run = run.withColumn("_start", F.col("cum_cnt") - F.col("cnt"))
    # ranks: a few positions per group.
    cond = [run[c] == ranks[c] for c in group_cols] + [
        ranks["k"] >= run["_start"], ranks["k"] < run["cum_cnt"]]
    hit = run.join(F.broadcast(ranks), cond, "inner")
    return hit.select(*[run[c] for c in group_cols], ranks["rank_id"], run[value_col].alias("value"))


def linear_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float],
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n-1), one column per name in ``probs``.

    Result: group columns, ``n`` and one column per quantile name; groups
    without a non-null value are absent.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    pos_rows = []
    for name, p in probs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        pos_rows.append(F.struct(F.lit(name).alias("q"), pos.alias("pos")))
    qpos = counts.select(*group_cols, "n", F.explode(F.array(*pos_rows)).alias("_q")).select(
        *group_cols, "n", F.col("_q.q").alias("q"), F.col("_q.pos").alias("pos"))
    ranks = qpos.select(*group_cols, F.concat(F.col("q"), F.lit("_lo")).alias("rank_id"),
                        F.floor("pos").alias("k")).unionByName(
        qpos.select(*group_cols, F.concat(F.col("q"), F.lit("_hi")).alias("rank_id"),
                    F.ceil("pos").alias("k")))
    vals = values_at_ranks(df, group_cols, value_col, ranks, buckets)
    ids = [f"{name}_{side}" for name in probs for side in ("lo", "hi")]
    wide = vals.groupBy(*group_cols).pivot("rank_id", ids).agg(F.first("value"))
    out = counts.join(wide, group_cols, "left")
    exprs = []
    for name, p in probs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        exprs.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return out.select(*group_cols, "n", *exprs)


def column_medians(df: DataFrame, cols: tuple[str, ...]) -> dict[str, float]:
    """The exact interpolated median of each column that has values.

    Approximate quantiles enclose each median. Counts of the rows beside them tell its rank among
    the few values between, so that only these are shuffled.
    """
    value = {c: F.col(c).cast("double") for c in cols}
    near = df.agg(*[F.struct(F.count(value[c]).alias("n"), F.percentile_approx(value[c], list(NEAR_MEDIAN), ACCURACY).alias("at"))
                    .alias(f"c{i}") for i, c in enumerate(cols)]).first()
    ends = {c: near[i]["at"] for i, c in enumerate(cols) if near[i]["n"]}
    if not ends:
        return {}
    sides = df.agg(*[F.struct(F.count_if(value[c] < low).alias("below"), F.count_if(value[c] <= high).alias("upto"))
                     for c, (low, high) in ends.items()]).first()
    found, ranks, missed = {}, {}, []
    for (c, (low, high)), (below, upto) in zip(ends.items(), sides):
        middle = near[cols.index(c)]["n"] - 1
        first, last = middle // 2 - below, (middle + 1) // 2 - below
        if first < 0 or last >= upto - below:
            missed.append(c)
        elif low == high:
            found[c] = low
        else:
            ranks[c] = first, last

    def long(names) -> DataFrame:
        return df.select(F.explode(F.array_compact(F.array(*[
            F.when(value[c].between(*ends[c]) if c in ranks else value[c].isNotNull(),
                   F.struct(F.lit(c).alias("feature"), value[c].alias("v"))) for c in names]))).alias("x")).select("x.*")

    if ranks:
        counts = value_counts(long(ranks), ["feature"], "v")
        upto = F.sum("cnt").over(Window.partitionBy("feature").orderBy("v"))
        wanted = df.sparkSession.createDataFrame([(c, *pair) for c, pair in ranks.items()], "feature string, first long, last long")
        # One row for each column.
        hits = counts.withColumn("upto", upto).join(F.broadcast(wanted), "feature").groupBy("feature").agg(
            F.min(F.when(F.col("upto") > F.col("first"), F.col("v"))).alias("low"),
            F.min(F.when(F.col("upto") > F.col("last"), F.col("v"))).alias("high"))
        found |= {r["feature"]: r["low"] + (r["high"] - r["low"]) * (0.5 if ranks[r["feature"]][0] < ranks[r["feature"]][1] else 0.0)
                  for r in hits.collect()}
    if missed:
        found |= {r["feature"]: r["median"] for r in linear_quantiles(long(missed), ["feature"], "v", {"median": 0.5}).collect()}
    return found


def global_row_number(df: DataFrame, group_cols: list[str], order_col: str, tie_cols: list[str],
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """1-based row number within each group by (order_col, *tie_cols) ascending, without a
    whole-group window: rows are bucketed on ``order_col`` and numbered inside buckets."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group_cols).agg(F.percentile_approx(order_col, probs, 10000).alias("_bounds"))
    with_b = (df.join(F.broadcast(bounds), group_cols, "left") if group_cols
              else df.crossJoin(F.broadcast(bounds)))
    with_b = with_b.withColumn("_bucket", _bucket_of(F.col(order_col), F.col("_bounds"), False)).drop("_bounds")
    totals = with_b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_t"))
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", F.coalesce(F.sum("_t").over(w_off), F.lit(0)).alias("_o"))
    joined = with_b.join(F.broadcast(offsets), [*group_cols, "_bucket"], "left")
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col, *tie_cols)
    return joined.withColumn("row_number", F.col("_o") + F.row_number().over(w_in)).drop("_bucket", "_o")
