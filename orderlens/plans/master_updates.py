"""A stored master table that grows batch by batch, without a rebuild.

``merge_batch`` adds a batch of raw rows: new orders, more items, payments or reviews of old
ones, or more lookup rows. Only the orders that the batch touches are joined anew, and only
their purchase months are written again; the other months' files stay in use. The
result equals a build over all batches together.

The table's folder holds one folder for each merge and a log. A merge counts once its line is
in the log, which is its last step. If it stops earlier, the table is as before, and
the same call starts afresh. A batch that the log names is not applied again. One merge
may run at a time; readers keep the files they began with.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.master import build_master
from orderlens.sources.master_store import MASTER_SCHEMA, exists, read_master
from orderlens.sources.tables import RAW_TABLES

ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")

#: The log's lines: after merge ``version``, ``months`` names the folder of each purchase month.
LOG_SCHEMA = "version int, batch string, folder string, months map<string,string>"


def merge_batch(spark: SparkSession, store: str, batch: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Add the raw rows of ``tables``, all nine of them, under the name ``batch``; returns the master table."""
    log = _log(spark, store)
    if batch not in {line.batch for line in log}:
        folder = f"{store}/merge-{len(log) + 1}-{uuid.uuid4().hex[:12]}"
        months = _merge(spark, folder, log, tables)
        line = spark.createDataFrame([(len(log) + 1, batch, folder, months)], LOG_SCHEMA)
        line.coalesce(1).write.mode("append").json(f"{store}/log")
    return read_merged(spark, store)


def read_merged(spark: SparkSession, store: str) -> DataFrame:
    """The master table after the last complete merge; empty before the first."""
    log = _log(spark, store)
    return _read_months(spark, log[-1].months if log else {})


def _log(spark: SparkSession, store: str) -> list[Row]:
    """One line for each merge, in order."""
    path = f"{store}/log"
    return spark.read.schema(LOG_SCHEMA).json(path).orderBy("version").collect() if exists(spark, path) else []


def _read_months(spark: SparkSession, months: dict[str, str]) -> DataFrame:
    if not months:
        return spark.createDataFrame([], MASTER_SCHEMA)
    return read_master(spark, list(months.values()))


def _merge(spark: SparkSession, folder: str, log: list[Row], tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write the batch's raw rows and the months it changes below ``folder``; returns where each month now lies."""
    fresh, raw = {}, {}
    for name in RAW_TABLES:
        tables[name].write.parquet(f"{folder}/{name}")
        reader = spark.read.schema(tables[name].schema)
        fresh[name] = reader.parquet(f"{folder}/{name}")
        raw[name] = reader.parquet(*(f"{line.folder}/{name}" for line in log), f"{folder}/{name}")
    months = dict(log[-1].months) if log else {}
    before = _read_months(spark, months)

    changed_orders(fresh, raw["products"], before).write.parquet(f"{folder}/changed_orders")
    changed = spark.read.schema("order_id string").parquet(f"{folder}/changed_orders")
    rebuilt = build_master({name: _by_order(df, changed, "left_semi") if name in ORDER_TABLES else df
                            for name, df in raw.items()})
    _with_month(rebuilt).write.parquet(f"{folder}/rebuilt")
    rebuilt = spark.read.schema(_with_month(before).schema).parquet(f"{folder}/rebuilt")

    touched = rebuilt.select("month").union(_with_month(_by_order(before, changed, "left_semi")).select("month"))
    touched = {str(r.month) for r in touched.distinct().collect()}
    kept = _by_order(_read_months(spark, {m: path for m, path in months.items() if m in touched}), changed, "left_anti")
    # Balanced by size: a small month becomes one file, a large one several.
    (rebuilt.unionByName(_with_month(kept)).hint("rebalance", "month")
     .write.partitionBy("month").parquet(f"{folder}/master"))
    written = {str(r.month) for r in spark.read.schema(rebuilt.schema).parquet(f"{folder}/master")
               .select("month").distinct().collect()}
    return ({m: path for m, path in months.items() if m not in touched}
            | {m: f"{folder}/master/month={m}" for m in written})


def changed_orders(fresh: dict[str, DataFrame], products: DataFrame, before: DataFrame) -> DataFrame:
    """(order_id) of the orders whose master rows may change with the batch ``fresh``.

    These have rows of their own in it, or its lookup rows belong to the customer,
    product, category, seller or zip code of an order in the table ``before``.
    """
    translated = products.join(fresh["category_translation"], "product_category_name", "left_semi")
    zips = fresh["geolocation"].select("geolocation_zip_code_prefix")
    lookups = {
        "customer_id": fresh["customers"].select("customer_id"),
        "product_id": fresh["products"].select("product_id").union(translated.select("product_id")),
        "seller_id": fresh["sellers"].select("seller_id"),
        "customer_zip_code_prefix": zips,
        "seller_zip_code_prefix": zips,
    }
    found = [fresh[name].select("order_id") for name in ORDER_TABLES]
    found += [before.join(keys.toDF(column), column, "left_semi").select("order_id") for column, keys in lookups.items()]
    return reduce(DataFrame.union, found).distinct()


def _by_order(df: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    return df.join(orders, df["order_id"].eqNullSafe(orders["order_id"]), how)


def _with_month(master: DataFrame) -> DataFrame:
    """Adds the purchase month as a number such as 202407, 0 if unknown."""
    at = F.col("order_purchase_timestamp")
    return master.withColumn("month", F.coalesce(F.year(at) * 100 + F.month(at), F.lit(0)))
