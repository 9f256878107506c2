"""Jobs that a data team runs around the reports: checks of an export, alerts, and one refresh of all charts.

What a job lists in detail is written to a new folder, by default below the work folder,
and its summary is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import links, outreach, reports, variants
from orderlens.operators.features import order_level
from orderlens.operators.master import MASTER_COLUMNS, MASTER_SQL_COLUMNS
from orderlens.plans.master_job import build_master_table_sql, stored_master
from orderlens.session import checkpoint, scratch_path
from orderlens.sources.tables import load_tables

#: The charts' reports with their keys.
DASHBOARD = {
    "summary_stats": (), "monthly_series": ("month_end",), "score_distribution": ("review_score",),
    "delivery_box_stats": ("review_score", "measure"), "payment_mix": ("payment_type",),
    "orders_by_hour": ("purchase_hour",), "orders_by_weekday": ("day_index",), "state_scorecard": ("customer_state",),
    "same_state_gap": (), "seller_scorecard": ("seller_id",),
}


def export_link_audit(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """How many rows of each raw table find no partner in the table they refer to; the keys are written to ``out_path``."""
    counts = checkpoint(spark, links.link_counts(load_tables(spark, data_dir)))
    links.unmatched_keys(counts).write.parquet(out_path or scratch_path(spark, "unmatched-keys"))
    return links.link_summary(spark, counts)


def open_order_alerts(spark: SparkSession, data_dir: str, as_of: str = "2024-12-01 00:00:00") -> DataFrame:
    """Orders under way at ``as_of`` that support may have to look after."""
    t = load_tables(spark, data_dir, ("market_orders", "order_items", "order_reviews"))
    return outreach.open_order_alerts(t["market_orders"], t["order_items"], t["order_reviews"], as_of)


def repeat_buyers_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a negative first review costs in later orders."""
    t = load_tables(spark, data_dir, ("market_orders", "customers", "order_reviews"))
    return outreach.repeat_buyers_after_review(t["market_orders"], t["customers"], t["order_reviews"])


def regional_fulfilment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories each state's customers get from other states."""
    t = load_tables(spark, data_dir, ("order_items", "products", "sellers", "category_translation"))
    return outreach.regional_fulfilment_gaps(stored_master(spark, data_dir), t["order_items"], t["products"], t["sellers"],
                                             t["category_translation"])


def compare_master_variants(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """In how many orders each column of the two master tables differs; both values are written to ``out_path``."""
    columns = [c for c in MASTER_COLUMNS if c in MASTER_SQL_COLUMNS and c not in ("order_id", "review_score", "review_comment_message")]
    first = order_level(stored_master(spark, data_dir)).select("order_id", *columns)
    second = order_level(build_master_table_sql(spark, data_dir)).select("order_id", *columns)
    path = out_path or scratch_path(spark, "master-differences")
    found = variants.differing_values(first, second, "order_id", columns)
    found.write.parquet(path)
    differing = spark.read.schema(found.schema).parquet(path).groupBy("column_name").agg(F.count("*").alias("differing_orders"))
    orders = stored_master(spark, data_dir).agg(F.count_distinct("order_id").alias("orders"))
    named = spark.createDataFrame([(c,) for c in columns], "column_name string")
    # The number of orders is one row.
    return named.crossJoin(F.broadcast(orders)).join(differing, "column_name", "left").na.fill(0)


def long_form(report: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    """(report, item, measure, value): a row for each number of a report, named by the report's key."""
    item = F.col(key[0]).cast("string") if len(key) == 1 else F.concat_ws("|", *key) if key else F.lit("all")
    numbers = [F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
               for f in report.schema.fields if f.name not in key and isinstance(f.dataType, T.NumericType)]
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.explode(F.array(*numbers)).alias("n")).select(
        "report", "item", "n.*")


def dashboard_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every chart's table below ``out_dir``, all from one version of the master table, and return their figures."""
    out_dir = out_dir or scratch_path(spark, "dashboard")
    master, figures = stored_master(spark, data_dir), None
    for name, key in DASHBOARD.items():
        report = getattr(reports, name)(master)
        report.write.parquet(f"{out_dir}/{name}")
        figure = long_form(spark.read.schema(report.schema).parquet(f"{out_dir}/{name}"), name, key)
        figures = figure if figures is None else figures.unionByName(figure)
    return figures
