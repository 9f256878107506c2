"""Report and profiling jobs over one raw export folder.

Reports read the stored master table (see ``master_job.stored_master``); the
profiles read the raw tables directly, as a first look at an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import profiling as pf
from orderlens.operators import reports as rp
from orderlens.plans.master_job import stored_master
from orderlens.sources.tables import RAW_TABLES, load_tables, read_table


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_master(spark, data_dir)


def kpi_overview(spark, data_dir):
    return rp.kpi_overview(_m(spark, data_dir))


def summary_stats(spark, data_dir):
    return rp.summary_stats(_m(spark, data_dir))


def monthly_trend(spark, data_dir):
    return rp.monthly_trend(_m(spark, data_dir))


def monthly_series(spark, data_dir):
    return rp.monthly_series(_m(spark, data_dir))


def score_distribution(spark, data_dir):
    return rp.score_distribution(_m(spark, data_dir))


def delivery_by_score(spark, data_dir):
    return rp.delivery_by_score(_m(spark, data_dir))


def delivery_box_stats(spark, data_dir):
    return rp.delivery_box_stats(_m(spark, data_dir))


def delivery_quantiles_approx(spark, data_dir):
    return rp.delivery_quantiles_approx(_m(spark, data_dir))


def late_lift(spark, data_dir):
    return rp.late_lift(_m(spark, data_dir))


def lateness_buckets(spark, data_dir):
    return rp.lateness_buckets(_m(spark, data_dir))


def top_states(spark, data_dir):
    return rp.top_states(_m(spark, data_dir))


def state_scorecard(spark, data_dir):
    return rp.state_scorecard(_m(spark, data_dir))


def state_map_points(spark, data_dir, coordinates):
    """The state scorecard placed on the map with the built-in state-capital coordinates."""
    return rp.state_map_points(rp.state_scorecard(_m(spark, data_dir)), rp.state_lookup(spark, coordinates))


def same_state_performance(spark, data_dir):
    return rp.same_state_performance(_m(spark, data_dir))


def same_state_gap(spark, data_dir):
    return rp.same_state_gap(_m(spark, data_dir))


def top_categories(spark, data_dir):
    return rp.top_categories(_m(spark, data_dir))


def worst_categories(spark, data_dir):
    return rp.worst_categories(_m(spark, data_dir))


def payment_performance(spark, data_dir):
    return rp.payment_performance(_m(spark, data_dir))


def payment_mix(spark, data_dir):
    return rp.payment_mix(_m(spark, data_dir))


def installments_vs_score(spark, data_dir):
    return rp.installments_vs_score(_m(spark, data_dir))


def orders_by_hour(spark, data_dir):
    return rp.orders_by_hour(_m(spark, data_dir))


def orders_by_weekday(spark, data_dir):
    return rp.orders_by_weekday(_m(spark, data_dir))


def seller_scorecard(spark, data_dir):
    return rp.seller_scorecard(_m(spark, data_dir))


def seller_leaderboard(spark, data_dir, by: str = "avg_review"):
    return rp.seller_leaderboard(rp.seller_scorecard(_m(spark, data_dir)), by)


def worst_seller_share(spark, data_dir):
    return rp.worst_seller_share(_m(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return rp.correlation_matrix(_m(spark, data_dir))


def filter_domains(spark, data_dir):
    return rp.filter_domains(_m(spark, data_dir))


def slice_summary(spark, data_dir, state: str | None = "SP", category: str | None = None,
                  start: str = "2023-01-01", end: str = "2023-12-31"):
    return rp.slice_summary(_m(spark, data_dir), state, category, start, end)


def sample_distance_score(spark, data_dir, n: int = 5000, seed: int = 42):
    return rp.sample_distance_score(_m(spark, data_dir), n, seed)


def distinct_buyers_approx(spark, data_dir):
    return rp.distinct_buyers_approx(_m(spark, data_dir))


# ---------------------------------------------------------------- profiles of the raw export
def table_row_counts(spark, data_dir):
    return pf.table_row_counts(load_tables(spark, data_dir, pf.PROFILED_TABLES))


def key_uniqueness(spark, data_dir):
    return pf.key_uniqueness(read_table(spark, data_dir, "customers"), "customers", "customer_id").unionByName(
        pf.key_uniqueness(read_table(spark, data_dir, "market_orders"), "market_orders", "order_id"))


def milestone_null_counts(spark, data_dir):
    return pf.milestone_null_counts(read_table(spark, data_dir, "market_orders"))


def column_profile(spark, data_dir, names: tuple[str, ...] = RAW_TABLES):
    """The column profile of every raw table, one table per profile pass, unioned; prints three sample rows of each."""
    out = None
    for n in names:
        table = read_table(spark, data_dir, n)
        pf.sample_rows(table).show(vertical=True)
        p = pf.column_profile(table, n)
        out = p if out is None else out.unionByName(p)
    return out


def orders_per_customer(spark, data_dir):
    return pf.orders_per_customer(read_table(spark, data_dir, "market_orders"))


def items_per_order(spark, data_dir):
    return pf.items_per_order(read_table(spark, data_dir, "order_items"))


def payment_methods_per_order(spark, data_dir):
    return pf.payment_methods_per_order(read_table(spark, data_dir, "order_payments"))


def review_score_share(spark, data_dir):
    return pf.review_score_share(read_table(spark, data_dir, "order_reviews"))


def geo_zip_duplicates(spark, data_dir):
    return pf.geo_zip_duplicates(read_table(spark, data_dir, "geolocation"))
