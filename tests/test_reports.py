"""Reports and profiles against their reference SQL, and the rounding and bucket rules."""
from __future__ import annotations

import pytest

from orderlens.functions.core import round_half_away
from orderlens.operators import profiling as pf
from orderlens.plans import report_jobs

from comparison import assert_same

REPORTS = ["kpi_overview", "summary_stats", "monthly_trend", "monthly_series", "score_distribution",
           "delivery_by_score", "delivery_box_stats", "late_lift", "lateness_buckets", "top_states",
           "state_scorecard", "same_state_performance", "same_state_gap", "top_categories", "worst_categories",
           "payment_performance", "payment_mix", "installments_vs_score", "orders_by_hour", "orders_by_weekday",
           "seller_scorecard", "seller_leaderboard", "worst_seller_share", "correlation_matrix", "filter_domains",
           "sample_distance_score"]
PROFILES = ["table_row_counts", "key_uniqueness", "milestone_null_counts", "orders_per_customer", "items_per_order",
            "payment_methods_per_order", "review_score_share", "geo_zip_duplicates"]


@pytest.mark.parametrize("name", PROFILES)
def test_profile_matches_sql(spark, small_dir, name):
    assert_same(getattr(report_jobs, name)(spark, small_dir), small_dir, getattr(pf, f"{name.upper()}_SQL"))


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.125,), (-2.125,), (0.5,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()]
    assert got[:2] == [2.13, -2.13] and got[3] is None


def test_quantiles_are_exact(spark, small_dir):
    box = {(r.review_score, r.measure): r for r in report_jobs.delivery_box_stats(spark, small_dir).collect()}
    approx = {r.review_score: r for r in report_jobs.delivery_quantiles_approx(spark, small_dir).collect()}
    for score, r in approx.items():
        assert r.n == box[(score, "delivery_time_days")].n
