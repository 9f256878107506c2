"""Link audit, alerts, repeat buyers, variants of the master table, and the refresh of all charts."""
from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparison import assert_same, rows_of
from orderlens.operators import links, outreach, variants
from orderlens.plans import master_job, operations_jobs, report_jobs


def test_links_match_sql_and_list_their_unmatched_keys(spark, small_dir, tmp_path):
    summary = operations_jobs.export_link_audit(spark, small_dir, str(tmp_path / "keys"))
    assert_same(summary, small_dir, links.LINK_SUMMARY_SQL)
    listed = spark.read.parquet(str(tmp_path / "keys")).groupBy("child", "parent").agg(
        F.count("*").alias("unmatched_keys"), F.sum("rows").alias("unmatched_rows"))
    assert rows_of(listed) == rows_of(summary.filter("unmatched_keys > 0").select("child", "parent", "unmatched_keys", "unmatched_rows"))


def test_links_of_empty_tables_and_null_keys(spark):
    link = (links.Link("a", "k", "b", "k"), links.Link("b", "k", "c", "k"))
    tables = {"a": spark.createDataFrame([("x",), ("x",), ("X",), (None,)], "k string"),
              "b": spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string"), "c": spark.createDataFrame([], "k string")}
    assert rows_of(links.link_summary(spark, links.link_counts(tables, link), link)) == [("a", "b", 4, 1, 1, 1, 1), ("b", "c", 4, 1, 3, 2, 0)]
    nothing = {name: tables["c"] for name in tables}
    assert rows_of(links.link_summary(spark, links.link_counts(nothing, link), link)) == [("a", "b", 0, 0, 0, 0, 0), ("b", "c", 0, 0, 0, 0, 0)]


def test_open_orders_match_sql(spark, small_dir):
    as_of = "2024-06-01 00:00:00"
    found = operations_jobs.open_order_alerts(spark, small_dir, as_of)
    assert found.count() > 0
    columns = ["order_id", "seller_id", "days_past_estimate", "seller_avg_review", "late_alert", "seller_alert"]
    assert found.columns == columns
    assert_same(found, small_dir, outreach.open_order_alerts_sql(as_of))


def test_repeat_buyers_match_sql(spark, small_dir):
    assert_same(operations_jobs.repeat_buyers_after_review(spark, small_dir), small_dir, outreach.REPEAT_BUYERS_AFTER_REVIEW_SQL)


def test_a_buyer_returns_up_to_the_last_moment(spark):
    orders = spark.createDataFrame([
        ("a1", "a", "2024-01-01 10:00:00"), ("a2", "a", "2024-06-29 10:00:00"), ("b1", "b", "2024-01-01 10:00:00"),
        ("b2", "b", "2024-06-29 10:00:01"), ("c1", "c", "2024-01-03"), ("d1", "d", "no date")],
        "order_id string, customer_id string, order_purchase_timestamp string")
    customers = spark.createDataFrame([(c, c.upper()) for c in "abcd"], "customer_id string, customer_unique_id string")
    reviews = spark.createDataFrame([("a1", "r", 5, None), ("a1", "s", 2, None)],
                                    "order_id string, review_id string, review_score int, review_comment_message string")
    assert rows_of(outreach.repeat_buyers_after_review(orders, customers, reviews)) == [
        ("2024-01", "negative", 1, 1, 100.0), ("2024-01", "none", 1, 0, 0.0)]


def test_regional_gaps_add_up(spark, small_dir):
    gaps = operations_jobs.regional_fulfilment_gaps(spark, small_dir)
    master = report_jobs.stored_master(spark, small_dir).filter("order_status = 'delivered'")
    expected = master.filter("customer_state is not null and product_category is not null").groupBy(
        "customer_state", "product_category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("seller_state") != F.col("customer_state"), F.col("order_id"))).alias("cross_state_orders"))
    assert rows_of(gaps.select(*expected.columns)) == rows_of(expected)
    # A delivered order from the same state has a local seller.
    assert gaps.filter("orders > cross_state_orders and local_sellers = 0").join(
        master.filter("seller_state = customer_state"), ["customer_state", "product_category"], "left_semi").count() == 0


def test_variants_differ_only_in_picked_values(spark, small_dir, tmp_path):
    found = operations_jobs.compare_master_variants(spark, small_dir, str(tmp_path / "values")).collect()
    assert len(found) == 36 and len({r.orders for r in found}) == 1
    differing = {r.column_name for r in found if r.differing_orders}
    assert all(c == "payment_type" or c == "same_state" or c.startswith(("product_", "seller_")) for c in differing)
    assert spark.read.parquet(str(tmp_path / "values")).count() == sum(r.differing_orders for r in found)


def test_nulls_and_rounding_in_comparisons(spark):
    left = spark.createDataFrame([(1, 1.0, "a"), (2, None, None), (3, 5.0, None)], "id int, x double, t string")
    right = spark.createDataFrame([(1, 1.0 + 1e-12, "A"), (2, None, None), (3, 5.1, "b")], "id int, x double, t string")
    assert rows_of(variants.differing_values(left, right, "id", ["x", "t"])) == [
        (1, "t", "a", "A"), (3, "t", None, "b"), (3, "x", "5.0", "5.1")]


def test_dashboard_figures_equal_the_reports(spark, small_dir, tmp_path):
    figures = operations_jobs.dashboard_refresh_job(spark, small_dir, str(tmp_path / "charts")).collect()
    assert {r.report for r in figures} == set(operations_jobs.DASHBOARD)
    assert len({(r.report, r.item, r.measure) for r in figures}) == len(figures)
    value = {(r.report, r.item, r.measure): r.value for r in figures}
    for row in spark.read.parquet(str(tmp_path / "charts" / "state_scorecard")).collect():
        assert value["state_scorecard", row.customer_state, "revenue"] == row.revenue
    assert value["summary_stats", "all", "total_orders"] == report_jobs.summary_stats(spark, small_dir).first().total_orders


def test_reports_keep_their_version_while_a_new_one_is_built(spark, small_dir, tmp_path):
    root = str(tmp_path / "master")
    earlier = master_job.build_master_table(spark, small_dir, root)
    rows = earlier.count()
    later = master_job.build_master_table(spark, small_dir, root)
    assert earlier.inputFiles() != later.inputFiles() and earlier.count() == later.count() == rows


@pytest.mark.parametrize("change", [True, False])
def test_a_changed_export_gets_a_new_master_table(spark, tmp_path, change):
    from orderlens.sources.master_store import export_fingerprint
    table = spark.range(5).coalesce(1)
    table.write.parquet(str(tmp_path / "customers.parquet"))
    before = export_fingerprint(spark, str(tmp_path), ("customers", "sellers"))
    if change:
        table.write.mode("append").parquet(str(tmp_path / "customers.parquet"))
    assert (export_fingerprint(spark, str(tmp_path), ("customers", "sellers")) != before) is change
