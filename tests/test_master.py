"""The master table and its parts against their reference SQL, plus the edge cases of each rule."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.core import round_half_away, title_case
from orderlens.operators import master as mo
from orderlens.plans import master_job
from orderlens.sources.tables import load_tables
from orderlens.sources.timestamps import milestone_quarantine, parse_timestamps

from comparison import assert_same


@pytest.mark.parametrize("name, sql", [
    ("build_master_table", mo.MASTER_ORDERS_SQL),
    ("build_master_table_sql", mo.MASTER_ORDERS_MIN_PICK_SQL),
    ("item_rollup", mo.ITEM_ROLLUP_SQL),
    ("payment_rollup", mo.PAYMENT_ROLLUP_SQL),
    ("zip_centroids", mo.ZIP_CENTROIDS_SQL),
    ("order_review_lowest", mo.ORDER_REVIEW_LOWEST_SQL),
    ("delivery_metrics", mo.DELIVERY_METRICS_SQL),
    ("seller_customer_distance", mo.SELLER_CUSTOMER_DISTANCE_SQL),
    ("category_labels", mo.CATEGORY_LABELS_SQL),
    ("purchase_calendar", mo.PURCHASE_CALENDAR_SQL),
    ("parse_order_timestamps", mo.PARSED_ORDERS_SQL),
])
def test_matches_reference_sql(spark, small_dir, name, sql):
    assert_same(getattr(master_job, name)(spark, small_dir), small_dir, sql)


def test_master_keeps_every_order(spark, small_dir):
    m = master_job.build_master_table(spark, small_dir)
    orders = spark.read.parquet(f"{small_dir}/market_orders.parquet")
    assert m.select("order_id").distinct().count() == orders.count()
    assert len(m.columns) == 46


def test_parse_rules(spark):
    # Made-up milestone texts covering each parse rule.
    texts = ["2018-01-01", "junk", "", "N/A", "0000-00-00 00:00:00", "2023-02-30 10:00:00",
             "31/12/2023 18:00", "2023-01-01 24:00:00", "2023-05-06 07:08:09", None]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "order_id string, order_approved_at string")
    got = {r.order_id: r.order_approved_at for r in parse_timestamps(df, ("order_approved_at",)).collect()}
    assert got["0"] == dt.datetime(2018, 1, 1)
    assert got["8"] == dt.datetime(2023, 5, 6, 7, 8, 9)
    assert all(got[str(i)] is None for i in (1, 2, 3, 4, 5, 6, 7, 9))
    q = milestone_quarantine(df, cols=("order_approved_at",))
    assert sorted(r.order_id for r in q.collect()) == ["1", "2", "3", "4", "5", "6", "7"]


def test_item_rollup_picks(spark):
    # Made-up items of one order, one of them stored twice.
    items = spark.createDataFrame(
        [("o", 1, "p2", "s1", 10.0, 2.0), ("o", 2, "p1", "s2", 30.0, 6.0), ("o", 2, "p1", "s2", 30.0, 6.0),
         ("z", 1, "p3", "s3", 0.0, 5.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")
    first = {r.order_id: r for r in mo.item_rollup(items, "first").collect()}
    assert (first["o"].order_item_count, first["o"].total_price, first["o"].total_freight) == (2, 40.0, 8.0)
    assert (first["o"].avg_item_price, first["o"].freight_ratio) == (20.0, 0.2)
    assert (first["o"].product_id, first["o"].seller_id) == ("p2", "s1")
    assert first["z"].freight_ratio is None
    low = mo.item_rollup(items, "min").where("order_id = 'o'").first()
    assert (low.product_id, low.seller_id) == ("p1", "s1")


def test_payment_rollup_picks(spark):
    pays = spark.createDataFrame([("o", 3, "boleto", 1, 5.0), ("o", 1, "voucher", 1, 5.0), ("o", 2, "voucher", 1, 5.0)],
                                 "order_id string, payment_sequential int, payment_type string, "
                                 "payment_installments int, payment_value double")
    r = mo.payment_rollup(pays, "first").first()
    assert (r.payment_methods_count, r.payment_type, r.total_payment_value) == (3, "voucher", 15.0)
    assert mo.payment_rollup(pays, "min").first().payment_type == "boleto"


def test_lateness_flag_and_distance(spark):
    df = spark.createDataFrame([
        ("a", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 10)),
        ("b", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10, 0, 0, 1), dt.datetime(2024, 1, 10)),
        ("c", dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 10))],
        "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    late = {r.order_id: r.is_late for r in mo.with_delivery_metrics(df).collect()}
    assert late == {"a": 0, "b": 1, "c": 0}
    pts = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17), (0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0)],
                                "a double, b double, c double, d double")
    d = [r.km for r in pts.select(round_half_away(mo.distance_km("a", "b", "c", "d"), 3).alias("km")).collect()]
    assert d == [360.624, 111.195, None]


def test_same_state_and_title_case(spark):
    df = spark.createDataFrame([(None, None, "a_b2b_x-y"), ("SP", "SP", "home_kitchen_tools")],
                               "customer_state string, seller_state string, c string")
    rows = df.select(mo.same_state_flag().alias("s"), title_case(F.translate("c", "_", " ")).alias("t")).collect()
    assert [(r.s, r.t) for r in rows] == [(0, "A B2B X-Y"), (1, "Home Kitchen Tools")]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10),), (dt.datetime(2024, 1, 6, 23),), (None,)],
                               "order_purchase_timestamp timestamp_ntz")
    got = [(r.purchase_dayofweek, r.is_weekend) for r in mo.calendar_features(df).collect()]
    assert got == [(0, 0), (5, 1), (None, 0)]


def test_review_texts_are_shuffled_once(spark, small_dir, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.debug.maxToStringFields": "200"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        mo.build_master(load_tables(spark, small_dir)).explain("formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    steps = [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange" in step]
    assert len(steps) > 5 and sum("review_comment_message" in step for step in steps) == 1
