import datetime as dt
from decimal import Decimal

from curbside.operators import intermediate as I
from curbside.operators import marts as M
from curbside.operators import staging as S
from tests.helpers import LOAD, raw_rows

AS_OF = dt.datetime(2024, 7, 1)
TS = dt.datetime(2024, 6, 20, 12, 0, 0)


def _orders(spark):
    headers = raw_rows(spark, "raw_order_header", [
        {"order_id": 1, "truck_id": 1, "customer_id": 7, "order_ts": TS,
         "served_ts": TS + dt.timedelta(minutes=4), "order_amount": 20, "order_total": 20},
        # Order without lines.
        {"order_id": 2, "truck_id": 1, "customer_id": 7, "order_ts": TS, "order_amount": 5,
         "order_total": 5},
        # Re-delivered in a later load with a corrected served time: the later copy wins.
        {"order_id": 3, "truck_id": 2, "order_ts": TS, "served_ts": TS, "order_total": 9,
         "_ingestion_timestamp": LOAD},
        {"order_id": 3, "truck_id": 2, "order_ts": TS, "served_ts": TS + dt.timedelta(minutes=20),
         "order_total": 9, "_ingestion_timestamp": LOAD + dt.timedelta(days=1)},
    ])
    lines = raw_rows(spark, "raw_order_detail", [
        {"order_detail_id": 10, "order_id": 1, "menu_item_id": 100, "quantity": 2, "unit_price": 5,
         "price": 10},
        {"order_detail_id": 11, "order_id": 1, "menu_item_id": 101, "quantity": 1, "unit_price": 10,
         "price": 10, "order_item_discount_amount": 1},
        # Exact copy of a line: counted once.
        {"order_detail_id": 11, "order_id": 1, "menu_item_id": 101, "quantity": 1, "unit_price": 10,
         "price": 10, "order_item_discount_amount": 1},
        # Unknown item: cost 0, no category.
        {"order_detail_id": 12, "order_id": 3, "menu_item_id": 999, "quantity": 1, "unit_price": 9,
         "price": 9},
        # Invalid line (negative price) is left out.
        {"order_detail_id": 13, "order_id": 3, "menu_item_id": 100, "quantity": 1, "unit_price": 9,
         "price": -9},
        # Orphan line without a header.
        {"order_detail_id": 14, "order_id": 99, "menu_item_id": 100, "quantity": 1, "unit_price": 5,
         "price": 5},
    ])
    menu = raw_rows(spark, "raw_menu", [
        {"menu_id": 1, "menu_item_id": 100, "menu_item_name": "Taco", "item_category": "Main",
         "cost_of_goods_usd": 2, "sale_price_usd": 5, "truck_brand_name": "a"},
        {"menu_id": 2, "menu_item_id": 101, "menu_item_name": "Soda", "item_category": "drink",
         "cost_of_goods_usd": 1, "sale_price_usd": 10, "truck_brand_name": "b"},
    ])
    return S.stg_order_headers(headers), S.stg_order_details(lines), S.stg_menu(menu)


def test_basket_totals_and_enrichment(spark):
    headers, lines, menu = _orders(spark)
    basket = {r.order_id: r for r in I.order_basket_totals(lines, menu).collect()}
    assert set(basket) == {1, 3, 99}
    b1 = basket[1]
    assert (b1.line_item_count, b1.total_items_ordered) == (2, 3)
    assert b1.calculated_order_total == Decimal("19.0000")
    assert b1.total_cost_of_goods == Decimal("5.00")
    assert b1.order_profit == Decimal("14.0000")
    assert b1.categories_ordered == "Beverage, Main Dish"
    assert b1.avg_item_price == 7.5
    b3 = basket[3]
    assert (b3.category_count, b3.categories_ordered, b3.total_cost_of_goods) == (0, "", Decimal("0.00"))

    enriched = {r.order_id: r for r in I.int_orders_enriched(headers, lines, menu).collect()}
    assert set(enriched) == {1, 2, 3}
    e1 = enriched[1]
    assert e1.order_profit_margin_pct == Decimal("70.0000")
    assert (e1.order_size_category, e1.service_speed_category, e1.revenue_category) == (
        "Small", "Fast", "Medium Value")
    e2 = enriched[2]
    assert (e2.line_item_count, e2.avg_item_price, e2.categories_ordered) == (0, 0.0, "")
    assert (e2.order_size_category, e2.service_speed_category) == ("Small", "Very Slow")
    assert enriched[3].processing_time_minutes == 20


def test_history_lifetime_value_and_segments(spark):
    day = dt.datetime(2024, 3, 1, 12)
    headers = raw_rows(spark, "raw_order_header", [
        {"order_id": 1, "truck_id": 1, "customer_id": 1, "order_ts": day, "order_total": 10},
        {"order_id": 2, "truck_id": 1, "customer_id": 1, "order_ts": day + dt.timedelta(days=73),
         "order_total": 10},
        {"order_id": 3, "truck_id": 1, "customer_id": 2, "order_ts": day, "order_total": 10},
        {"order_id": 4, "truck_id": 1, "customer_id": 2, "order_ts": day, "order_total": 10},
    ])
    empty_lines = raw_rows(spark, "raw_order_detail", [])
    empty_menu = raw_rows(spark, "raw_menu", [])
    enriched = I.int_orders_enriched(
        S.stg_order_headers(headers), S.stg_order_details(empty_lines), S.stg_menu(empty_menu)
    )
    members = S.stg_customer_loyalty(raw_rows(spark, "raw_customer_loyalty", [
        {"customer_id": 1, "sign_up_date": dt.date(2020, 1, 1)},
        {"customer_id": 2, "sign_up_date": dt.date(2020, 1, 1)},
        {"customer_id": 3, "sign_up_date": dt.date(2020, 1, 1)},
    ]), AS_OF)
    seg = {r.customer_id: r for r in I.int_customers_segmented(members, enriched, AS_OF).collect()}
    assert seg[1].estimated_lifetime_value == 100.0
    assert seg[2].estimated_lifetime_value == 30.0
    c3 = seg[3]
    assert (c3.total_orders, c3.days_since_last_order, c3.customer_segment) == (0, 9999, "New")
    assert (c3.estimated_lifetime_value, c3.is_active_customer) == (0.0, False)
    assert c3.digital_engagement_level == "Traditional"


def test_segment_thresholds(spark):
    from pyspark.sql import functions as F

    rows = [(180, 3, "49.99"), (181, 3, "49.99"), (181, 3, "50.00"), (30, 10, "200.00"),
            (60, 5, "100.00"), (90, 3, "0.00"), (20, 2, "0.00")]
    df = spark.createDataFrame(rows, "r int, f long, m string").withColumn(
        "m", F.col("m").cast("decimal(20,2)"))
    got = [r.s for r in df.select(
        I.customer_segment(F.col("r"), F.col("f"), F.col("m"), F.lit(400)).alias("s")).collect()]
    assert got == ["Occasional", "Churned", "At Risk", "VIP", "Loyal", "Regular", "New"]


def test_dimensions_dedup_and_keys(spark):
    franchises = S.stg_franchises(raw_rows(spark, "raw_franchise", [
        {"franchise_id": 5, "first_name": "A", "last_name": "B", "_ingestion_timestamp": LOAD},
        {"franchise_id": 5, "first_name": "C", "last_name": "D",
         "_ingestion_timestamp": LOAD + dt.timedelta(days=1)},
    ]))
    dim_f = M.dim_franchise(franchises)
    rows = dim_f.collect()
    assert len(rows) == 1 and rows[0].franchise_owner_name == "C D"
    trucks = S.stg_truck(raw_rows(spark, "raw_truck", [
        {"truck_id": 1, "franchise_flag": 0, "franchise_id": 5, "year": 2024, "ev_flag": 0,
         "truck_opening_date": dt.date(2023, 7, 1)},
        {"truck_id": 2, "franchise_flag": 1, "franchise_id": 5, "year": 2016, "ev_flag": 0,
         "truck_opening_date": dt.date(2024, 6, 1)},
        {"truck_id": 3, "franchise_flag": 1, "franchise_id": 77, "ev_flag": 1,
         "truck_opening_date": dt.date(2024, 7, 1)},
    ]), AS_OF)
    dim_t = {r.truck_id: r for r in M.dim_truck(trucks, dim_f, AS_OF).collect()}
    assert dim_t[1].franchise_sk is None
    assert dim_t[2].franchise_sk == rows[0].franchise_sk
    assert dim_t[3].franchise_sk is None
    assert (dim_t[1].sustainability_score, dim_t[1].operational_category) == (80, "Established Performer")
    assert (dim_t[2].sustainability_score, dim_t[2].operational_category) == (40, "New Launch")
    assert (dim_t[3].sustainability_score, dim_t[3].operational_category) == (100, "Inactive")


def test_fact_keys_default_to_unknown(spark):
    headers, lines, menu = _orders(spark)
    enriched = I.int_orders_enriched(headers, lines, menu)
    empty = spark.createDataFrame([], "truck_id bigint, truck_sk string")
    no_loc = spark.createDataFrame([], "location_id bigint, location_sk string")
    customers = spark.createDataFrame([(7, "k7")], "customer_id bigint, customer_sk string")
    fact = {r.order_id: r for r in M.fact_order(enriched, empty, no_loc, customers).collect()}
    assert len(fact) == 3
    assert fact[1].truck_sk == "-1" and fact[1].customer_sk == "k7"
    assert fact[3].customer_sk == "-1"
    dim_items = spark.createDataFrame(
        [(100, "m100", Decimal("2.00"), "Main Dish", "A", True, False, False)],
        "menu_item_id bigint, menu_item_sk string, cost_of_goods_usd decimal(10,2), "
        "item_category string, truck_brand_name string, is_vegetarian boolean, is_vegan boolean, "
        "is_gluten_free boolean",
    )
    detail = {r.order_detail_id: r for r in M.fact_order_detail(
        I.valid_current_lines(lines), M.fact_order(enriched, empty, no_loc, customers), dim_items
    ).collect()}
    assert set(detail) == {10, 11, 12, 14}
    assert detail[14].order_sk == "-1"
    assert detail[10].line_cost_of_goods == Decimal("4.00")
    assert detail[10].line_profit_margin_pct == Decimal("60.0000")
    assert (detail[11].menu_item_sk, detail[11].line_cost_of_goods, detail[11].is_vegan) == (
        "-1", Decimal("0.00"), False)
