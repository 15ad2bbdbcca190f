import datetime as dt
from decimal import Decimal

from curbside.operators import staging as S
from tests.helpers import raw_rows

AS_OF = dt.datetime(2024, 7, 1)


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_countries_clean_codes_and_drop_unusable(spark):
    raw = raw_rows(spark, "raw_country", [
        {"country_id": 1, "country": " uk ", "iso_country": " gb", "iso_currency": "pounds", "city_id": 10},
        {"country_id": 2, "country": "Germany", "iso_country": "DE", "iso_currency": "eur", "city_id": 11},
        {"country_id": 3, "country": "united states", "iso_country": "USA", "iso_currency": "USD", "city_id": 12},
        {"country_id": 4, "country": "  ", "iso_country": "FR", "city_id": 13},
        {"country_id": 5, "country": "united states", "iso_country": " us", "city_id": 14},
    ])
    out = by_id(S.stg_countries(raw), "country_id")
    assert set(out) == {1, 2, 5}
    uk = out[1]
    assert (uk.country_name, uk.iso_country, uk.iso_currency, uk.region_name) == (
        "United Kingdom", "GB", "USD", "Europe")
    assert uk.country_sk == "c4ca4238a0b923820dcc509a6f75849b"
    assert (out[2].region_name, out[2].iso_currency) == ("Other", "EUR")
    assert (out[5].country_name, out[5].region_name) == ("United States", "North America")


def test_franchise_contacts_and_title_case(spark):
    # Contact details below are made up for the test.
    raw = raw_rows(spark, "raw_franchise", [
        {"franchise_id": 1, "last_name": "lee", "e_mail": "A@B.co", "city": "winston-SALEM",
         "phone_number": "+1 (555) 010-0000"},
        {"franchise_id": 2, "first_name": "", "last_name": "x", "e_mail": " A@B.co"},
        {"franchise_id": 3, "first_name": "a", "last_name": "b", "e_mail": "A@B.co\n"},
        {"franchise_id": 4, "first_name": "a", "last_name": "b", "e_mail": "a@@b.co"},
    ])
    out = by_id(S.stg_franchises(raw), "franchise_id")
    one = out[1]
    assert one.franchise_owner_name == " LEE"
    assert one.has_complete_name is False
    assert (one.email, one.has_valid_email) == ("a@b.co", True)
    assert one.phone_number == "+15550100000"
    assert one.city_name == "Winston-Salem"
    assert out[2].has_complete_name is True
    assert (out[2].email, out[2].has_valid_email) == (None, False)
    assert (out[3].email, out[3].has_valid_email) == (None, False)
    assert out[4].has_valid_email is False


def test_location_keywords_match_inside_words(spark):
    raw = raw_rows(spark, "raw_location", [
        {"location_id": 1, "location": "Downtown Park"},
        {"location_id": 2, "location": "City College"},
        {"location_id": 3, "location": "Oak Business Park"},
        {"location_id": 4, "location": "Seventh Ave"},
        {"location_id": 5, "location": "   "},
        {"location_id": 6, "location": None},
    ])
    out = by_id(S.stg_locations(raw), "location_id")
    assert set(out) == {1, 2, 3, 4}
    got = {k: (v.location_type, v.estimated_foot_traffic) for k, v in out.items()}
    assert got == {1: ("Park", "High"), 2: ("University", "Low"), 3: ("Park", "Medium"),
                   4: ("Event", "Low")}


def test_menu_margin_json_and_diet_flags(spark):
    raw = raw_rows(spark, "raw_menu", [
        {"menu_id": 1, "menu_item_id": 1, "menu_item_name": "Kingfish Taco", "sale_price_usd": 3.00,
         "cost_of_goods_usd": 1.00, "menu_item_health_metrics_obj": "{}", "item_category": " entrees"},
        {"menu_id": 2, "menu_item_id": 2, "menu_item_name": "Plain", "sale_price_usd": 2.00,
         "cost_of_goods_usd": 2.00, "item_category": "Snack",
         "menu_item_health_metrics_obj": '{"calories": "435", "vegan": "true", "vegetarian": true}'},
        {"menu_id": 3, "menu_item_id": 3, "menu_item_name": "Bowl", "sale_price_usd": None,
         "menu_item_health_metrics_obj": '{"calories": 435, "fat_g": '},
        {"menu_id": 4, "menu_item_id": 4, "menu_item_name": " "},
    ])
    out = by_id(S.stg_menu(raw), "menu_item_id")
    assert set(out) == {1, 2, 3}
    taco = out[1]
    assert taco.profit_margin_pct == Decimal("66.00")
    assert taco.has_valid_pricing is True
    assert taco.calories == 0.0
    assert taco.is_gluten_free is True
    assert taco.item_category == "Main Dish"
    plain = out[2]
    assert plain.has_valid_pricing is False
    assert plain.calories == 435.0
    assert plain.is_vegan is False
    assert plain.is_vegetarian is True
    assert plain.item_category == "SNACK"
    bowl = out[3]
    assert bowl.sale_price_usd == Decimal("0.00")
    assert bowl.profit_margin_pct == Decimal("0.00")
    assert bowl.calories == 0.0


def test_truck_status_as_of(spark):
    raw = raw_rows(spark, "raw_truck", [
        {"truck_id": 1, "year": 2023, "truck_opening_date": dt.date(2024, 7, 1), "franchise_flag": 1},
        {"truck_id": 2, "year": 2019, "truck_opening_date": dt.date(2023, 7, 2)},
        {"truck_id": 3, "year": 0, "truck_opening_date": dt.date(2024, 8, 1)},
        {"truck_id": 4, "year": None, "truck_opening_date": None, "ev_flag": 1},
    ])
    out = by_id(S.stg_truck(raw, AS_OF), "truck_id")
    t1 = out[1]
    assert (t1.operational_status, t1.days_in_operation, t1.truck_maturity) == ("Active", 0, "New Truck")
    assert t1.vehicle_age_category == "New"
    assert t1.is_franchise is True
    t2 = out[2]
    assert (t2.days_in_operation, t2.truck_maturity, t2.vehicle_age_category) == (365, "Established", "Standard")
    t3 = out[3]
    assert (t3.operational_status, t3.days_in_operation, t3.truck_maturity) == ("Planned", 0, "Pre-Launch")
    assert t3.vehicle_age_category == "Legacy"
    t4 = out[4]
    assert (t4.operational_status, t4.truck_maturity, t4.is_electric_vehicle) == ("Unknown", "Mature", True)


def test_customer_profile_labels(spark):
    raw = raw_rows(spark, "raw_customer_loyalty", [
        {"customer_id": 1, "birthday_date": dt.date(1999, 12, 31), "preferred_language": " eng ",
         "gender": "f", "marital_status": "MARRIED", "sign_up_date": dt.date(2024, 6, 1)},
        {"customer_id": 2, "birthday_date": dt.date(1890, 1, 1), "preferred_language": "Korean",
         "gender": "x", "marital_status": None, "sign_up_date": None},
    ])
    out = by_id(S.stg_customer_loyalty(raw, AS_OF), "customer_id")
    c1 = out[1]
    assert (c1.age, c1.age_group, c1.preferred_language) == (25, "Millennial", "English")
    assert (c1.gender, c1.marital_status) == ("Female", "Married")
    assert (c1.days_since_signup, c1.initial_segment) == (30, "New")
    assert c1.has_valid_birthday is True
    c2 = out[2]
    assert (c2.preferred_language, c2.gender, c2.marital_status) == ("KOREAN", "Not specified", "Not specified")
    assert c2.initial_segment == "Veteran"
    assert c2.has_valid_birthday is False
    assert c2.age_group == "Boomer+"


def test_header_rules(spark):
    ts = dt.datetime
    raw = raw_rows(spark, "raw_order_header", [
        {"order_id": 1, "truck_id": 1, "order_ts": ts(2024, 6, 30, 10, 0, 59),
         "served_ts": ts(2024, 6, 30, 10, 1, 0), "order_amount": 100.00,
         "order_discount_amount": 0.99, "order_total": 99.01, "order_channel": " walkin",
         "order_currency": " usd ", "discount_id": "  "},
        {"order_id": 2, "truck_id": 1, "order_ts": ts(2024, 6, 24, 22, 0, 0), "order_total": 5,
         "order_channel": None, "order_currency": None},
        {"order_id": 3, "truck_id": 1, "order_ts": ts(2024, 6, 24, 22, 0, 0), "order_total": 0},
        {"order_id": 4, "truck_id": None, "order_ts": ts(2024, 6, 24, 22, 0, 0), "order_total": 5},
        {"order_id": 5, "truck_id": 1, "order_ts": ts(2024, 6, 30, 10, 0, 0), "order_total": 5,
         "order_amount": 3.00, "order_discount_amount": 2.00, "order_channel": "APP"},
    ])
    out = by_id(S.stg_order_headers(raw), "order_id")
    assert set(out) == {1, 2, 5}
    o1 = out[1]
    assert o1.discount_percentage == Decimal("0.00")
    assert o1.processing_time_minutes == 1
    assert (o1.order_day_of_week, o1.meal_period, o1.order_channel) == (7, "Breakfast", "Walk-up")
    assert (o1.order_currency, o1.discount_id) == ("USD", None)
    o2 = out[2]
    assert (o2.order_day_of_week, o2.meal_period, o2.order_channel) == (1, "Late Night", "Other")
    assert o2.processing_time_minutes is None
    assert o2.order_currency == "USD"
    assert out[5].discount_percentage == Decimal("66.00")
    assert out[5].order_channel == "Mobile App"


def test_line_rules(spark):
    raw = raw_rows(spark, "raw_order_detail", [
        {"order_detail_id": 1, "order_id": 1, "menu_item_id": 1, "quantity": 2, "unit_price": 5.00, "price": 10.01},
        {"order_detail_id": 2, "order_id": 1, "menu_item_id": 1, "quantity": 2, "unit_price": 5.00, "price": 10.02},
        {"order_detail_id": 3, "order_id": 1, "menu_item_id": 1, "quantity": 0, "unit_price": 4.00, "price": 4.00,
         "order_item_discount_amount": 1.00},
        {"order_detail_id": 4, "order_id": 1, "menu_item_id": 1, "quantity": 150, "unit_price": 1.00, "price": 150.00},
        {"order_detail_id": 5, "order_id": 1, "menu_item_id": 1, "quantity": 3, "unit_price": 1.00, "price": None},
        {"order_detail_id": 6, "order_id": None, "menu_item_id": 1, "quantity": 3},
        {"order_detail_id": 7, "order_id": 1, "menu_item_id": 1, "quantity": 3, "unit_price": 1.00, "price": 10.00,
         "order_item_discount_amount": 1.00},
    ])
    out = by_id(S.stg_order_details(raw), "order_detail_id")
    assert set(out) == {1, 2, 3, 4, 5, 7}
    assert out[1].price_quantity_consistent is True
    assert out[2].price_quantity_consistent is False
    l3 = out[3]
    assert l3.quantity == 1
    assert l3.line_discount_percentage == Decimal("25.0000")
    assert l3.net_line_total == Decimal("3.0000")
    assert out[4].quantity == 99
    l5 = out[5]
    assert (l5.is_valid_line_item, l5.price_quantity_consistent, l5.net_line_total) == (False, False, None)
    assert l5.calculated_unit_price == Decimal("1.00")
    l7 = out[7]
    assert l7.calculated_unit_price == Decimal("3.33")
    assert l7.line_discount_percentage == Decimal("10.0000")
