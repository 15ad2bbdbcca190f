"""Reference SQL (DuckDB dialect) for some jobs, written independently of the
Spark code as a check of its rules. Each statement reads the raw tables as
views named after them and returns the job's columns.
"""

# Cleaned order headers: one row per raw header passing the key and total filter.
CLEAN_ORDER_HEADERS_SQL = """
WITH h AS (
  SELECT *,
    coalesce(order_amount, 0) AS amt, coalesce(order_discount_amount, 0) AS disc
  FROM raw_order_header
  WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND order_ts IS NOT NULL
    AND coalesce(order_total, 0) > 0
)
SELECT order_id, truck_id, location_id, customer_id,
  nullif(trim(discount_id), '') AS discount_id,
  shift_id, shift_start_time, shift_end_time,
  CASE
    WHEN upper(trim(order_channel)) IN ('MOBILE', 'APP', 'MOBILE APP') THEN 'Mobile App'
    WHEN upper(trim(order_channel)) IN ('WALK-UP', 'WALKUP', 'WALK_UP', 'WALKIN') THEN 'Walk-up'
    WHEN upper(trim(order_channel)) IN ('ONLINE', 'WEB', 'WEBSITE') THEN 'Online'
    WHEN upper(trim(order_channel)) IN ('PHONE', 'CALL') THEN 'Phone'
    WHEN upper(trim(order_channel)) IN ('KIOSK', 'SELF-SERVICE') THEN 'Kiosk'
    ELSE 'Other' END AS order_channel,
  order_ts AS order_timestamp, served_ts AS served_timestamp,
  coalesce(upper(trim(order_currency)), 'USD') AS order_currency,
  amt AS order_amount, coalesce(order_tax_amount, 0)::DECIMAL(10,2) AS order_tax_amount,
  disc AS order_discount_amount, coalesce(order_total, 0)::DECIMAL(10,2) AS order_total,
  date_diff('minute', order_ts, served_ts) AS processing_time_minutes,
  CASE WHEN amt > 0
    THEN ((CAST(disc * 100 AS BIGINT) * 100) // CAST(amt * 100 AS BIGINT))::DECIMAL(12,2)
    ELSE 0::DECIMAL(12,2) END AS discount_percentage,
  hour(order_ts) AS order_hour, isodow(order_ts) AS order_day_of_week,
  CASE WHEN hour(order_ts) BETWEEN 6 AND 10 THEN 'Breakfast'
       WHEN hour(order_ts) BETWEEN 11 AND 14 THEN 'Lunch'
       WHEN hour(order_ts) BETWEEN 15 AND 17 THEN 'Snack'
       WHEN hour(order_ts) BETWEEN 18 AND 21 THEN 'Dinner'
       ELSE 'Late Night' END AS meal_period
FROM h
"""

# Cleaned order lines: quantity clamped first, every later term uses it.
CLEAN_ORDER_LINES_SQL = """
WITH d AS (
  SELECT *,
    CASE WHEN quantity BETWEEN 1 AND 99 THEN quantity WHEN quantity > 99 THEN 99 ELSE 1 END AS q,
    coalesce(unit_price, 0) AS u, coalesce(order_item_discount_amount, 0) AS dsc
  FROM raw_order_detail
  WHERE order_detail_id IS NOT NULL AND order_id IS NOT NULL AND menu_item_id IS NOT NULL
)
SELECT order_detail_id, order_id, menu_item_id, nullif(trim(discount_id), '') AS discount_id,
  line_number, q::INTEGER AS quantity, u::DECIMAL(10,2) AS unit_price,
  coalesce(price, 0)::DECIMAL(10,2) AS line_total, dsc::DECIMAL(18,4) AS line_discount_amount,
  CASE WHEN price > 0 THEN ((CAST(price * 100 AS BIGINT) // q) * 0.01)::DECIMAL(12,2)
       ELSE u::DECIMAL(12,2) END AS calculated_unit_price,
  CASE WHEN price > 0
    THEN (((CAST(dsc * 100 AS BIGINT) * 10000) // CAST(price * 100 AS BIGINT)) * 0.01)::DECIMAL(18,4)
    ELSE 0::DECIMAL(18,4) END AS line_discount_percentage,
  (price - dsc)::DECIMAL(18,4) AS net_line_total,
  (u >= 0 AND coalesce(price >= 0, false)) AS is_valid_line_item,
  coalesce(abs(price - q * u) <= 0.01, false) AS price_quantity_consistent
FROM d
"""

# Every current order with basket totals, profit, margin and classes.
ENRICHED_ORDERS_SQL = f"""
WITH hdr AS ({CLEAN_ORDER_HEADERS_SQL.replace("FROM h", ", _ingestion_timestamp AS ts FROM h")}),
cur_h AS (
  SELECT * FROM hdr QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ts DESC, truck_id, location_id NULLS LAST,
    customer_id NULLS LAST, discount_id NULLS LAST, shift_id NULLS LAST,
    shift_start_time NULLS LAST, shift_end_time NULLS LAST, order_channel, order_timestamp,
    served_timestamp NULLS LAST) = 1
),
lin AS ({CLEAN_ORDER_LINES_SQL.replace("FROM d", ", _ingestion_timestamp AS ts FROM d")}),
cur_l AS (
  SELECT * FROM lin WHERE is_valid_line_item QUALIFY row_number() OVER (
    PARTITION BY order_detail_id ORDER BY ts DESC, order_id, menu_item_id,
    discount_id NULLS LAST, line_number NULLS LAST, quantity, unit_price, line_total,
    line_discount_amount) = 1
),
menu AS (
  SELECT menu_item_id,
    CASE WHEN upper(trim(item_category)) IN ('MAIN', 'ENTREE', 'ENTREES') THEN 'Main Dish'
         WHEN upper(trim(item_category)) IN ('SIDE', 'SIDES') THEN 'Side Dish'
         WHEN upper(trim(item_category)) IN ('DRINK', 'DRINKS', 'BEVERAGE') THEN 'Beverage'
         WHEN upper(trim(item_category)) IN ('DESSERT', 'DESSERTS') THEN 'Dessert'
         WHEN upper(trim(item_category)) IN ('APPETIZER', 'APPETIZERS', 'STARTER') THEN 'Appetizer'
         ELSE upper(trim(item_category)) END AS item_category,
    coalesce(cost_of_goods_usd, 0) AS cost
  FROM raw_menu
  WHERE menu_item_id IS NOT NULL AND trim(coalesce(menu_item_name, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY _ingestion_timestamp DESC,
    menu_id NULLS LAST, menu_type_id NULLS LAST) = 1
),
basket AS (
  SELECT l.order_id, count(*) AS line_item_count, sum(l.quantity) AS total_items_ordered,
    sum(l.net_line_total)::DECIMAL(28,4) AS calculated_order_total,
    sum(l.unit_price)::DOUBLE / count(*) AS avg_item_price,
    sum(l.line_discount_amount)::DECIMAL(28,4) AS total_line_discounts,
    count(DISTINCT m.item_category) AS category_count,
    coalesce(array_to_string(list_sort(list(DISTINCT m.item_category)
      FILTER (WHERE m.item_category IS NOT NULL)), ', '), '') AS categories_ordered,
    sum(l.quantity * coalesce(m.cost, 0))::DECIMAL(28,2) AS total_cost_of_goods
  FROM cur_l l LEFT JOIN menu m USING (menu_item_id)
  GROUP BY l.order_id
)
SELECT h.order_id, h.truck_id, h.location_id, h.customer_id, h.order_channel, h.order_timestamp,
  h.meal_period, h.order_total, h.processing_time_minutes, h.discount_percentage,
  coalesce(b.line_item_count, 0) AS line_item_count,
  coalesce(b.total_items_ordered, 0) AS total_items_ordered,
  coalesce(b.calculated_order_total, 0)::DECIMAL(28,4) AS calculated_order_total,
  coalesce(b.avg_item_price, 0.0) AS avg_item_price,
  coalesce(b.total_line_discounts, 0)::DECIMAL(28,4) AS total_line_discounts,
  coalesce(b.category_count, 0) AS category_count,
  coalesce(b.categories_ordered, '') AS categories_ordered,
  coalesce(b.total_cost_of_goods, 0)::DECIMAL(28,2) AS total_cost_of_goods,
  (coalesce(b.calculated_order_total, 0) - coalesce(b.total_cost_of_goods, 0))::DECIMAL(28,4)
    AS order_profit,
  CASE WHEN h.order_total > 0 THEN ((CAST((coalesce(b.calculated_order_total, 0)
      - coalesce(b.total_cost_of_goods, 0)) * 10000 AS HUGEINT) * 100
      // CAST(h.order_total * 100 AS HUGEINT)) * 0.01)::DECIMAL(38,4)
    ELSE 0::DECIMAL(38,4) END AS order_profit_margin_pct,
  CASE WHEN coalesce(b.total_items_ordered, 0) = 1 THEN 'Single Item'
       WHEN coalesce(b.total_items_ordered, 0) <= 3 THEN 'Small'
       WHEN b.total_items_ordered <= 6 THEN 'Medium'
       WHEN b.total_items_ordered <= 10 THEN 'Large' ELSE 'Extra Large' END
    AS order_size_category,
  CASE WHEN h.processing_time_minutes <= 3 THEN 'Very Fast'
       WHEN h.processing_time_minutes <= 5 THEN 'Fast'
       WHEN h.processing_time_minutes <= 8 THEN 'Standard'
       WHEN h.processing_time_minutes <= 12 THEN 'Slow' ELSE 'Very Slow' END
    AS service_speed_category,
  CASE WHEN h.order_total < 10 THEN 'Low Value' WHEN h.order_total < 25 THEN 'Medium Value'
       WHEN h.order_total < 50 THEN 'High Value' ELSE 'Premium Value' END AS revenue_category
FROM cur_h h LEFT JOIN basket b USING (order_id)
"""

# Orders, items, revenue, cost and profit per truck and day.
DAILY_TRUCK_SALES_SQL = f"""
SELECT truck_id, CAST(order_timestamp AS DATE) AS order_date, count(*) AS orders,
  sum(total_items_ordered) AS items, sum(order_total)::DECIMAL(20,2) AS revenue,
  sum(total_cost_of_goods)::DECIMAL(38,2) AS cost, sum(order_profit)::DECIMAL(38,4) AS profit
FROM ({ENRICHED_ORDERS_SQL}) e
GROUP BY ALL
"""

# Loyalty order history as of 2024-07-01.
CUSTOMER_HISTORY_SQL = f"""
WITH o AS (
  SELECT *, CAST(order_timestamp AS DATE) AS d FROM ({ENRICHED_ORDERS_SQL}) e
  WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS total_orders, sum(order_total)::DECIMAL(20,2) AS total_spent,
  sum(order_total)::DOUBLE / count(*) AS avg_order_value,
  min(d) AS first_order_date, max(d) AS last_order_date,
  CASE WHEN count(*) > 1 THEN date_diff('day', min(d), max(d))::DOUBLE / (count(*) - 1) END
    AS avg_days_between_orders,
  date_diff('day', max(d), DATE '2024-07-01') AS days_since_last_order,
  count(*) FILTER (WHERE order_channel = 'Mobile App') AS mobile_orders,
  count(*) FILTER (WHERE meal_period = 'Lunch') AS lunch_orders,
  count(*) FILTER (WHERE discount_percentage > 0) AS discounted_orders,
  count(*) FILTER (WHERE d >= DATE '2024-07-01' - INTERVAL 90 DAY) AS orders_last_90_days,
  coalesce(sum(order_total) FILTER (WHERE d >= DATE '2024-07-01' - INTERVAL 90 DAY), 0)
    ::DECIMAL(20,2) AS spent_last_90_days
FROM o GROUP BY customer_id
"""

# Late header deliveries per load date.
LATE_ARRIVALS_SQL = """
SELECT CAST(_ingestion_timestamp AS DATE) AS load_date, count(*) AS rows_loaded,
  count(*) FILTER (WHERE order_ts IS NULL) AS missing_order_ts,
  count(*) FILTER (WHERE date_diff('day', CAST(order_ts AS DATE),
    CAST(_ingestion_timestamp AS DATE)) > 1) AS late_rows,
  max(date_diff('day', CAST(order_ts AS DATE), CAST(_ingestion_timestamp AS DATE)) - 1)
    FILTER (WHERE date_diff('day', CAST(order_ts AS DATE), CAST(_ingestion_timestamp AS DATE)) > 1)
    AS max_days_late
FROM raw_order_header GROUP BY 1
"""

# Staged order ids occurring more than once.
REPEATED_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS occurrences FROM ({CLEAN_ORDER_HEADERS_SQL}) h
GROUP BY order_id HAVING count(*) > 1
"""

# Staged line order ids without a staged header.
ORPHAN_LINE_ORDERS_SQL = f"""
SELECT l.order_id, count(*) AS line_rows
FROM ({CLEAN_ORDER_LINES_SQL}) l
WHERE l.order_id NOT IN (SELECT order_id FROM ({CLEAN_ORDER_HEADERS_SQL}) h)
GROUP BY l.order_id
"""

REFERENCE_SQL = {
    "stg_order_headers": CLEAN_ORDER_HEADERS_SQL,
    "stg_order_details": CLEAN_ORDER_LINES_SQL,
    "int_orders_enriched": ENRICHED_ORDERS_SQL,
    "daily_sales_by_truck": DAILY_TRUCK_SALES_SQL,
    "customer_order_history": CUSTOMER_HISTORY_SQL,
    "late_arrival_report": LATE_ARRIVALS_SQL,
    "check_unique": REPEATED_ORDER_IDS_SQL,
    "check_relationships": ORPHAN_LINE_ORDERS_SQL,
}

# Countries and cities with standard names, ISO codes and region.
CLEAN_COUNTRIES_SQL = """
WITH c AS (
  SELECT *,
    CASE WHEN strlen(trim(iso_country)) = 2 THEN upper(trim(iso_country)) END AS iso2
  FROM raw_country
)
SELECT md5(CAST(country_id AS VARCHAR)) AS country_sk, country_id, city_id,
  city AS city_name, city_population AS population,
  CASE WHEN upper(trim(country)) = 'UNITED STATES' THEN 'United States'
       WHEN upper(trim(country)) = 'UK' THEN 'United Kingdom'
       ELSE upper(trim(country)) END AS country_name,
  CASE WHEN strlen(trim(iso_currency)) = 3 THEN upper(trim(iso_currency)) ELSE 'USD' END
    AS iso_currency,
  iso2 AS iso_country,
  CASE WHEN iso2 IN ('US', 'CA') THEN 'North America' WHEN iso2 IN ('GB', 'FR', 'PL') THEN 'Europe'
       WHEN iso2 IN ('IN', 'JP', 'KR') THEN 'Asia Pacific' WHEN iso2 = 'AU' THEN 'Australia'
       ELSE 'Other' END AS region_name
FROM c
WHERE country_id IS NOT NULL AND trim(coalesce(country, '')) <> '' AND iso2 IS NOT NULL
"""

# Franchise owners with title-case places and validated contacts.
CLEAN_FRANCHISES_SQL = r"""
SELECT franchise_id,
  coalesce(upper(trim(first_name)), '') || ' ' || coalesce(upper(trim(last_name)), '')
    AS franchise_owner_name,
  first_name, last_name,
  array_to_string(list_transform(regexp_extract_all(trim(city), '[\pL\pN]+|[^\pL\pN]+'),
    lambda x: upper(x[1]) || lower(x[2:])), '') AS city_name,
  array_to_string(list_transform(regexp_extract_all(trim(country), '[\pL\pN]+|[^\pL\pN]+'),
    lambda x: upper(x[1]) || lower(x[2:])), '') AS country_name,
  CASE WHEN regexp_full_match(e_mail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    THEN lower(trim(e_mail)) END AS email,
  regexp_replace(trim(phone_number), '[^0-9+]', '', 'g') AS phone_number,
  (first_name IS NOT NULL AND last_name IS NOT NULL) AS has_complete_name,
  coalesce(regexp_full_match(e_mail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
    AS has_valid_email
FROM raw_franchise WHERE franchise_id IS NOT NULL
"""

# Selling locations with type and foot traffic from name keywords.
CLEAN_LOCATIONS_SQL = """
SELECT location_id, trim(placekey) AS placekey, upper(trim(location)) AS location_name,
  upper(trim(city)) AS city_name, upper(trim(region)) AS region_name,
  upper(trim(iso_country_code)) AS iso_country_code, upper(trim(country)) AS country_name,
  CASE WHEN contains(upper(location), 'PARK') THEN 'Park'
       WHEN contains(upper(location), 'DOWNTOWN') OR contains(upper(location), 'CITY CENTER') THEN 'Downtown'
       WHEN contains(upper(location), 'BUSINESS') OR contains(upper(location), 'OFFICE') THEN 'Business District'
       WHEN contains(upper(location), 'UNIVERSITY') OR contains(upper(location), 'COLLEGE') THEN 'University'
       WHEN contains(upper(location), 'MARKET') OR contains(upper(location), 'FARMER') THEN 'Market'
       WHEN contains(upper(location), 'FESTIVAL') OR contains(upper(location), 'EVENT') THEN 'Event'
       ELSE 'Other' END AS location_type,
  CASE WHEN contains(upper(location), 'DOWNTOWN') OR contains(upper(location), 'CITY CENTER') THEN 'High'
       WHEN contains(upper(location), 'BUSINESS') OR contains(upper(location), 'UNIVERSITY')
         OR contains(upper(location), 'PARK') OR contains(upper(location), 'MARKET') THEN 'Medium'
       ELSE 'Low' END AS estimated_foot_traffic
FROM raw_location
WHERE location_id IS NOT NULL AND trim(coalesce(location, '')) <> ''
"""

# Fleet with age class and operating status as of 2024-07-01.
CLEAN_TRUCKS_SQL = """
SELECT truck_id, menu_type_id, franchise_id, upper(trim(primary_city)) AS primary_city,
  upper(trim(region)) AS region_name, upper(trim(iso_region)) AS iso_region,
  upper(trim(country)) AS country_name, upper(trim(iso_country_code)) AS iso_country_code,
  coalesce(franchise_flag = 1, false) AS is_franchise,
  coalesce(ev_flag = 1, false) AS is_electric_vehicle, year AS vehicle_year,
  upper(trim(make)) AS vehicle_make, upper(trim(model)) AS vehicle_model, truck_opening_date,
  CASE WHEN year >= 2022 THEN 'New' WHEN year >= 2019 THEN 'Standard'
       WHEN year >= 2014 THEN 'Older' ELSE 'Legacy' END AS vehicle_age_category,
  CASE WHEN truck_opening_date > DATE '2024-07-01' THEN 'Planned'
       WHEN truck_opening_date <= DATE '2024-07-01' THEN 'Active' ELSE 'Unknown' END
    AS operational_status,
  CASE WHEN truck_opening_date <= DATE '2024-07-01'
    THEN date_diff('day', truck_opening_date, DATE '2024-07-01') ELSE 0 END AS days_in_operation,
  CASE WHEN truck_opening_date > DATE '2024-07-01' THEN 'Pre-Launch'
       WHEN truck_opening_date IS NULL THEN 'Mature'
       WHEN date_diff('day', truck_opening_date, DATE '2024-07-01') <= 90 THEN 'New Truck'
       WHEN date_diff('day', truck_opening_date, DATE '2024-07-01') <= 365 THEN 'Established'
       ELSE 'Mature' END AS truck_maturity
FROM raw_truck WHERE truck_id IS NOT NULL
"""

# Per-item sales of current valid lines on current orders, as of 2024-07-01.
ITEM_SALES_SQL = f"""
WITH hdr AS ({CLEAN_ORDER_HEADERS_SQL.replace("FROM h", ", _ingestion_timestamp AS ts FROM h")}),
cur_h AS (
  SELECT * FROM hdr QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ts DESC, truck_id, location_id NULLS LAST,
    customer_id NULLS LAST, discount_id NULLS LAST, shift_id NULLS LAST,
    shift_start_time NULLS LAST, shift_end_time NULLS LAST, order_channel, order_timestamp,
    served_timestamp NULLS LAST) = 1
),
lin AS ({CLEAN_ORDER_LINES_SQL.replace("FROM d", ", _ingestion_timestamp AS ts FROM d")}),
cur_l AS (
  SELECT * FROM lin WHERE is_valid_line_item QUALIFY row_number() OVER (
    PARTITION BY order_detail_id ORDER BY ts DESC, order_id, menu_item_id,
    discount_id NULLS LAST, line_number NULLS LAST, quantity, unit_price, line_total,
    line_discount_amount) = 1
),
s AS (
  SELECT l.*, h.order_timestamp, h.order_channel, h.meal_period
  FROM cur_l l JOIN cur_h h USING (order_id)
)
SELECT menu_item_id, count(DISTINCT order_id) AS orders_containing_item,
  sum(quantity)::DOUBLE AS total_quantity_sold, sum(net_line_total)::DOUBLE AS total_revenue,
  sum(unit_price)::DOUBLE / count(*) AS avg_selling_price,
  sum(line_discount_amount)::DOUBLE AS total_discounts_given,
  coalesce(sum(quantity) FILTER (WHERE order_timestamp >= TIMESTAMP '2024-06-01 00:00:00'), 0)::DOUBLE
    AS quantity_sold_30_days,
  coalesce(sum(net_line_total) FILTER (WHERE order_timestamp >= TIMESTAMP '2024-06-01 00:00:00'), 0)::DOUBLE
    AS revenue_30_days,
  coalesce(sum(quantity) FILTER (WHERE order_channel = 'Mobile App'), 0)::DOUBLE AS mobile_sales,
  coalesce(sum(quantity) FILTER (WHERE order_channel = 'Walk-up'), 0)::DOUBLE AS walkin_sales,
  coalesce(sum(quantity) FILTER (WHERE meal_period = 'Breakfast'), 0)::DOUBLE AS breakfast_sales,
  coalesce(sum(quantity) FILTER (WHERE meal_period = 'Lunch'), 0)::DOUBLE AS lunch_sales,
  coalesce(sum(quantity) FILTER (WHERE meal_period = 'Dinner'), 0)::DOUBLE AS dinner_sales
FROM s GROUP BY menu_item_id
"""

# Trucks dimension keys and scores as of 2024-07-01 (franchise key only for franchised trucks).
TRUCK_DIMENSION_SQL = f"""
WITH t AS ({CLEAN_TRUCKS_SQL.replace("FROM raw_truck", ", _ingestion_timestamp AS ts FROM raw_truck")}),
f AS (
  SELECT DISTINCT franchise_id, md5(CAST(franchise_id AS VARCHAR)) AS franchise_sk
  FROM raw_franchise WHERE franchise_id IS NOT NULL
),
k AS (
  SELECT md5(CAST(t.truck_id AS VARCHAR)) AS truck_sk, t.truck_id, t.menu_type_id,
    CASE WHEN t.is_franchise THEN f.franchise_sk END AS franchise_sk, t.is_franchise,
    t.vehicle_year, t.is_electric_vehicle, t.truck_opening_date, t.vehicle_age_category,
    t.operational_status, t.days_in_operation, t.truck_maturity,
    CASE WHEN t.is_electric_vehicle THEN 100 WHEN 2024 - t.vehicle_year <= 3 THEN 80
         WHEN 2024 - t.vehicle_year <= 7 THEN 60 ELSE 40 END AS sustainability_score,
    CASE WHEN t.operational_status = 'Active' AND t.days_in_operation >= 365 THEN 'Established Performer'
         WHEN t.operational_status = 'Active' AND t.days_in_operation >= 90 THEN 'Growing Operation'
         WHEN t.operational_status = 'Active' AND t.days_in_operation > 0 THEN 'New Launch'
         WHEN t.operational_status = 'Planned' THEN 'Pre-Launch' ELSE 'Inactive' END
      AS operational_category,
    t.operational_status AS truck_status, true AS is_active, t.ts
  FROM t LEFT JOIN f ON t.franchise_id = f.franchise_id AND t.is_franchise
)
SELECT * EXCLUDE (ts) FROM k QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY ts DESC,
  truck_sk, menu_type_id NULLS LAST, franchise_sk NULLS LAST, is_franchise, vehicle_year NULLS LAST,
  is_electric_vehicle, truck_opening_date NULLS LAST, vehicle_age_category, operational_status,
  days_in_operation, truck_maturity, sustainability_score, operational_category) = 1
"""

REFERENCE_SQL.update({
    "stg_countries": CLEAN_COUNTRIES_SQL,
    "stg_franchises": CLEAN_FRANCHISES_SQL,
    "stg_locations": CLEAN_LOCATIONS_SQL,
    "stg_truck": CLEAN_TRUCKS_SQL,
    "item_sales": ITEM_SALES_SQL,
    "dim_truck": TRUCK_DIMENSION_SQL,
})

# Menu with categories, margin, nutrition and diet flags from the health JSON.
CLEAN_MENU_SQL = r"""
WITH m AS (
  SELECT *, coalesce(cost_of_goods_usd, 0) AS c, coalesce(sale_price_usd, 0) AS p,
    CASE WHEN json_valid(menu_item_health_metrics_obj)
      AND json_type(menu_item_health_metrics_obj) = 'OBJECT' THEN menu_item_health_metrics_obj END AS j
  FROM raw_menu
  WHERE menu_item_id IS NOT NULL AND trim(coalesce(menu_item_name, '')) <> ''
)
SELECT menu_id, menu_type_id, upper(trim(menu_type)) AS menu_type_name,
  upper(trim(truck_brand_name)) AS truck_brand_name, menu_item_id,
  upper(trim(menu_item_name)) AS menu_item_name,
  CASE WHEN upper(trim(item_category)) IN ('MAIN', 'ENTREE', 'ENTREES') THEN 'Main Dish'
       WHEN upper(trim(item_category)) IN ('SIDE', 'SIDES') THEN 'Side Dish'
       WHEN upper(trim(item_category)) IN ('DRINK', 'DRINKS', 'BEVERAGE') THEN 'Beverage'
       WHEN upper(trim(item_category)) IN ('DESSERT', 'DESSERTS') THEN 'Dessert'
       WHEN upper(trim(item_category)) IN ('APPETIZER', 'APPETIZERS', 'STARTER') THEN 'Appetizer'
       ELSE upper(trim(item_category)) END AS item_category,
  c::DECIMAL(10,2) AS cost_of_goods_usd, p::DECIMAL(10,2) AS sale_price_usd,
  CASE WHEN p > 0 THEN ((CAST((p - c) * 100 AS BIGINT) * 100) // CAST(p * 100 AS BIGINT))::DECIMAL(12,2)
       ELSE 0::DECIMAL(12,2) END AS profit_margin_pct,
  coalesce(TRY_CAST(json_extract_string(j, '$.calories') AS DOUBLE), 0) AS calories,
  coalesce(TRY_CAST(json_extract_string(j, '$.protein_g') AS DOUBLE), 0) AS protein_grams,
  coalesce(TRY_CAST(json_extract_string(j, '$.carbs_g') AS DOUBLE), 0) AS carbs_grams,
  coalesce(TRY_CAST(json_extract_string(j, '$.fat_g') AS DOUBLE), 0) AS fat_grams,
  coalesce(TRY_CAST(json_extract_string(j, '$.sodium_mg') AS DOUBLE), 0) AS sodium_mg,
  coalesce(json_type(j, '$.vegetarian') = 'BOOLEAN' AND json_extract(j, '$.vegetarian')::BOOLEAN, false)
    OR contains(upper(menu_item_name), 'VEGGIE') OR contains(upper(menu_item_name), 'VEGETARIAN')
    AS is_vegetarian,
  coalesce(json_type(j, '$.vegan') = 'BOOLEAN' AND json_extract(j, '$.vegan')::BOOLEAN, false)
    OR contains(upper(menu_item_name), 'VEGAN') AS is_vegan,
  coalesce(json_type(j, '$.gluten_free') = 'BOOLEAN' AND json_extract(j, '$.gluten_free')::BOOLEAN, false)
    OR contains(upper(menu_item_name), 'GLUTEN FREE') OR contains(upper(menu_item_name), 'GF')
    AS is_gluten_free,
  (p > c AND c >= 0) AS has_valid_pricing
FROM m
"""

# Loyalty members with standard labels, contacts, age group and signup segment.
CLEAN_LOYALTY_SQL = r"""
SELECT customer_id, upper(trim(first_name)) AS first_name, upper(trim(last_name)) AS last_name,
  coalesce(upper(trim(first_name)), '') || ' ' || coalesce(upper(trim(last_name)), '') AS customer_name,
  upper(trim(city)) AS city_name, upper(trim(country)) AS country_name,
  upper(trim(postal_code)) AS postal_code,
  CASE WHEN upper(trim(preferred_language)) IN ('EN', 'ENG', 'ENGLISH') THEN 'English'
       WHEN upper(trim(preferred_language)) IN ('ES', 'ESP', 'SPANISH') THEN 'Spanish'
       WHEN upper(trim(preferred_language)) IN ('FR', 'FRA', 'FRENCH') THEN 'French'
       WHEN upper(trim(preferred_language)) IN ('DE', 'GER', 'GERMAN') THEN 'German'
       WHEN upper(trim(preferred_language)) IN ('JA', 'JAP', 'JAPANESE') THEN 'Japanese'
       ELSE upper(trim(preferred_language)) END AS preferred_language,
  CASE WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'Male'
       WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gender)) IN ('O', 'OTHER') THEN 'Other'
       WHEN upper(trim(gender)) IN ('N', 'PREFER NOT TO SAY') THEN 'Prefer not to say'
       ELSE 'Not specified' END AS gender,
  upper(trim(favourite_brand)) AS favourite_brand,
  CASE WHEN upper(trim(marital_status)) IN ('S', 'SINGLE') THEN 'Single'
       WHEN upper(trim(marital_status)) IN ('M', 'MARRIED') THEN 'Married'
       WHEN upper(trim(marital_status)) IN ('D', 'DIVORCED') THEN 'Divorced'
       WHEN upper(trim(marital_status)) IN ('W', 'WIDOWED') THEN 'Widowed'
       ELSE 'Not specified' END AS marital_status,
  children_count, sign_up_date, birthday_date,
  CASE WHEN regexp_full_match(e_mail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    THEN lower(trim(e_mail)) END AS email,
  regexp_replace(trim(phone_number), '[^0-9+]', '', 'g') AS phone_number,
  2024 - year(birthday_date) AS age,
  CASE WHEN 2024 - year(birthday_date) < 25 THEN 'Gen Z'
       WHEN 2024 - year(birthday_date) < 40 THEN 'Millennial'
       WHEN 2024 - year(birthday_date) < 55 THEN 'Gen X'
       WHEN birthday_date IS NOT NULL THEN 'Boomer+' ELSE 'Unknown' END AS age_group,
  date_diff('day', sign_up_date, DATE '2024-07-01') AS days_since_signup,
  CASE WHEN date_diff('day', sign_up_date, DATE '2024-07-01') <= 30 THEN 'New'
       WHEN date_diff('day', sign_up_date, DATE '2024-07-01') <= 90 THEN 'Recent'
       WHEN date_diff('day', sign_up_date, DATE '2024-07-01') <= 365 THEN 'Established'
       ELSE 'Veteran' END AS initial_segment,
  (first_name IS NOT NULL AND last_name IS NOT NULL) AS has_complete_name,
  coalesce(regexp_full_match(e_mail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
    AS has_valid_email,
  coalesce(birthday_date BETWEEN DATE '1900-01-01' AND DATE '2024-07-01', false) AS has_valid_birthday
FROM raw_customer_loyalty WHERE customer_id IS NOT NULL
"""

# Every loyalty row with history, lifetime value and segments as of 2024-07-01.
SEGMENTED_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_LOYALTY_SQL}),
h AS ({CUSTOMER_HISTORY_SQL}),
j AS (
  SELECT c.customer_id, c.customer_name, c.days_since_signup,
    coalesce(h.total_orders, 0) AS total_orders,
    coalesce(h.total_spent, 0)::DECIMAL(20,2) AS total_spent,
    coalesce(h.avg_order_value, 0.0) AS avg_order_value,
    coalesce(h.days_since_last_order, 9999) AS days_since_last_order,
    h.avg_days_between_orders,
    coalesce(h.mobile_orders, 0) AS mobile_orders,
    coalesce(h.discounted_orders, 0) AS discounted_orders,
    coalesce(h.orders_last_90_days, 0) AS orders_last_90_days
  FROM c LEFT JOIN h USING (customer_id)
)
SELECT customer_id, customer_name, days_since_signup, total_orders, total_spent,
  days_since_last_order, avg_days_between_orders,
  CASE WHEN avg_days_between_orders > 0 THEN avg_order_value * 365.0 / avg_days_between_orders * 2.0
       WHEN total_orders > 0 THEN total_spent::DOUBLE * 1.5 ELSE 0.0 END AS estimated_lifetime_value,
  CASE WHEN days_since_last_order <= 30 AND total_orders >= 10 AND total_spent >= 200 THEN 'VIP'
       WHEN days_since_last_order <= 60 AND total_orders >= 5 AND total_spent >= 100 THEN 'Loyal'
       WHEN days_since_last_order <= 90 AND total_orders >= 3 THEN 'Regular'
       WHEN days_since_last_order > 90 AND total_orders >= 3 AND total_spent >= 50 THEN 'At Risk'
       WHEN days_since_signup <= 30 OR total_orders <= 2 THEN 'New'
       WHEN days_since_last_order > 180 THEN 'Churned' ELSE 'Occasional' END AS customer_segment,
  CASE WHEN total_orders > 0 AND mobile_orders * 5 >= total_orders * 4 THEN 'Digital Native'
       WHEN total_orders > 0 AND mobile_orders * 2 >= total_orders THEN 'Digital Friendly'
       WHEN total_orders > 0 AND mobile_orders * 5 >= total_orders THEN 'Mixed Channel'
       ELSE 'Traditional' END AS digital_engagement_level,
  CASE WHEN total_orders > 0 AND discounted_orders * 2 >= total_orders THEN 'High Price Sensitivity'
       WHEN total_orders > 0 AND discounted_orders * 4 >= total_orders THEN 'Moderate Price Sensitivity'
       ELSE 'Low Price Sensitivity' END AS price_sensitivity,
  orders_last_90_days > 0 AS is_active_customer
FROM j
"""

# Validly priced items with realised profit, tiers, trend and peak period.
MENU_PROFITABILITY_SQL = f"""
WITH m AS ({CLEAN_MENU_SQL.replace("FROM m", ", _ingestion_timestamp AS ts FROM m")}),
items AS (
  SELECT * FROM m WHERE has_valid_pricing QUALIFY row_number() OVER (
    PARTITION BY menu_item_id ORDER BY ts DESC, menu_id NULLS LAST, menu_type_id NULLS LAST,
    menu_type_name NULLS LAST, truck_brand_name NULLS LAST, menu_item_name, item_category NULLS LAST,
    cost_of_goods_usd, sale_price_usd) = 1
),
s AS ({ITEM_SALES_SQL}),
j AS (
  SELECT i.*, coalesce(s.orders_containing_item, 0) AS orders_containing_item,
    coalesce(s.total_quantity_sold, 0.0) AS units, coalesce(s.total_revenue, 0.0) AS revenue,
    coalesce(s.avg_selling_price, i.sale_price_usd::DOUBLE) AS avg_selling_price,
    coalesce(s.quantity_sold_30_days, 0.0) AS q30,
    coalesce(s.breakfast_sales, 0.0) AS b, coalesce(s.lunch_sales, 0.0) AS l,
    coalesce(s.dinner_sales, 0.0) AS d
  FROM items i LEFT JOIN s USING (menu_item_id)
)
SELECT menu_item_id, menu_item_name, truck_brand_name, item_category, cost_of_goods_usd,
  sale_price_usd, profit_margin_pct, orders_containing_item, units AS total_quantity_sold,
  revenue AS total_revenue, avg_selling_price, q30 AS quantity_sold_30_days,
  revenue - units * cost_of_goods_usd::DOUBLE AS total_profit,
  CASE WHEN revenue > 0 THEN round_even((revenue - units * cost_of_goods_usd::DOUBLE) / revenue * 100, 2)
       ELSE profit_margin_pct::DOUBLE END AS actual_profit_margin_pct,
  CASE WHEN units >= 1000 THEN 'High Performer' WHEN units >= 100 THEN 'Medium Performer'
       WHEN units >= 10 THEN 'Low Performer' ELSE 'New/Inactive' END AS sales_performance_tier,
  CASE WHEN profit_margin_pct >= 70 THEN 'High Margin' WHEN profit_margin_pct >= 50 THEN 'Medium Margin'
       WHEN profit_margin_pct >= 30 THEN 'Low Margin' ELSE 'Unprofitable' END AS profitability_tier,
  CASE WHEN q30 > units * 0.3 THEN 'Trending Up' WHEN q30 > units * 0.1 THEN 'Stable'
       WHEN q30 > 0 THEN 'Declining' ELSE 'Inactive' END AS trend_status,
  CASE WHEN b >= l AND b >= d THEN 'Breakfast' WHEN l >= d THEN 'Lunch' ELSE 'Dinner' END
    AS peak_meal_period
FROM j
"""

REFERENCE_SQL.update({
    "stg_menu": CLEAN_MENU_SQL,
    "stg_customer_loyalty": CLEAN_LOYALTY_SQL,
    "int_customers_segmented": SEGMENTED_CUSTOMERS_SQL,
    "int_menu_profitability": MENU_PROFITABILITY_SQL,
})

# Country dimension: one current row per country.
COUNTRY_DIMENSION_SQL = f"""
WITH c AS ({CLEAN_COUNTRIES_SQL.replace("FROM c", ", _ingestion_timestamp AS ts FROM c")})
SELECT country_sk, country_id, country_name, iso_currency, iso_country, region_name,
  true AS is_active
FROM c QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY ts DESC, country_sk,
  country_name, iso_currency, iso_country, region_name) = 1
"""

# City dimension: one current row per city, with its country's key and a time-zone label.
CITY_DIMENSION_SQL = f"""
WITH c AS ({CLEAN_COUNTRIES_SQL.replace("FROM c", ", _ingestion_timestamp AS ts FROM c")}),
k AS (
  SELECT md5(CAST(city_id AS VARCHAR)) AS city_sk, city_id, city_name, country_sk, population,
    CASE iso_country WHEN 'US' THEN 'America/New_York' WHEN 'CA' THEN 'America/Toronto'
      WHEN 'GB' THEN 'Europe/London' WHEN 'FR' THEN 'Europe/Paris' WHEN 'DE' THEN 'Europe/Berlin'
      WHEN 'JP' THEN 'Asia/Tokyo' WHEN 'AU' THEN 'Australia/Sydney' ELSE 'UTC' END AS timezone,
    true AS is_active, ts
  FROM c WHERE city_id IS NOT NULL
)
SELECT * EXCLUDE (ts) FROM k QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC,
  city_sk, city_name NULLS LAST, country_sk, population NULLS LAST, timezone) = 1
"""

# Location dimension with business potential score.
LOCATION_DIMENSION_SQL = f"""
WITH l AS ({CLEAN_LOCATIONS_SQL.replace("FROM raw_location", ", _ingestion_timestamp AS ts FROM raw_location")}),
k AS (
  SELECT md5(CAST(location_id AS VARCHAR)) AS location_sk, location_id, placekey, location_name,
    city_name, region_name, country_name, iso_country_code, location_type, estimated_foot_traffic,
    NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude,
    CASE WHEN location_type = 'Downtown' AND estimated_foot_traffic = 'High' THEN 95
         WHEN location_type = 'Business District' AND estimated_foot_traffic = 'High' THEN 90
         WHEN location_type = 'University' AND estimated_foot_traffic = 'Medium' THEN 85
         WHEN location_type = 'Market' AND estimated_foot_traffic = 'Medium' THEN 80
         WHEN location_type = 'Park' AND estimated_foot_traffic = 'Medium' THEN 75
         WHEN location_type = 'Event' THEN 70 ELSE 60 END AS business_potential_score,
    true AS is_active, ts
  FROM l
)
SELECT * EXCLUDE (ts) FROM k QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ts DESC,
  location_sk, placekey NULLS LAST, location_name, city_name NULLS LAST, region_name NULLS LAST,
  country_name NULLS LAST, iso_country_code NULLS LAST, location_type, estimated_foot_traffic) = 1
"""

# Franchise dimension with profile completeness.
FRANCHISE_DIMENSION_SQL = f"""
WITH f AS ({CLEAN_FRANCHISES_SQL.replace("FROM raw_franchise", ", _ingestion_timestamp AS ts FROM raw_franchise")}),
k AS (
  SELECT md5(CAST(franchise_id AS VARCHAR)) AS franchise_sk, franchise_id, franchise_owner_name,
    city_name, country_name, email, phone_number, has_complete_name, has_valid_email,
    CASE WHEN has_complete_name AND has_valid_email THEN 'Complete Profile'
         WHEN has_complete_name THEN 'Basic Profile' ELSE 'Incomplete Profile' END
      AS profile_completeness,
    true AS is_active, ts, first_name, last_name
  FROM f
)
SELECT * EXCLUDE (ts, first_name, last_name) FROM k QUALIFY row_number() OVER (
  PARTITION BY franchise_id ORDER BY ts DESC, franchise_sk, franchise_owner_name,
  city_name NULLS LAST, country_name NULLS LAST, email NULLS LAST, phone_number NULLS LAST,
  has_complete_name, has_valid_email, profile_completeness, first_name NULLS LAST,
  last_name NULLS LAST) = 1
"""

# Customer dimension with value tier and communication preference.
CUSTOMER_DIMENSION_SQL = f"""
WITH s AS ({SEGMENTED_CUSTOMERS_SQL}),
c AS ({CLEAN_LOYALTY_SQL.replace("FROM raw_customer_loyalty", ", _ingestion_timestamp AS ts FROM raw_customer_loyalty")}),
k AS (
  SELECT DISTINCT md5(CAST(c.customer_id AS VARCHAR)) AS customer_sk, c.customer_id,
    c.customer_name, c.email, c.age, c.age_group, s.customer_segment, s.digital_engagement_level,
    s.price_sensitivity, s.estimated_lifetime_value, s.is_active_customer,
    CASE WHEN s.estimated_lifetime_value >= 500 THEN 'High Value'
         WHEN s.estimated_lifetime_value >= 200 THEN 'Medium Value'
         WHEN s.estimated_lifetime_value >= 50 THEN 'Low Value' ELSE 'Minimal Value' END
      AS customer_value_tier,
    CASE s.digital_engagement_level WHEN 'Digital Native' THEN 'Digital Only'
      WHEN 'Digital Friendly' THEN 'Digital Preferred' WHEN 'Mixed Channel' THEN 'Multi-Channel'
      WHEN 'Traditional' THEN 'Traditional Preferred' END AS communication_preference,
    true AS is_active, c.ts
  FROM c JOIN (SELECT DISTINCT * FROM s) s
    ON c.customer_id = s.customer_id AND c.customer_name = s.customer_name
    AND c.days_since_signup IS NOT DISTINCT FROM s.days_since_signup
)
SELECT * EXCLUDE (ts) FROM k QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC,
  customer_sk, customer_name, email NULLS LAST, age NULLS LAST, age_group, customer_segment,
  digital_engagement_level, price_sensitivity, estimated_lifetime_value, is_active_customer) = 1
"""

# Menu item dimension with menu-engineering class and dietary score.
MENU_ITEM_DIMENSION_SQL = f"""
WITH p AS ({MENU_PROFITABILITY_SQL}),
m AS ({CLEAN_MENU_SQL.replace("FROM m", ", _ingestion_timestamp AS ts FROM m")}),
flags AS (
  SELECT * FROM m WHERE has_valid_pricing QUALIFY row_number() OVER (
    PARTITION BY menu_item_id ORDER BY ts DESC, menu_id NULLS LAST, menu_type_id NULLS LAST,
    menu_type_name NULLS LAST, truck_brand_name NULLS LAST, menu_item_name, item_category NULLS LAST,
    cost_of_goods_usd, sale_price_usd) = 1
)
SELECT md5(CAST(p.menu_item_id AS VARCHAR)) AS menu_item_sk, p.menu_item_id, p.menu_item_name,
  p.truck_brand_name, p.item_category, p.cost_of_goods_usd, p.sale_price_usd, p.profit_margin_pct,
  f.is_vegetarian, f.is_vegan, f.is_gluten_free, p.sales_performance_tier, p.profitability_tier,
  p.trend_status, p.peak_meal_period,
  CASE WHEN p.profit_margin_pct >= 60 AND p.sales_performance_tier = 'High Performer' THEN 'Star'
       WHEN p.profit_margin_pct >= 60 AND p.sales_performance_tier IN ('Medium Performer', 'Low Performer') THEN 'Cash Cow'
       WHEN p.profit_margin_pct < 40 AND p.sales_performance_tier = 'High Performer' THEN 'Loss Leader'
       WHEN p.profit_margin_pct < 40 AND p.sales_performance_tier IN ('Low Performer', 'New/Inactive') THEN 'Dog'
       ELSE 'Question Mark' END AS menu_matrix_classification,
  (f.is_vegetarian::INT + f.is_vegan::INT + f.is_gluten_free::INT) AS dietary_options_score,
  true AS is_active
FROM p JOIN flags f USING (menu_item_id)
"""

REFERENCE_SQL.update({
    "dim_country": COUNTRY_DIMENSION_SQL,
    "dim_city": CITY_DIMENSION_SQL,
    "dim_location": LOCATION_DIMENSION_SQL,
    "dim_franchise": FRANCHISE_DIMENSION_SQL,
    "dim_customer": CUSTOMER_DIMENSION_SQL,
    "dim_menu_item": MENU_ITEM_DIMENSION_SQL,
})

# Order fact: dimension keys by natural id, '-1' without a dimension row.
ORDER_FACT_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}),
t AS (SELECT DISTINCT truck_id FROM raw_truck WHERE truck_id IS NOT NULL),
l AS (SELECT DISTINCT location_id FROM ({CLEAN_LOCATIONS_SQL}) x),
c AS (SELECT DISTINCT customer_id FROM raw_customer_loyalty WHERE customer_id IS NOT NULL)
SELECT md5(CAST(e.order_id AS VARCHAR)) AS order_sk, e.order_id,
  CASE WHEN t.truck_id IS NOT NULL THEN md5(CAST(e.truck_id AS VARCHAR)) ELSE '-1' END AS truck_sk,
  CASE WHEN l.location_id IS NOT NULL THEN md5(CAST(e.location_id AS VARCHAR)) ELSE '-1' END
    AS location_sk,
  CASE WHEN c.customer_id IS NOT NULL THEN md5(CAST(e.customer_id AS VARCHAR)) ELSE '-1' END
    AS customer_sk,
  CAST(e.order_timestamp AS DATE) AS order_date, e.order_channel, e.meal_period, e.order_total,
  e.total_cost_of_goods, e.order_profit, e.order_profit_margin_pct, e.processing_time_minutes,
  e.line_item_count, e.total_items_ordered, e.order_size_category, e.service_speed_category,
  e.revenue_category, e.categories_ordered
FROM e LEFT JOIN t ON e.truck_id = t.truck_id LEFT JOIN l ON e.location_id = l.location_id
  LEFT JOIN c ON e.customer_id = c.customer_id
"""

# Line fact: current valid lines with order and item keys, cost and profit.
LINE_FACT_SQL = f"""
WITH lin AS ({CLEAN_ORDER_LINES_SQL.replace("FROM d", ", _ingestion_timestamp AS ts FROM d")}),
cur_l AS (
  SELECT * FROM lin WHERE is_valid_line_item QUALIFY row_number() OVER (
    PARTITION BY order_detail_id ORDER BY ts DESC, order_id, menu_item_id,
    discount_id NULLS LAST, line_number NULLS LAST, quantity, unit_price, line_total,
    line_discount_amount) = 1
),
o AS (SELECT DISTINCT order_id FROM ({CLEAN_ORDER_HEADERS_SQL}) h),
i AS ({MENU_ITEM_DIMENSION_SQL}),
j AS (
  SELECT l.*, o.order_id IS NOT NULL AS has_order, i.menu_item_sk,
    coalesce(i.cost_of_goods_usd, 0) AS cost, i.item_category, i.truck_brand_name,
    coalesce(i.is_vegetarian, false) AS is_vegetarian, coalesce(i.is_vegan, false) AS is_vegan,
    coalesce(i.is_gluten_free, false) AS is_gluten_free,
    (l.quantity * coalesce(i.cost_of_goods_usd, 0))::DECIMAL(22,2) AS line_cost_of_goods
  FROM cur_l l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN i ON l.menu_item_id = i.menu_item_id
)
SELECT md5(CAST(order_detail_id AS VARCHAR)) AS order_detail_sk, order_detail_id,
  CASE WHEN has_order THEN md5(CAST(order_id AS VARCHAR)) ELSE '-1' END AS order_sk,
  coalesce(menu_item_sk, '-1') AS menu_item_sk, quantity, unit_price, line_total, net_line_total,
  line_cost_of_goods, (net_line_total - line_cost_of_goods)::DECIMAL(24,4) AS line_profit,
  CASE WHEN net_line_total > 0 THEN ((CAST((net_line_total - line_cost_of_goods) * 10000 AS HUGEINT)
      * 10000 // CAST(net_line_total * 10000 AS HUGEINT)) * 0.01)::DECIMAL(38,4)
    ELSE 0::DECIMAL(38,4) END AS line_profit_margin_pct,
  item_category, truck_brand_name, is_vegetarian, is_vegan, is_gluten_free
FROM j
"""

# Orders whose fact profit differs from the sum of their line-fact profits.
FACT_RECONCILIATION_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
l AS (SELECT order_sk, sum(line_profit) AS lp FROM ({LINE_FACT_SQL}) x GROUP BY order_sk)
SELECT f.order_sk, f.order_id, f.order_profit, coalesce(l.lp, 0)::DECIMAL(34,4) AS lines_profit,
  (f.order_profit - coalesce(l.lp, 0))::DECIMAL(35,4) AS difference
FROM f LEFT JOIN l USING (order_sk)
WHERE f.order_profit <> coalesce(l.lp, 0)
"""

REFERENCE_SQL.update({
    "fact_order": ORDER_FACT_SQL,
    "fact_order_detail": LINE_FACT_SQL,
    "fact_reconciliation": FACT_RECONCILIATION_SQL,
})

_E = f"({ENRICHED_ORDERS_SQL})"

# Trailing seven-day revenue and orders per truck and selling day.
ROLLING_TRUCK_REVENUE_SQL = f"""
WITH d AS (
  SELECT truck_id, CAST(order_timestamp AS DATE) AS order_date, sum(order_total) AS rev,
    count(*) AS n
  FROM {_E} e WHERE truck_id IS NOT NULL GROUP BY ALL
)
SELECT a.truck_id, a.order_date, a.rev::DECIMAL(20,2) AS day_revenue,
  sum(b.rev)::DECIMAL(20,2) AS revenue_7d, sum(b.n) AS orders_7d
FROM d a JOIN d b ON a.truck_id = b.truck_id
  AND b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY a.truck_id, a.order_date, a.rev
"""

# Selling days, span, orders per day, locations and shifts per truck of the dimension.
TRUCK_UTILIZATION_SQL = f"""
WITH o AS (
  SELECT truck_id, count(DISTINCT CAST(order_timestamp AS DATE)) AS active_days,
    min(CAST(order_timestamp AS DATE)) AS first_order_date,
    max(CAST(order_timestamp AS DATE)) AS last_order_date, count(*) AS orders,
    count(DISTINCT location_id) AS locations
  FROM {_E} e GROUP BY truck_id
),
s AS (
  SELECT e.truck_id, count(DISTINCT h.shift_id) AS shifts
  FROM ({CLEAN_ORDER_HEADERS_SQL}) h JOIN {_E} e ON h.order_id = e.order_id
  GROUP BY e.truck_id
),
t AS (SELECT DISTINCT truck_id FROM raw_truck WHERE truck_id IS NOT NULL)
SELECT t.truck_id, coalesce(o.active_days, 0) AS active_days, o.first_order_date,
  o.last_order_date, coalesce(o.orders, 0) AS orders,
  coalesce(o.orders::DOUBLE / o.active_days, 0.0) AS orders_per_active_day,
  coalesce(o.locations, 0) AS locations, coalesce(s.shifts, 0) AS shifts
FROM t LEFT JOIN o USING (truck_id) LEFT JOIN s USING (truck_id)
"""

# Discounted versus full-price orders by month.
DISCOUNT_EFFECT_SQL = f"""
SELECT date_trunc('month', order_timestamp)::DATE AS month, discount_percentage > 0 AS discounted,
  count(*) AS orders, sum(order_total)::DOUBLE / count(*) AS avg_order_total,
  avg(total_items_ordered::DOUBLE) AS avg_items,
  sum(order_profit_margin_pct)::DOUBLE / count(*) AS avg_margin_pct
FROM {_E} e GROUP BY ALL
"""

# Orders and average ticket by weekday and hour, with share of all orders.
HOURLY_DEMAND_SQL = f"""
SELECT order_day_of_week, order_hour, count(*) AS orders,
  sum(order_total)::DOUBLE / count(*) AS avg_order_total,
  count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({ENRICHED_ORDERS_SQL.replace("h.meal_period, h.order_total", "h.meal_period, h.order_day_of_week, h.order_hour, h.order_total")}) e
GROUP BY 1, 2
"""

# Monthly orders, revenue and order share per channel.
CHANNEL_MIX_SQL = f"""
SELECT date_trunc('month', order_timestamp)::DATE AS month, order_channel, count(*) AS orders,
  sum(order_total)::DECIMAL(20,2) AS revenue,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY date_trunc('month', order_timestamp)::DATE)
    AS order_share
FROM {_E} e GROUP BY 1, 2
"""

# Monthly lines, units, revenue and profit per brand from the line fact.
BRAND_MONTHLY_SQL = f"""
SELECT l.truck_brand_name, date_trunc('month', f.order_date)::DATE AS month, count(*) AS lines,
  sum(l.quantity) AS units, sum(l.net_line_total)::DECIMAL(38,4) AS revenue,
  sum(l.line_profit)::DECIMAL(38,4) AS profit
FROM ({LINE_FACT_SQL}) l JOIN ({ORDER_FACT_SQL}) f USING (order_sk)
GROUP BY ALL
"""

# Revenue against the same month a year earlier, per brand.
BRAND_GROWTH_SQL = f"""
WITH b AS ({BRAND_MONTHLY_SQL})
SELECT a.truck_brand_name, a.month, a.revenue, p.revenue AS prior_revenue,
  CASE WHEN p.revenue <> 0 THEN (a.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE * 100 END
    AS growth_pct
FROM b a JOIN b p ON a.truck_brand_name IS NOT DISTINCT FROM p.truck_brand_name
  AND p.month = a.month - INTERVAL 12 MONTH
"""

# Menu-engineering classes per brand.
MENU_ENGINEERING_SQL = f"""
SELECT d.truck_brand_name, d.menu_matrix_classification, count(*) AS items,
  sum(p.total_quantity_sold) AS units, sum(p.total_revenue) AS revenue,
  sum(d.profit_margin_pct)::DOUBLE / count(*) AS avg_margin
FROM ({MENU_ITEM_DIMENSION_SQL}) d JOIN ({MENU_PROFITABILITY_SQL}) p USING (menu_item_id)
GROUP BY ALL
"""

# Customers and lifetime value per segment and value tier.
SEGMENT_VALUE_SQL = f"""
SELECT customer_segment, customer_value_tier, count(*) AS customers,
  avg(estimated_lifetime_value) AS avg_lifetime_value,
  sum(estimated_lifetime_value) AS total_lifetime_value,
  count(*) FILTER (WHERE is_active_customer)::DOUBLE / count(*) AS active_share
FROM ({CUSTOMER_DIMENSION_SQL}) c GROUP BY ALL
"""

# Trucks, orders, revenue and profit per franchise owner.
FRANCHISE_PERFORMANCE_SQL = f"""
WITH t AS (SELECT truck_sk, franchise_sk FROM ({TRUCK_DIMENSION_SQL}) x WHERE franchise_sk IS NOT NULL),
f AS (SELECT franchise_sk, franchise_owner_name FROM ({FRANCHISE_DIMENSION_SQL}) y),
o AS (SELECT truck_sk, count(*) AS n, sum(order_total) AS rev, sum(order_profit) AS prof
      FROM ({ORDER_FACT_SQL}) z GROUP BY truck_sk)
SELECT f.franchise_sk, f.franchise_owner_name, count(DISTINCT t.truck_sk) AS trucks,
  coalesce(sum(o.n), 0) AS orders, coalesce(sum(o.rev), 0)::DECIMAL(20,2) AS revenue,
  coalesce(sum(o.prof), 0)::DECIMAL(38,4) AS profit
FROM t JOIN f USING (franchise_sk) LEFT JOIN o USING (truck_sk)
GROUP BY ALL
"""

# Quarterly orders, revenue and loyalty share per selling country.
COUNTRY_QUARTERLY_SQL = f"""
SELECT l.country_name, (year(e.order_timestamp) * 10 + quarter(e.order_timestamp))::INTEGER AS quarter,
  count(*) AS orders, sum(e.order_total)::DECIMAL(20,2) AS revenue,
  count(e.customer_id)::DOUBLE / count(*) AS loyalty_share
FROM {_E} e LEFT JOIN ({LOCATION_DIMENSION_SQL}) l ON e.location_id = l.location_id
GROUP BY ALL
"""

# Service minutes per location and meal period: count, lower median, slow share.
SERVICE_SPEED_SQL = f"""
WITH r AS (
  SELECT location_id, meal_period, processing_time_minutes AS m, service_speed_category AS s,
    row_number() OVER (PARTITION BY location_id, meal_period ORDER BY processing_time_minutes) AS k,
    count(*) OVER (PARTITION BY location_id, meal_period) AS n
  FROM {_E} e WHERE processing_time_minutes IS NOT NULL
)
SELECT location_id, meal_period, count(*) AS timed_orders,
  max(m) FILTER (WHERE k = (n + 1) // 2) AS median_minutes,
  count(*) FILTER (WHERE s IN ('Slow', 'Very Slow'))::DOUBLE / count(*) AS slow_share,
  count(*) FILTER (WHERE m < 0) AS negative_minutes
FROM r GROUP BY ALL
"""

# Five highest-revenue locations per city.
TOP_LOCATIONS_SQL = f"""
WITH r AS (
  SELECT location_id, count(*) AS orders, sum(order_total) AS revenue FROM {_E} e
  WHERE location_id IS NOT NULL GROUP BY location_id
)
SELECT d.city_name, row_number() OVER (PARTITION BY d.city_name ORDER BY r.revenue DESC, r.location_id)
    AS revenue_rank, r.location_id, d.location_name, d.location_type, r.orders,
  r.revenue::DECIMAL(20,2) AS revenue
FROM r JOIN ({LOCATION_DIMENSION_SQL}) d USING (location_id)
QUALIFY revenue_rank <= 5
"""

# Ten biggest-spending customers per customer country.
TOP_CUSTOMERS_SQL = f"""
WITH c AS (
  SELECT customer_id, customer_name, customer_segment, country_name FROM ({CUSTOMER_DIMENSION_SQL.replace(
    "c.customer_name, c.email,", "c.customer_name, c.country_name, c.email,")}) x
)
SELECT c.country_name, row_number() OVER (PARTITION BY c.country_name ORDER BY h.total_spent DESC,
    c.customer_id) AS spend_rank, c.customer_id, c.customer_name, h.total_orders, h.total_spent,
  c.customer_segment
FROM c JOIN ({CUSTOMER_HISTORY_SQL}) h USING (customer_id)
QUALIFY spend_rank <= 10
"""

# Valuable customers now At Risk or Churned.
LAPSED_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_name, c.email, c.customer_segment, h.total_orders, h.total_spent,
  h.days_since_last_order, c.estimated_lifetime_value
FROM ({CUSTOMER_DIMENSION_SQL}) c JOIN ({CUSTOMER_HISTORY_SQL}) h USING (customer_id)
WHERE c.customer_segment IN ('At Risk', 'Churned') AND h.total_spent >= 50
"""

# Lines per item charged off list or inconsistently.
PRICE_CONSISTENCY_SQL = f"""
WITH lin AS ({CLEAN_ORDER_LINES_SQL.replace("FROM d", ", _ingestion_timestamp AS ts FROM d")}),
cur_l AS (
  SELECT * FROM lin QUALIFY row_number() OVER (
    PARTITION BY order_detail_id ORDER BY ts DESC, order_id, menu_item_id,
    discount_id NULLS LAST, line_number NULLS LAST, quantity, unit_price, line_total,
    line_discount_amount, calculated_unit_price, line_discount_percentage,
    net_line_total NULLS LAST, is_valid_line_item, price_quantity_consistent) = 1
),
m AS ({CLEAN_MENU_SQL.replace("FROM m", ", _ingestion_timestamp AS ts FROM m")}),
cur_m AS (
  SELECT * FROM m QUALIFY row_number() OVER (
    PARTITION BY menu_item_id ORDER BY ts DESC, menu_id NULLS LAST, menu_type_id NULLS LAST,
    menu_type_name NULLS LAST, truck_brand_name NULLS LAST, menu_item_name, item_category NULLS LAST,
    cost_of_goods_usd, sale_price_usd) = 1
)
SELECT l.menu_item_id, m.sale_price_usd AS list_price, count(*) AS lines,
  count(*) FILTER (WHERE l.unit_price IS DISTINCT FROM m.sale_price_usd) AS off_list_price,
  count(*) FILTER (WHERE NOT l.price_quantity_consistent) AS inconsistent
FROM cur_l l JOIN cur_m m USING (menu_item_id) GROUP BY ALL
"""

# Orders served more than three standard deviations slower than their truck's mean.
SERVICE_ANOMALIES_SQL = f"""
WITH o AS (
  SELECT order_id, truck_id, processing_time_minutes AS m FROM {_E} e
  WHERE truck_id IS NOT NULL AND processing_time_minutes IS NOT NULL
),
s AS (SELECT truck_id, avg(m::DOUBLE) AS mu, stddev_pop(m::DOUBLE) AS sd FROM o GROUP BY truck_id)
SELECT o.order_id, o.truck_id, o.m AS processing_time_minutes, s.mu AS truck_mean,
  s.sd AS truck_stddev, (o.m - s.mu) / s.sd AS z
FROM o JOIN s USING (truck_id) WHERE s.sd > 0 AND o.m > s.mu + 3 * s.sd
"""

# Monthly retention of first-order-month cohorts.
COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_timestamp)::DATE AS month
  FROM {_E} e WHERE customer_id IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INTEGER AS months_since,
  z.cohort_size, count(*) AS active_customers, count(*)::DOUBLE / z.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN z USING (cohort_month)
GROUP BY 1, 2, 3
"""

# RFM quintile scores.
RFM_SCORES_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
n AS (SELECT count(*) AS n FROM h),
p AS (
  SELECT customer_id,
    row_number() OVER (ORDER BY days_since_last_order, customer_id) AS pr,
    row_number() OVER (ORDER BY total_orders DESC, customer_id) AS pf,
    row_number() OVER (ORDER BY total_spent DESC, customer_id) AS pm
  FROM h
),
s AS (
  SELECT customer_id, (5 - (5 * (pr - 1)) // n)::INTEGER AS r_score,
    (5 - (5 * (pf - 1)) // n)::INTEGER AS f_score, (5 - (5 * (pm - 1)) // n)::INTEGER AS m_score
  FROM p, n
)
SELECT customer_id, r_score, f_score, m_score,
  r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_cell,
  r_score + f_score + m_score AS rfm_total
FROM s
"""

# Current orders whose header amount disagrees with their current lines.
ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH hdr AS ({CLEAN_ORDER_HEADERS_SQL.replace("FROM h", ", _ingestion_timestamp AS ts FROM h")}),
cur_h AS (
  SELECT * FROM hdr QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ts DESC, truck_id, location_id NULLS LAST,
    customer_id NULLS LAST, discount_id NULLS LAST, shift_id NULLS LAST,
    shift_start_time NULLS LAST, shift_end_time NULLS LAST, order_channel, order_timestamp,
    served_timestamp NULLS LAST) = 1
),
lin AS ({CLEAN_ORDER_LINES_SQL.replace("FROM d", ", _ingestion_timestamp AS ts FROM d")}),
cur_l AS (
  SELECT * FROM lin QUALIFY row_number() OVER (
    PARTITION BY order_detail_id ORDER BY ts DESC, order_id, menu_item_id,
    discount_id NULLS LAST, line_number NULLS LAST, quantity, unit_price, line_total,
    line_discount_amount, calculated_unit_price, line_discount_percentage,
    net_line_total NULLS LAST, is_valid_line_item, price_quantity_consistent) = 1
),
l AS (SELECT order_id, sum(line_total) AS amt, count(*) AS n FROM cur_l GROUP BY order_id)
SELECT h.order_id, h.order_amount AS header_amount, coalesce(l.amt, 0)::DECIMAL(20,2) AS lines_amount,
  (h.order_amount - coalesce(l.amt, 0))::DECIMAL(21,2) AS difference, coalesce(l.n, 0) AS line_count
FROM cur_h h LEFT JOIN l USING (order_id)
WHERE abs(h.order_amount - coalesce(l.amt, 0)) > 0.01
"""

# Visits: orders at most 120 minutes after the previous one share a visit.
VISIT_SESSIONS_SQL = f"""
WITH o AS (
  SELECT customer_id, order_id, truck_id, order_total, order_timestamp AS ts FROM {_E} e
  WHERE customer_id IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
      OR date_diff('second', lag(ts) OVER w, ts) > 7200 THEN 1 ELSE 0 END AS new_visit
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY ts, order_id)
),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS visit FROM f)
SELECT customer_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS orders,
  sum(order_total)::DECIMAL(20,2) AS spend, count(DISTINCT truck_id) AS trucks
FROM v GROUP BY customer_id, visit
"""

REFERENCE_SQL.update({
    "rolling_7day_revenue_by_truck": ROLLING_TRUCK_REVENUE_SQL,
    "truck_utilization": TRUCK_UTILIZATION_SQL,
    "discount_effectiveness": DISCOUNT_EFFECT_SQL,
    "hourly_demand_profile": HOURLY_DEMAND_SQL,
    "channel_mix_by_month": CHANNEL_MIX_SQL,
    "brand_monthly_sales": BRAND_MONTHLY_SQL,
    "brand_yoy_growth": BRAND_GROWTH_SQL,
    "menu_engineering_summary": MENU_ENGINEERING_SQL,
    "segment_value_summary": SEGMENT_VALUE_SQL,
    "franchise_performance": FRANCHISE_PERFORMANCE_SQL,
    "country_quarterly_sales": COUNTRY_QUARTERLY_SQL,
    "service_speed_by_location": SERVICE_SPEED_SQL,
    "top_locations_by_revenue": TOP_LOCATIONS_SQL,
    "top_customers_by_country": TOP_CUSTOMERS_SQL,
    "lapsed_high_value_customers": LAPSED_CUSTOMERS_SQL,
    "price_consistency_by_item": PRICE_CONSISTENCY_SQL,
    "service_time_anomalies": SERVICE_ANOMALIES_SQL,
    "customer_cohort_retention": COHORT_RETENTION_SQL,
    "rfm_quintile_scores": RFM_SCORES_SQL,
    "order_total_reconciliation": ORDER_TOTAL_RECONCILIATION_SQL,
    "customer_visit_sessions": VISIT_SESSIONS_SQL,
})

_FEED_KEYS = {
    "raw_country": "country_id, city_id", "raw_franchise": "franchise_id",
    "raw_location": "location_id", "raw_truck": "truck_id", "raw_menu": "menu_id",
    "raw_customer_loyalty": "customer_id", "raw_order_header": "order_id",
    "raw_order_detail": "order_detail_id",
}

# Rows, keys, exact copies and conflicting keys per raw feed.
DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
      (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS distinct_keys,
      (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_copies,
      (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * EXCLUDE (_ingestion_timestamp) FROM {t})
        GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys)"""
    for t, k in _FEED_KEYS.items()
)

_REFERENCES = [
    ("order_header.truck_id", "raw_order_header", "truck_id", "raw_truck", "truck_id"),
    ("order_header.location_id", "raw_order_header", "location_id", "raw_location", "location_id"),
    ("order_header.customer_id", "raw_order_header", "customer_id", "raw_customer_loyalty", "customer_id"),
    ("order_detail.order_id", "raw_order_detail", "order_id", "raw_order_header", "order_id"),
    ("order_detail.menu_item_id", "raw_order_detail", "menu_item_id", "raw_menu", "menu_item_id"),
    ("truck.franchise_id", "raw_truck", "franchise_id", "raw_franchise", "franchise_id"),
]

# Child rows and keys pointing to no parent, per reference between raw feeds.
UNKNOWN_REFERENCES_SQL = " UNION ALL ".join(
    f"""(SELECT '{n}' AS reference, count(*) AS child_rows,
      count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
      count(DISTINCT {cc}) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
        AS orphan_keys
    FROM {c} WHERE {cc} IS NOT NULL)"""
    for n, c, cc, p, pc in _REFERENCES
)

# Menu rows whose health JSON is null, blank, malformed or incomplete.
HEALTH_JSON_QUARANTINE_SQL = """
WITH m AS (SELECT menu_id, menu_item_id, menu_item_health_metrics_obj AS j FROM raw_menu)
SELECT menu_id, menu_item_id,
  CASE WHEN j IS NULL THEN 'null'
       WHEN trim(j) = '' THEN 'blank'
       WHEN NOT json_valid(j) OR json_type(j) <> 'OBJECT' THEN 'malformed'
       WHEN coalesce(json_type(j, '$.calories') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
         OR coalesce(json_type(j, '$.protein_g') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
         OR coalesce(json_type(j, '$.carbs_g') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
         OR coalesce(json_type(j, '$.fat_g') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
         OR coalesce(json_type(j, '$.sodium_mg') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
         OR coalesce(json_type(j, '$.vegetarian') <> 'BOOLEAN', true)
         OR coalesce(json_type(j, '$.vegan') <> 'BOOLEAN', true)
         OR coalesce(json_type(j, '$.gluten_free') <> 'BOOLEAN', true) THEN 'incomplete'
  END AS reason
FROM m WHERE reason IS NOT NULL
"""

# Rows per raw table loaded on 2024-06-30.
INGESTION_AUDIT_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS table_name,
      count(*) FILTER (WHERE CAST(_ingestion_timestamp AS DATE) = DATE '2024-06-30') AS rows_ingested,
      DATE '2024-06-30' AS execution_date FROM {t})"""
    for t in _FEED_KEYS
)

# NULL counts of optional staged header columns.
HEADER_NULLS_SQL = " UNION ALL ".join(
    f"""(SELECT 'stg_order_headers' AS table_name, '{c}' AS column_name, 'not_null' AS check_name,
      count(*) FILTER (WHERE {c} IS NULL) AS failures,
      count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({CLEAN_ORDER_HEADERS_SQL}) h)"""
    for c in ["location_id", "customer_id", "served_timestamp", "discount_id"]
)

# Values outside accepted vocabularies.
UNACCEPTED_VALUES_SQL = f"""
SELECT 'stg_order_headers' AS table_name, 'order_channel' AS column_name, order_channel AS value,
  count(*) AS failures FROM ({CLEAN_ORDER_HEADERS_SQL}) h
WHERE order_channel NOT IN ('Mobile App', 'Walk-up', 'Online', 'Phone', 'Kiosk', 'Other') GROUP BY ALL
UNION ALL
SELECT 'stg_order_headers', 'meal_period', meal_period, count(*) FROM ({CLEAN_ORDER_HEADERS_SQL}) h
WHERE meal_period NOT IN ('Breakfast', 'Lunch', 'Snack', 'Dinner', 'Late Night') GROUP BY ALL
UNION ALL
SELECT 'stg_customer_loyalty', 'preferred_language', preferred_language, count(*)
FROM ({CLEAN_LOYALTY_SQL}) c
WHERE preferred_language IS NOT NULL
  AND preferred_language NOT IN ('English', 'Spanish', 'French', 'German', 'Japanese')
GROUP BY ALL
"""

# Rows outside inclusive bounds.
OUT_OF_RANGE_SQL = f"""
SELECT 'stg_order_headers' AS table_name, 'order_total' AS column_name, 0.0 AS min_value,
  1000.0 AS max_value, count(*) FILTER (WHERE order_total < 0 OR order_total > 1000) AS failures,
  count(*) FILTER (WHERE order_total < 0 OR order_total > 1000) = 0 AS passed
FROM ({CLEAN_ORDER_HEADERS_SQL}) h
UNION ALL
SELECT 'stg_order_details', 'quantity', 1.0, 99.0,
  count(*) FILTER (WHERE quantity < 1 OR quantity > 99),
  count(*) FILTER (WHERE quantity < 1 OR quantity > 99) = 0 FROM ({CLEAN_ORDER_LINES_SQL}) l
UNION ALL
SELECT 'stg_order_details', 'unit_price', 0.0, 100.0,
  count(*) FILTER (WHERE unit_price < 0 OR unit_price > 100),
  count(*) FILTER (WHERE unit_price < 0 OR unit_price > 100) = 0 FROM ({CLEAN_ORDER_LINES_SQL}) l
"""

# Staged headers summarised per order month.
ORDERS_BY_MONTH_SQL = f"""
SELECT (year(order_timestamp) * 100 + month(order_timestamp))::INTEGER AS order_month,
  count(*) AS row_count, min(order_id) AS min_order_id, max(order_id) AS max_order_id,
  sum(order_total)::DECIMAL(20,2) AS total
FROM ({CLEAN_ORDER_HEADERS_SQL}) h GROUP BY 1
"""

# First passing delivery of each order (the order stream's final result).
FIRST_ORDER_DELIVERIES_SQL = f"""
WITH f AS (
  SELECT * FROM raw_order_header
  WHERE order_id IS NOT NULL AND truck_id IS NOT NULL AND order_ts IS NOT NULL
    AND coalesce(order_total, 0) > 0
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp, truck_id,
    location_id NULLS LAST, customer_id NULLS LAST, discount_id NULLS LAST, shift_id NULLS LAST,
    shift_start_time NULLS LAST, shift_end_time NULLS LAST, order_channel NULLS LAST, order_ts,
    served_ts NULLS LAST, order_currency NULLS LAST, order_amount NULLS LAST,
    order_tax_amount NULLS LAST, order_discount_amount NULLS LAST, order_total) = 1
)
SELECT * FROM ({CLEAN_ORDER_HEADERS_SQL.replace("FROM raw_order_header", "FROM f")}) x
"""

# First delivery of each line (the line stream's final result).
FIRST_LINE_DELIVERIES_SQL = f"""
WITH f AS (
  SELECT * FROM raw_order_detail
  WHERE order_detail_id IS NOT NULL AND order_id IS NOT NULL AND menu_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY _ingestion_timestamp, order_id,
    menu_item_id, discount_id NULLS LAST, line_number NULLS LAST, quantity NULLS LAST,
    unit_price NULLS LAST, price NULLS LAST, order_item_discount_amount NULLS LAST) = 1
)
SELECT * FROM ({CLEAN_ORDER_LINES_SQL.replace("FROM raw_order_detail", "FROM f")}) x
"""

# Alerts for slow, negative or missing service times on streamed orders.
SLOW_SERVICE_ALERTS_SQL = f"""
SELECT order_id, truck_id, location_id, order_timestamp, processing_time_minutes,
  CASE WHEN processing_time_minutes IS NULL THEN 'not_served'
       WHEN processing_time_minutes > 12 THEN 'slow' ELSE 'negative' END AS reason
FROM ({FIRST_ORDER_DELIVERIES_SQL}) o
WHERE processing_time_minutes IS NULL OR processing_time_minutes > 12 OR processing_time_minutes < 0
"""

# Hourly windows per truck over streamed orders.
HOURLY_TRUCK_SALES_SQL = f"""
SELECT truck_id, date_trunc('hour', order_timestamp) AS window_start,
  date_trunc('hour', order_timestamp) + INTERVAL 1 HOUR AS window_end, count(*) AS orders,
  sum(order_total)::DECIMAL(20,2) AS revenue,
  count(*) FILTER (WHERE order_channel = 'Mobile App') AS mobile_orders
FROM ({FIRST_ORDER_DELIVERIES_SQL}) o GROUP BY 1, 2, 3
"""

# Operating sessions per truck: gaps under 60 minutes join a session.
TRUCK_SESSIONS_SQL = f"""
WITH o AS (SELECT * FROM ({FIRST_ORDER_DELIVERIES_SQL}) x WHERE truck_id IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(order_timestamp) OVER w IS NULL
    OR date_diff('second', lag(order_timestamp) OVER w, order_timestamp) >= 3600 THEN 1 ELSE 0 END AS s
  FROM o WINDOW w AS (PARTITION BY truck_id ORDER BY order_timestamp, order_id)
),
g AS (SELECT *, sum(s) OVER (PARTITION BY truck_id ORDER BY order_timestamp, order_id) AS k FROM f)
SELECT truck_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end,
  count(*) AS orders, sum(order_total)::DECIMAL(20,2) AS revenue
FROM g GROUP BY truck_id, k
"""

# Daily units and revenue per item from streamed valid lines joined to streamed orders.
ITEM_DAILY_UNITS_SQL = f"""
SELECT l.menu_item_id, CAST(o.order_timestamp AS DATE) AS order_date, count(*) AS lines,
  sum(l.quantity) AS units, sum(l.net_line_total)::DECIMAL(38,4) AS revenue
FROM ({FIRST_LINE_DELIVERIES_SQL}) l JOIN ({FIRST_ORDER_DELIVERIES_SQL}) o USING (order_id)
WHERE l.is_valid_line_item GROUP BY 1, 2
"""

# Per header load: rows, rejected rows, repeated deliveries and late rows.
LOAD_MONITOR_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp) AS k
  FROM raw_order_header
)
SELECT _ingestion_timestamp AS load_ts, count(*) AS row_count,
  count(*) FILTER (WHERE NOT (order_id IS NOT NULL AND truck_id IS NOT NULL AND order_ts IS NOT NULL
    AND coalesce(order_total, 0) > 0)) AS rejected,
  count(*) FILTER (WHERE order_id IS NOT NULL AND k > 1) AS repeats,
  count(*) FILTER (WHERE date_diff('day', CAST(order_ts AS DATE), CAST(_ingestion_timestamp AS DATE)) > 1)
    AS late
FROM r GROUP BY 1
"""

REFERENCE_SQL.update({
    "duplicate_delivery_report": DUPLICATE_DELIVERIES_SQL,
    "unknown_reference_report": UNKNOWN_REFERENCES_SQL,
    "menu_health_json_quarantine": HEALTH_JSON_QUARANTINE_SQL,
    "ingestion_audit": INGESTION_AUDIT_SQL,
    "check_not_null": HEADER_NULLS_SQL,
    "check_accepted_values": UNACCEPTED_VALUES_SQL,
    "check_accepted_range": OUT_OF_RANGE_SQL,
    "write_orders_by_month": ORDERS_BY_MONTH_SQL,
    "stream_order_ingest": FIRST_ORDER_DELIVERIES_SQL,
    "stream_line_ingest": FIRST_LINE_DELIVERIES_SQL,
    "stream_slow_service_alerts": SLOW_SERVICE_ALERTS_SQL,
    "stream_hourly_truck_sales": HOURLY_TRUCK_SALES_SQL,
    "stream_truck_operating_sessions": TRUCK_SESSIONS_SQL,
    "stream_item_daily_units": ITEM_DAILY_UNITS_SQL,
    "stream_load_quality_monitor": LOAD_MONITOR_SQL,
})

_E_DOW = f"({ENRICHED_ORDERS_SQL.replace('h.meal_period, h.order_total', 'h.meal_period, h.order_day_of_week, h.order_hour, h.order_total')})"

# Orders and revenue per location, weekday and hour with the share of the location's week.
LOCATION_HEATMAP_SQL = f"""
SELECT location_id, order_day_of_week, order_hour, count(*) AS orders,
  sum(order_total)::DECIMAL(20,2) AS revenue,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY location_id) AS share_of_week
FROM {_E_DOW} e WHERE location_id IS NOT NULL GROUP BY 1, 2, 3
"""

# Months where a customer's dominant channel changed from the previous active month.
CHANNEL_MIGRATION_SQL = f"""
WITH m AS (
  SELECT customer_id, date_trunc('month', order_timestamp)::DATE AS month, order_channel,
    count(*) AS orders
  FROM {_E} e WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
),
d AS (
  SELECT customer_id, month, order_channel AS to_channel, orders AS orders_in_channel FROM m
  QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY orders DESC, order_channel) = 1
),
c AS (
  SELECT *, lag(to_channel) OVER (PARTITION BY customer_id ORDER BY month) AS from_channel,
    lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS previous_month
  FROM d
)
SELECT customer_id, month, previous_month, from_channel, to_channel, orders_in_channel
FROM c WHERE from_channel IS NOT NULL AND from_channel <> to_channel
"""

REFERENCE_SQL.update({
    "location_hourly_heatmap": LOCATION_HEATMAP_SQL,
    "customer_channel_migration": CHANNEL_MIGRATION_SQL,
})

REFERENCE_SQL.update({
    "stream_order_ingest": f"""
SELECT order_id, truck_id, customer_id, order_channel, order_timestamp, served_timestamp,
  order_total, processing_time_minutes, meal_period FROM ({FIRST_ORDER_DELIVERIES_SQL}) o
""",
    "stream_line_ingest": f"""
SELECT order_detail_id, order_id, menu_item_id, quantity, unit_price, net_line_total,
  is_valid_line_item FROM ({FIRST_LINE_DELIVERIES_SQL}) l
""",
})
