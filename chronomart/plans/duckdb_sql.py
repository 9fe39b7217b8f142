"""Independent DuckDB statements of what the warehouse queries return.

They serve as test oracles: each reads the raw tables registered as views
under their own names and computes the result by a different method from the
Spark jobs.  A history is derived by ranking, for every run in which a key
receives new candidates, all of the key's candidates visible at that run, and
keeping the runs whose winner is newer than the previous run's winner.  BRL
conversion uses ``ASOF JOIN`` and integer arithmetic in cents and millionths,
so DuckDB's floating-point decimal division never enters.
"""

from __future__ import annotations

from chronomart.plans.warehouse import STANDARD_SCHEDULE


def schedule_cycle(column: str) -> str:
    """Index of the first standard-schedule run after an arrival; NULL after the last run."""
    whens = " ".join(
        f"WHEN {column} < TIMESTAMPTZ '{t:%Y-%m-%d %H:%M:%S}+00' THEN {i}"
        for i, t in enumerate(STANDARD_SCHEDULE.runs, start=1)
    )
    return f"CASE {whens} END"


def daily_cycle(column: str) -> str:
    """Daily cycles: the UTC day of arrival, as a day number (masters are cycle 0)."""
    return f"CAST(date_diff('day', DATE '1970-01-01', CAST(timezone('UTC', {column}) AS DATE)) AS INTEGER)"


def first_arrivals_sql(log: str) -> str:
    return f"(SELECT * FROM {log} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1)"


def customer_candidates_sql(
    cycle: str, br_customers: str = "br_customers", us_customers: str = "us_customers", log: str = first_arrivals_sql("customer_changes")
) -> str:
    return f"""
cust_cand AS (
    SELECT 'br' AS source_system, customer_id AS source_customer_id, 'br:' || customer_id AS customer_nk,
           customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           coalesce(customer_city, '') || ', ' || coalesce(customer_state, '') || ', BRA' AS address_summary,
           loyalty_tier, marketing_segment AS segment_label, timezone('UTC', updated_at) AS updated_at,
           CAST(NULL AS VARCHAR) AS event_id, CAST(NULL AS TIMESTAMPTZ) AS loaded_at, 2 AS prio, 0 AS cyc
    FROM {br_customers}
    UNION ALL
    SELECT 'us', customer_id, 'us:' || customer_id, NULL, NULL, NULL, state,
           coalesce(customer_name, '') || ' — ' || coalesce(region, '') || ', USA',
           loyalty_tier, segment, timezone('UTC', updated_at), NULL, NULL, 1, 0
    FROM {us_customers}
    UNION ALL
    SELECT 'changes', coalesce(source_customer_id, split_part(customer_nk, ':', 2)), customer_nk,
           customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, address_summary,
           loyalty_tier, segment_label, updated_at, event_id, loaded_at, 3, {cycle.format(col='loaded_at')}
    FROM {log}
    WHERE {cycle.format(col='loaded_at')} IS NOT NULL
)"""


def product_candidates_sql(cycle: str, log: str = first_arrivals_sql("product_changes")) -> str:
    return f"""
prod_cand AS (
    SELECT 'br' AS source_system, product_id AS source_product_id, 'br:' || product_id AS product_nk,
           product_category_name AS category_name, product_name_length, list_price_brl AS list_price_local,
           'BRL' AS local_currency, timezone('UTC', updated_at) AS updated_at,
           CAST(NULL AS VARCHAR) AS event_id, CAST(NULL AS TIMESTAMPTZ) AS loaded_at, 2 AS prio, 0 AS cyc
    FROM br_products
    UNION ALL
    SELECT 'us', product_id, 'us:' || product_id, category, CAST(NULL AS INTEGER), list_price_usd, 'USD',
           timezone('UTC', updated_at), NULL, NULL, 1, 0
    FROM us_products
    UNION ALL
    SELECT 'changes', coalesce(source_product_id, split_part(product_nk, ':', 2)), product_nk,
           category_name, product_name_length, list_price_local, local_currency, updated_at, event_id, loaded_at, 3,
           {cycle.format(col='loaded_at')}
    FROM {log}
    WHERE {cycle.format(col='loaded_at')} IS NOT NULL
)"""


SCHEDULE = schedule_cycle("{col}")
DAILY = daily_cycle("{col}")


def history_sql(prefix: str, cand: str, key: str, cols: str) -> str:
    """Rank a key's visible candidates at every run that brings it something new;
    a run opens a version when its winner is newer than the previous run's."""
    return f"""
{prefix}_runs AS (SELECT DISTINCT {key}, cyc AS run FROM {cand}),
{prefix}_vis AS (
    SELECT c.*, r.run FROM {cand} c JOIN {prefix}_runs r ON c.{key} = r.{key} AND c.cyc <= r.run
),
{prefix}_win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {key}, run
                                     ORDER BY updated_at DESC, prio DESC, event_id DESC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
        FROM {prefix}_vis
    ) WHERE rn = 1
),
{prefix}_acc AS (
    SELECT * FROM (
        SELECT *, lag(updated_at) OVER (PARTITION BY {key} ORDER BY run) AS prev_u FROM {prefix}_win
    ) WHERE prev_u IS NULL OR updated_at > prev_u
),
{prefix}_hist AS (
    SELECT md5({key} || '|' || CAST(updated_at AS VARCHAR)) AS scd_id, {cols},
           updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY {key} ORDER BY run) AS valid_to
    FROM {prefix}_acc
)"""


CUSTOMER_COLS = (
    "source_system, source_customer_id, customer_nk, customer_unique_id, customer_zip_code_prefix, "
    "customer_city, customer_state, address_summary, loyalty_tier, segment_label, updated_at"
)
PRODUCT_COLS = (
    "source_system, source_product_id, product_nk, category_name, product_name_length, "
    "list_price_local, local_currency, updated_at"
)


def lines_sql(br_order_items: str = "br_order_items", us_orders: str = "us_orders") -> str:
    return f"""
br_lines AS (
    SELECT 'br:' || i.order_id || ':' || CAST(i.order_item_id AS VARCHAR) AS order_line_nk,
           'br' AS source_system, o.order_purchase_timestamp AS ordered_at,
           timezone('UTC', o.order_purchase_timestamp) AS t,
           'br:' || o.customer_id AS customer_nk, 'br:' || i.product_id AS product_nk,
           'br_seller:' || i.seller_id AS store_nk, i.price + i.freight_value AS amount,
           CAST(1 AS BIGINT) AS quantity
    FROM {br_order_items} i JOIN br_orders o ON i.order_id = o.order_id
),
br_rated AS (
    SELECT l.*, r.rate_date, r.brl_per_usd
    FROM br_lines l ASOF LEFT JOIN exchange_rates r ON CAST(l.t AS DATE) >= r.rate_date
),
br_money AS (
    SELECT *, CAST(round(amount * 100) AS HUGEINT) AS cents,
           CAST(round(coalesce(brl_per_usd, 5.000000) * 1000000) AS HUGEINT) AS rate_m
    FROM br_rated
),
order_lines AS (
    SELECT order_line_nk, source_system, ordered_at, t, customer_nk, product_nk, store_nk,
           CASE WHEN rate_m = 0 THEN NULL
                ELSE CAST(CAST((2 * cents * 10000000000 + rate_m) // (2 * rate_m) AS DECIMAL(18, 0)) * 0.000001
                          AS DECIMAL(18, 6)) END AS revenue_usd,
           quantity
    FROM br_money
    UNION ALL
    SELECT 'us:' || order_id, 'us', CAST(order_date AS TIMESTAMPTZ), CAST(order_date AS TIMESTAMP),
           'us:' || customer_id, 'us:' || product_id, NULL,
           CAST(sales_usd * (1 - discount) AS DECIMAL(18, 6)), CAST(quantity AS BIGINT)
    FROM {us_orders}
)"""


CUSTOMER_PIT = """
cust_pit AS (
    SELECT l.order_line_nk, c.scd_id AS customer_sk, c.segment_label AS customer_segment_at_sale,
           c.loyalty_tier AS customer_loyalty_tier_at_sale
    FROM order_lines l JOIN cust_hist c ON l.customer_nk = c.customer_nk AND c.valid_from <= l.t
                                     AND (c.valid_to IS NULL OR l.t < c.valid_to)
)"""

PRODUCT_PIT = """
prod_pit AS (
    SELECT l.order_line_nk, p.scd_id AS product_sk, p.category_name AS product_category_at_sale,
           p.list_price_local AS catalog_list_price_local_at_sale,
           p.local_currency AS catalog_price_currency_at_sale
    FROM order_lines l JOIN prod_hist p ON l.product_nk = p.product_nk AND p.valid_from <= l.t
                                     AND (p.valid_to IS NULL OR l.t < p.valid_to)
)"""

FACT = """
fact AS (
    SELECT md5(l.order_line_nk) AS sales_fact_sk, l.order_line_nk, l.source_system, l.ordered_at,
           CAST(year(CAST(l.t AS DATE)) * 10000 + month(CAST(l.t AS DATE)) * 100 + day(CAST(l.t AS DATE)) AS INTEGER)
               AS order_date_id,
           c.scd_id AS customer_sk, p.scd_id AS product_sk, l.store_nk, l.revenue_usd, l.quantity,
           c.segment_label AS customer_segment_at_sale, c.loyalty_tier AS customer_loyalty_tier_at_sale,
           p.category_name AS product_category_at_sale, p.list_price_local AS catalog_list_price_local_at_sale,
           p.local_currency AS catalog_price_currency_at_sale, l.t
    FROM order_lines l
    JOIN cust_hist c ON l.customer_nk = c.customer_nk AND c.valid_from <= l.t
                     AND (c.valid_to IS NULL OR l.t < c.valid_to)
    JOIN prod_hist p ON l.product_nk = p.product_nk AND p.valid_from <= l.t
                     AND (p.valid_to IS NULL OR l.t < p.valid_to)
)"""

ROLLUP_SELECT = """
SELECT customer_segment_at_sale, customer_loyalty_tier_at_sale,
       CAST(date_trunc('month', CAST(t AS DATE)) AS DATE) AS order_month,
       CAST(sum(revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact
GROUP BY ALL"""

FACT_SELECT = """
SELECT sales_fact_sk, order_line_nk, source_system, ordered_at, order_date_id, customer_sk, product_sk,
       store_nk, revenue_usd, quantity, customer_segment_at_sale, customer_loyalty_tier_at_sale,
       product_category_at_sale, catalog_list_price_local_at_sale, catalog_price_currency_at_sale
FROM fact"""


def with_sql(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


def warehouse_sql(cycle: str, **lines_args: str) -> str:
    return with_sql(
        customer_candidates_sql(cycle),
        history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS),
        product_candidates_sql(cycle),
        history_sql("prod", "prod_cand", "product_nk", PRODUCT_COLS),
        lines_sql(**lines_args),
        FACT,
    )


# --- order lines -----------------------------------------------------------------

ORDER_LINES_SQL = with_sql(lines_sql()) + """
SELECT order_line_nk, source_system, ordered_at, customer_nk, product_nk, store_nk, revenue_usd, quantity
FROM order_lines"""

HEADER_LINE_JOIN_SQL = with_sql(lines_sql()) + """
SELECT order_line_nk, source_system, ordered_at, customer_nk, product_nk, store_nk,
       CAST(amount AS DECIMAL(13, 2)) AS line_revenue_brl, quantity
FROM br_lines"""

ASOF_FX_RATE_SQL = with_sql(lines_sql()) + """
SELECT order_line_nk, ordered_at, rate_date, CAST(coalesce(brl_per_usd, 5.000000) AS DECIMAL(12, 6)) AS brl_per_usd
FROM br_money"""

ORDER_DATE_BOUNDS_SQL = with_sql(lines_sql()) + """
SELECT min(CAST(t AS DATE)) AS min_day, max(CAST(t AS DATE)) AS max_day FROM order_lines"""

DIM_DATE_SQL = with_sql(lines_sql()) + """,
bounds AS (SELECT min(CAST(t AS DATE)) AS lo, max(CAST(t AS DATE)) AS hi FROM order_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM bounds
         WHERE lo IS NOT NULL)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year_number, CAST(quarter(date_day) AS INTEGER) AS quarter_of_year,
       CAST(month(date_day) AS INTEGER) AS month_of_year, CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_id, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week
FROM days"""

DATE_KEY_JOIN_SQL = with_sql(lines_sql()) + """
SELECT order_line_nk, CAST(strftime(CAST(t AS DATE), '%Y%m%d') AS INTEGER) AS order_date_id
FROM order_lines WHERE t IS NOT NULL"""

CHECK_NOT_NULL_SQL = with_sql(lines_sql()) + """
SELECT order_line_nk, source_system, ordered_at FROM order_lines WHERE revenue_usd IS NULL"""

# --- feeds and histories -------------------------------------------------------------

LATEST_CUSTOMER_PER_KEY_SQL = with_sql(customer_candidates_sql("0")) + f"""
SELECT {CUSTOMER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_nk
                                 ORDER BY updated_at DESC, prio DESC, event_id DESC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
    FROM cust_cand
) WHERE rn = 1"""

LATEST_PRODUCT_PER_KEY_SQL = with_sql(product_candidates_sql("0")) + f"""
SELECT {PRODUCT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_nk
                                 ORDER BY updated_at DESC, prio DESC, event_id DESC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
    FROM prod_cand
) WHERE rn = 1"""

SCD2_INITIAL_LOAD_SQL = with_sql(customer_candidates_sql("0")) + f"""
SELECT md5(customer_nk || '|' || CAST(updated_at AS VARCHAR)) AS scd_id, {CUSTOMER_COLS},
       updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM cust_cand WHERE source_system <> 'changes'"""

CUSTOMER_HISTORY_SQL = with_sql(
    customer_candidates_sql(SCHEDULE), history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS)
) + "\nSELECT * FROM cust_hist"

PRODUCT_HISTORY_SQL = with_sql(
    product_candidates_sql(SCHEDULE), history_sql("prod", "prod_cand", "product_nk", PRODUCT_COLS)
) + "\nSELECT * FROM prod_hist"

LATE_CHANGE_EVENTS_SQL = with_sql(
    customer_candidates_sql(DAILY), history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS)
) + "\nSELECT * FROM cust_hist"

DIM_CUSTOMERS_SQL = with_sql(
    customer_candidates_sql(SCHEDULE), history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS)
) + """
SELECT scd_id AS customer_sk, customer_nk, source_system, source_customer_id, segment_label, loyalty_tier,
       address_summary, customer_city, customer_state, valid_from, valid_to
FROM cust_hist"""

DIM_PRODUCTS_SQL = with_sql(
    product_candidates_sql(SCHEDULE), history_sql("prod", "prod_cand", "product_nk", PRODUCT_COLS)
) + """
SELECT scd_id AS product_sk, product_nk, source_system, source_product_id, category_name, list_price_local,
       local_currency, valid_from, valid_to
FROM prod_hist"""

CUSTOMER_CHANGE_INGEST_SQL = """
SELECT event_id, customer_nk, source_customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, address_summary, loyalty_tier, segment_label, updated_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM customer_changes)
WHERE rn = 1"""

PRODUCT_CHANGE_INGEST_SQL = """
SELECT event_id, product_nk, source_product_id, category_name, product_name_length, list_price_local,
       local_currency, updated_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM product_changes)
WHERE rn = 1"""

CUSTOMER_CHANGE_WINNERS_SQL = f"""
SELECT customer_nk, event_id, source_customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, address_summary, loyalty_tier, segment_label, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_nk ORDER BY updated_at DESC, event_id DESC) AS rn
      FROM {first_arrivals_sql("customer_changes")})
WHERE rn = 1"""

PRODUCT_CHANGE_WINNERS_SQL = f"""
SELECT product_nk, event_id, source_product_id, category_name, product_name_length, list_price_local,
       local_currency, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_nk ORDER BY updated_at DESC, event_id DESC) AS rn
      FROM {first_arrivals_sql("product_changes")})
WHERE rn = 1"""

# --- fact, point-in-time joins, rollups ---------------------------------------------------

FACT_SALES_SQL = warehouse_sql(SCHEDULE) + FACT_SELECT

SALES_BY_SEGMENT_SQL = warehouse_sql(SCHEDULE) + ROLLUP_SELECT

RECURRING_REFRESH_SQL = warehouse_sql(DAILY) + ROLLUP_SELECT

PIT_JOIN_CUSTOMERS_SQL = with_sql(
    customer_candidates_sql(SCHEDULE), history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS), lines_sql(),
    CUSTOMER_PIT,
) + "\nSELECT * FROM cust_pit"

PIT_JOIN_PRODUCTS_SQL = with_sql(
    product_candidates_sql(SCHEDULE), history_sql("prod", "prod_cand", "product_nk", PRODUCT_COLS), lines_sql(),
    PRODUCT_PIT,
) + "\nSELECT * FROM prod_pit"

PIT_UNMATCHED_LINES_SQL = warehouse_sql(SCHEDULE) + ",\n" + CUSTOMER_PIT.strip() + ",\n" + PRODUCT_PIT.strip() + """
SELECT l.order_line_nk,
       CASE WHEN l.ordered_at IS NULL THEN 'no_time'
            WHEN NOT EXISTS (SELECT 1 FROM cust_pit c WHERE c.order_line_nk = l.order_line_nk) THEN 'customer'
            ELSE 'product' END AS reason,
       l.source_system, l.ordered_at, l.customer_nk, l.product_nk, l.revenue_usd, l.quantity
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_line_nk = l.order_line_nk)"""

SALES_BY_CURRENT_SEGMENT_SQL = warehouse_sql(SCHEDULE) + """
SELECT cur.segment_label AS current_segment, cur.loyalty_tier AS current_loyalty_tier,
       CAST(date_trunc('month', CAST(f.t AS DATE)) AS DATE) AS order_month,
       CAST(sum(f.revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd, CAST(sum(f.quantity) AS BIGINT) AS units_sold
FROM fact f
JOIN cust_hist v ON v.scd_id = f.customer_sk
JOIN cust_hist cur ON cur.customer_nk = v.customer_nk AND cur.valid_to IS NULL
GROUP BY ALL"""

RECONCILE_ROLLUP_SQL = warehouse_sql(SCHEDULE) + """,
unmatched AS (SELECT * FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_line_nk = l.order_line_nk)),
rollup AS (""" + ROLLUP_SELECT + """)
SELECT 'order_lines' AS stage, source_system, count(*) AS line_count, count(*) FILTER (WHERE revenue_usd IS NULL)
       AS null_revenue_count, CAST(sum(revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd,
       CAST(sum(quantity) AS BIGINT) AS units
FROM order_lines GROUP BY source_system
UNION ALL
SELECT 'fact', source_system, count(*), count(*) FILTER (WHERE revenue_usd IS NULL),
       CAST(sum(revenue_usd) AS DECIMAL(28, 6)), CAST(sum(quantity) AS BIGINT)
FROM fact GROUP BY source_system
UNION ALL
SELECT 'unmatched', source_system, count(*), count(*) FILTER (WHERE revenue_usd IS NULL),
       CAST(sum(revenue_usd) AS DECIMAL(28, 6)), CAST(sum(quantity) AS BIGINT)
FROM unmatched GROUP BY source_system
UNION ALL
SELECT 'rollup', 'all', NULL, NULL, CAST(sum(revenue_usd) AS DECIMAL(28, 6)), CAST(sum(units_sold) AS BIGINT)
FROM rollup"""

# --- data checks ---------------------------------------------------------------------

CHECK_UNIQUE_SQL = """
SELECT 'customer_changes' AS table_name, event_id, count(*) AS n FROM customer_changes
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'product_changes', event_id, count(*) FROM product_changes
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'br_order_items' AS table_name,
       coalesce(order_id, '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, count(*) AS n
FROM br_order_items GROUP BY order_id, order_item_id
HAVING count(*) > 1 OR order_id IS NULL OR order_item_id IS NULL
UNION ALL
SELECT 'customer_changes', coalesce(event_id, ''), count(*) FROM customer_changes GROUP BY event_id
HAVING count(*) > 1 OR event_id IS NULL
UNION ALL
SELECT 'product_changes', coalesce(event_id, ''), count(*) FROM product_changes GROUP BY event_id
HAVING count(*) > 1 OR event_id IS NULL"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'customer_changes' AS table_name, event_id, customer_nk AS nk, loaded_at FROM customer_changes e
WHERE NOT EXISTS (SELECT 1 FROM br_customers m WHERE 'br:' || m.customer_id = e.customer_nk)
  AND NOT EXISTS (SELECT 1 FROM us_customers m WHERE 'us:' || m.customer_id = e.customer_nk)
UNION ALL
SELECT 'product_changes', event_id, product_nk, loaded_at FROM product_changes e
WHERE NOT EXISTS (SELECT 1 FROM br_products m WHERE 'br:' || m.product_id = e.product_nk)
  AND NOT EXISTS (SELECT 1 FROM us_products m WHERE 'us:' || m.product_id = e.product_nk)"""

SOURCE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "br_customers", "us_customers", "br_sellers", "br_products", "us_products", "br_orders",
        "br_order_items", "us_orders", "exchange_rates", "customer_changes", "product_changes",
    )
)

# --- staging ---------------------------------------------------------------------------

STAGE_SELLERS_SQL = """
SELECT 'br_seller:' || seller_id AS store_nk, 'br' AS source_system, seller_id, seller_zip_code_prefix,
       seller_city, seller_state,
       coalesce(seller_city, '') || ', ' || coalesce(seller_state, '') || ', BRA' AS store_label
FROM br_sellers"""

UNION_CUSTOMERS_SQL = with_sql(customer_candidates_sql("0")) + f"""
SELECT {CUSTOMER_COLS} FROM cust_cand WHERE source_system <> 'changes'"""

UNION_PRODUCTS_SQL = with_sql(product_candidates_sql("0")) + f"""
SELECT {PRODUCT_COLS} FROM prod_cand WHERE source_system <> 'changes'"""

UNION_CUSTOMER_CHANGES_SQL = with_sql(customer_candidates_sql("0", log="customer_changes")) + f"""
SELECT {CUSTOMER_COLS} FROM cust_cand"""

UNION_PRODUCT_CHANGES_SQL = with_sql(product_candidates_sql("0", log="product_changes")) + f"""
SELECT {PRODUCT_COLS} FROM prod_cand"""

STAGE_BR_CUSTOMERS_SQL = with_sql(customer_candidates_sql("0")) + f"""
SELECT {CUSTOMER_COLS} FROM cust_cand WHERE source_system = 'br'"""

STAGE_US_CUSTOMERS_SQL = with_sql(customer_candidates_sql("0")) + f"""
SELECT {CUSTOMER_COLS} FROM cust_cand WHERE source_system = 'us'"""

STAGE_CUSTOMER_CHANGES_SQL = with_sql(customer_candidates_sql("0", log="customer_changes")) + f"""
SELECT {CUSTOMER_COLS} FROM cust_cand WHERE source_system = 'changes'"""

STAGE_BR_PRODUCTS_SQL = with_sql(product_candidates_sql("0")) + f"""
SELECT {PRODUCT_COLS} FROM prod_cand WHERE source_system = 'br'"""

STAGE_US_PRODUCTS_SQL = with_sql(product_candidates_sql("0")) + f"""
SELECT {PRODUCT_COLS} FROM prod_cand WHERE source_system = 'us'"""

STAGE_PRODUCT_CHANGES_SQL = with_sql(product_candidates_sql("0", log="product_changes")) + f"""
SELECT {PRODUCT_COLS} FROM prod_cand WHERE source_system = 'changes'"""

STAGE_BR_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date FROM br_orders"""

STAGE_BR_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM br_order_items"""

STAGE_US_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, order_date, ship_mode, quantity, sales_usd, discount FROM us_orders"""

US_ORDER_LINES_SQL = with_sql(lines_sql()) + """
SELECT order_line_nk, source_system, ordered_at, customer_nk, product_nk, store_nk, revenue_usd, quantity
FROM order_lines WHERE source_system = 'us'"""

CUSTOMER_HISTORY_REPORT_SQL = with_sql(
    customer_candidates_sql(SCHEDULE), history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS)
) + """
SELECT customer_nk, valid_from, valid_to, loyalty_tier, segment_label, address_summary FROM cust_hist"""

REVENUE_AT_PURCHASE_SQL = warehouse_sql(SCHEDULE) + """
SELECT order_line_nk, ordered_at, customer_segment_at_sale, customer_loyalty_tier_at_sale, revenue_usd FROM fact"""

SALES_DETAIL_SQL = warehouse_sql(SCHEDULE) + """
SELECT order_line_nk, source_system, CAST(t AS DATE) AS ordered_day, revenue_usd, quantity,
       customer_segment_at_sale, customer_loyalty_tier_at_sale, product_category_at_sale,
       catalog_list_price_local_at_sale
FROM fact"""

DECLARED_CHECKS_SQL = warehouse_sql(SCHEDULE) + """,
cust_feed AS (SELECT DISTINCT customer_nk FROM cust_cand),
prod_feed AS (SELECT DISTINCT product_nk FROM prod_cand)
SELECT 'customer_feed' AS relation, 'customer_nk' AS column_name, 'unique' AS "check", CAST(0 AS BIGINT) AS failures
UNION ALL SELECT 'customer_feed', 'customer_nk', 'not_null', count(*) FILTER (WHERE customer_nk IS NULL) FROM cust_feed
UNION ALL SELECT 'product_feed', 'product_nk', 'unique', CAST(0 AS BIGINT)
UNION ALL SELECT 'product_feed', 'product_nk', 'not_null', count(*) FILTER (WHERE product_nk IS NULL) FROM prod_feed
UNION ALL SELECT 'order_lines', 'order_line_nk', 'unique',
    (SELECT count(*) FROM (SELECT order_line_nk FROM order_lines WHERE order_line_nk IS NOT NULL
                           GROUP BY order_line_nk HAVING count(*) > 1))
UNION ALL SELECT 'order_lines', 'order_line_nk', 'not_null', count(*) FILTER (WHERE order_line_nk IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'revenue_usd', 'not_null', count(*) FILTER (WHERE revenue_usd IS NULL) FROM order_lines
UNION ALL SELECT 'fact_sales', 'sales_fact_sk', 'unique',
    (SELECT count(*) FROM (SELECT sales_fact_sk FROM fact GROUP BY sales_fact_sk HAVING count(*) > 1))
UNION ALL SELECT 'fact_sales', 'order_line_nk', 'unique',
    (SELECT count(*) FROM (SELECT order_line_nk FROM fact GROUP BY order_line_nk HAVING count(*) > 1))
UNION ALL SELECT 'fact_sales', 'sales_fact_sk', 'not_null', count(*) FILTER (WHERE sales_fact_sk IS NULL) FROM fact
UNION ALL SELECT 'fact_sales', 'order_line_nk', 'not_null', count(*) FILTER (WHERE order_line_nk IS NULL) FROM fact
UNION ALL SELECT 'fact_sales', 'customer_sk', 'not_null', count(*) FILTER (WHERE customer_sk IS NULL) FROM fact
UNION ALL SELECT 'fact_sales', 'product_sk', 'not_null', count(*) FILTER (WHERE product_sk IS NULL) FROM fact"""


def _pk_violations(table: str, keys: tuple[str, ...]) -> str:
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return (
        f"SELECT '{table}' AS table_name, 'pk' AS constraint_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations "
        f"FROM (SELECT count(*) AS n, bool_or({nulls}) AS has_null FROM {table} GROUP BY {cols}) "
        f"WHERE n > 1 OR has_null"
    )


def _raw_constraints() -> str:
    from chronomart.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS

    parts = [_pk_violations(t, keys) for t, keys in PRIMARY_KEYS.items()]
    for t, cols in NOT_NULL.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}', 'not_null:{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {t}"
            )
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'fk:{col}', CAST(count(*) AS BIGINT) FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
    return "\nUNION ALL\n".join(parts)


RAW_CONSTRAINTS_REPORT_SQL = _raw_constraints()

PRODUCT_HISTORY_REPORT_SQL = with_sql(
    product_candidates_sql(SCHEDULE), history_sql("prod", "prod_cand", "product_nk", PRODUCT_COLS)
) + """
SELECT product_nk, valid_from, valid_to, category_name, list_price_local, local_currency FROM prod_hist"""

SALES_BY_STORE_SQL = warehouse_sql(SCHEDULE) + """
SELECT f.store_nk, s.store_label, s.store_nk IS NOT NULL AS known_store,
       CAST(date_trunc('month', CAST(f.t AS DATE)) AS DATE) AS order_month, count(*) AS line_count,
       CAST(sum(f.revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd, CAST(sum(f.quantity) AS BIGINT) AS units_sold
FROM fact f
LEFT JOIN (SELECT 'br_seller:' || seller_id AS store_nk,
                  coalesce(seller_city, '') || ', ' || coalesce(seller_state, '') || ', BRA' AS store_label
           FROM br_sellers) s ON s.store_nk = f.store_nk
WHERE f.store_nk IS NOT NULL
GROUP BY ALL"""

FX_RATE_BASIS_SQL = with_sql(lines_sql()) + """
SELECT CAST(date_trunc('month', CAST(m.t AS DATE)) AS DATE) AS order_month,
       CASE WHEN m.rate_date IS NULL THEN 'fallback' WHEN m.brl_per_usd = 0 THEN 'zero_rate' ELSE 'published' END
           AS rate_basis,
       count(*) AS line_count, CAST(sum(m.amount) AS DECIMAL(28, 2)) AS revenue_brl,
       CAST(sum(l.revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd
FROM br_money m JOIN order_lines l ON l.order_line_nk = m.order_line_nk AND l.source_system = 'br'
GROUP BY ALL"""

SEGMENT_MIGRATION_SQL = with_sql(
    customer_candidates_sql(SCHEDULE), history_sql("cust", "cust_cand", "customer_nk", CUSTOMER_COLS)
) + """,
moves AS (
    SELECT customer_nk, valid_from, segment_label,
           lag(segment_label) OVER (PARTITION BY customer_nk ORDER BY valid_from) AS from_segment,
           row_number() OVER (PARTITION BY customer_nk ORDER BY valid_from) AS n
    FROM cust_hist
)
SELECT CAST(date_trunc('month', CAST(valid_from AS DATE)) AS DATE) AS change_month, from_segment,
       segment_label AS to_segment, count(DISTINCT customer_nk) AS customers, count(*) AS changes
FROM moves WHERE n > 1 AND from_segment IS DISTINCT FROM segment_label
GROUP BY ALL"""


CUSTOMER_COHORTS_SQL = warehouse_sql(SCHEDULE) + """,
sales AS (
    SELECT v.customer_nk, f.order_line_nk, f.t, f.revenue_usd, f.customer_segment_at_sale,
           row_number() OVER (PARTITION BY v.customer_nk ORDER BY f.t, f.order_line_nk) AS n
    FROM fact f JOIN cust_hist v ON v.scd_id = f.customer_sk
),
firsts AS (
    SELECT customer_nk, CAST(date_trunc('month', t) AS DATE) AS cohort_month, customer_segment_at_sale AS cohort_segment
    FROM sales WHERE n = 1
),
sizes AS (SELECT cohort_month, cohort_segment, count(*) AS cohort_size FROM firsts GROUP BY ALL),
later AS (
    SELECT cohort_month, cohort_segment, CAST(date_diff('month', cohort_month, CAST(t AS DATE)) AS INTEGER) AS months_since,
           count(DISTINCT customer_nk) AS active_customers, CAST(sum(revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd
    FROM sales JOIN firsts USING (customer_nk) GROUP BY ALL
)
SELECT l.cohort_month, l.cohort_segment, months_since, cohort_size, active_customers, revenue_usd
FROM later l JOIN sizes s ON s.cohort_month = l.cohort_month AND s.cohort_segment IS NOT DISTINCT FROM l.cohort_segment"""

PRICE_VS_CATALOG_SQL = warehouse_sql(SCHEDULE) + """,
paid AS (
    SELECT 'br:' || order_id || ':' || CAST(order_item_id AS VARCHAR) AS order_line_nk, 'BRL' AS currency,
           CAST(price AS DECIMAL(18, 6)) AS paid FROM br_order_items
    UNION ALL
    SELECT 'us:' || order_id, 'USD', CAST(sales_usd * (1 - discount) AS DECIMAL(18, 6)) FROM us_orders
),
compared AS (
    SELECT f.*, p.paid, catalog_list_price_local_at_sale * f.quantity AS listed,
           coalesce(catalog_list_price_local_at_sale > 0 AND upper(catalog_price_currency_at_sale) = p.currency, false) AS same
    FROM fact f JOIN paid p ON p.order_line_nk = f.order_line_nk
)
SELECT source_system, product_category_at_sale, CAST(date_trunc('month', t) AS DATE) AS order_month, count(*) AS line_count,
       count(*) FILTER (WHERE same) AS comparable_count,
       CAST(sum(paid) FILTER (WHERE same) AS DECIMAL(28, 6)) AS paid_local,
       CAST(sum(listed) FILTER (WHERE same) AS DECIMAL(28, 2)) AS catalog_local,
       CAST(sum(paid) FILTER (WHERE same) AS DOUBLE) / CAST(sum(listed) FILTER (WHERE same) AS DOUBLE) AS paid_share
FROM compared GROUP BY source_system, product_category_at_sale, order_month"""

SNAPSHOT_ATTRIBUTION_GAP_SQL = warehouse_sql(SCHEDULE) + """,
known AS (
    SELECT * FROM cust_cand
    QUALIFY row_number() OVER (PARTITION BY customer_nk, updated_at ORDER BY prio DESC, event_id DESC NULLS LAST) = 1
),
sold AS (SELECT f.*, v.customer_nk FROM fact f JOIN cust_hist v ON v.scd_id = f.customer_sk)
SELECT s.customer_segment_at_sale AS snapshot_segment, k.segment_label AS log_segment,
       CAST(date_trunc('month', s.t) AS DATE) AS order_month, count(*) AS line_count,
       CAST(sum(s.revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd
FROM sold s ASOF LEFT JOIN known k ON s.customer_nk = k.customer_nk AND s.t >= k.updated_at
GROUP BY ALL"""

# Each run's history is derived anew from the candidates that had arrived by then.
_RUNS = ", ".join(f"({i}, TIMESTAMP '{t:%Y-%m-%d}')" for i, t in enumerate(STANDARD_SCHEDULE.runs, start=1))


def _history_per_run(prefix: str, cand: str, key: str, cols: str) -> str:
    """All versions of a history with the runs that opened and closed them."""
    return history_sql(prefix, cand, key, cols).replace(
        f"lead(updated_at) OVER (PARTITION BY {key} ORDER BY run) AS valid_to",
        f"lead(updated_at) OVER (PARTITION BY {key} ORDER BY run) AS final_to, run AS opened, lead(run) OVER (PARTITION BY {key} ORDER BY run) AS closed",
    ) + f""",
{prefix}_after AS (
    SELECT h.* EXCLUDE (final_to), r.n, r.run_at, CASE WHEN closed <= r.n THEN final_to END AS valid_to
    FROM {prefix}_hist h JOIN (VALUES {_RUNS}) r(n, run_at) ON opened <= r.n
)"""


REPORT_AS_PUBLISHED_SQL = with_sql(
    customer_candidates_sql(SCHEDULE),
    _history_per_run("cust", "cust_cand", "customer_nk", CUSTOMER_COLS),
    product_candidates_sql(SCHEDULE),
    _history_per_run("prod", "prod_cand", "product_nk", PRODUCT_COLS),
    lines_sql(),
) + f"""
SELECT CAST(c.run_at AS DATE) AS run_day, c.segment_label, c.loyalty_tier, CAST(date_trunc('month', timezone('UTC', l.ordered_at)) AS DATE) AS order_month,
       count(*) AS line_count, CAST(sum(l.revenue_usd) AS DECIMAL(28, 6)) AS revenue_usd, CAST(sum(l.quantity) AS BIGINT) AS units_sold
FROM order_lines l
JOIN cust_after c ON c.customer_nk = l.customer_nk AND c.valid_from <= timezone('UTC', l.ordered_at)
     AND (c.valid_to IS NULL OR timezone('UTC', l.ordered_at) < c.valid_to)
     AND (timezone('UTC', l.ordered_at) < c.run_at OR c.n = {len(STANDARD_SCHEDULE.runs)})
JOIN prod_after p ON p.n = c.n AND p.product_nk = l.product_nk AND p.valid_from <= timezone('UTC', l.ordered_at)
     AND (p.valid_to IS NULL OR timezone('UTC', l.ordered_at) < p.valid_to)
GROUP BY ALL"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM br_order_items),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT a.product_id, b.product_id, count(*) AS order_count, any_value(ca.n), any_value(cb.n),
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM br_order_items) / (CAST(any_value(ca.n) AS DOUBLE) * any_value(cb.n))
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
