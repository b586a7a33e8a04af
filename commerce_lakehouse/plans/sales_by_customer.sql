-- Orders, revenue and first and last order date per customer id (unknown customers as one group).
WITH t AS (
    SELECT nullif(trim(order_id), '') AS order_id, nullif(trim(order_line_id), '') AS order_line_id,
           nullif(trim(order_date), '') AS order_date, nullif(trim(customer_id), '') AS customer_id,
           nullif(trim(product_id), '') AS product_id, upper(nullif(trim(channel_code), '')) AS channel_code,
           upper(nullif(trim(promo_code), '')) AS promo_code, nullif(trim(quantity), '') AS quantity,
           nullif(trim(unit_price), '') AS unit_price, nullif(trim(gross_amount), '') AS gross_amount,
           nullif(trim(discount_amount), '') AS discount_amount, nullif(trim(tax_amount), '') AS tax_amount,
           nullif(trim(net_amount), '') AS net_amount, upper(nullif(trim(payment_status), '')) AS payment_status,
           nullif(trim(source_system), '') AS source_system, load_time
    FROM order_feed
), valid AS (
    SELECT * FROM t
    WHERE order_id IS NOT NULL AND order_line_id IS NOT NULL
      AND coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, FALSE)
      AND (quantity IS NULL OR regexp_full_match(quantity, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (unit_price IS NULL OR regexp_full_match(unit_price, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (gross_amount IS NULL OR regexp_full_match(gross_amount, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (discount_amount IS NULL OR regexp_full_match(discount_amount, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (tax_amount IS NULL OR regexp_full_match(tax_amount, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (net_amount IS NULL OR regexp_full_match(net_amount, '[+-]?[0-9]+([.][0-9]+)?'))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_line_id
        ORDER BY load_time DESC, order_id DESC NULLS LAST, order_line_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, channel_code DESC NULLS LAST,
                 promo_code DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
                 net_amount DESC NULLS LAST, payment_status DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM valid
),
silver_orders AS (
    SELECT order_id, order_line_id, order_date, customer_id, product_id, channel_code, promo_code, quantity, unit_price,
       gross_amount, discount_amount, tax_amount, net_amount, payment_status, source_system,
       TIMESTAMP '2026-06-01 00:00:00' AS created_timestamp, TIMESTAMP '2026-06-01 00:00:00' AS updated_timestamp
FROM ranked WHERE rn = 1
),
lines AS (
    SELECT order_id, CAST(strftime(CAST(order_date AS DATE), '%Y%m%d') AS BIGINT) AS order_date_key,
           CAST(order_date AS DATE) AS order_day, promo_code, channel_code, customer_id,
           TRY_CAST(quantity AS DECIMAL(18,2)) AS quantity, TRY_CAST(gross_amount AS DECIMAL(18,2)) AS gross_amount,
           TRY_CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
           TRY_CAST(tax_amount AS DECIMAL(18,2)) AS tax_amount, TRY_CAST(net_amount AS DECIMAL(18,2)) AS net_amount
    FROM silver_orders
),
customer_t AS (
    SELECT nullif(trim(customer_id), '') AS customer_id, nullif(trim(first_name), '') AS first_name,
           nullif(trim(last_name), '') AS last_name, nullif(trim(email), '') AS email,
           nullif(trim(phone), '') AS phone, upper(nullif(trim(gender), '')) AS gender,
           nullif(trim(date_of_birth), '') AS dob, upper(nullif(trim(customer_status), '')) AS customer_status,
           nullif(trim(city), '') AS city, upper(nullif(trim(state_code), '')) AS state_code,
           nullif(trim(state_name), '') AS state_name, upper(nullif(trim(country_code), '')) AS country_code,
           nullif(trim(country_name), '') AS country_name, nullif(trim(postal_code), '') AS postal_code,
           nullif(trim(signup_date), '') AS sud, nullif(trim(source_system), '') AS source_system, load_time
    FROM customer_feed
), customer_cleaned AS (
    SELECT customer_id, first_name, last_name, email, phone, gender,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS date_of_birth,
           customer_status, city, state_code, state_name, country_code, country_name, postal_code,
           CASE WHEN regexp_full_match(sud, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sud, '%Y-%m-%d') AS DATE) END AS signup_date,
           source_system, load_time
    FROM customer_t

), known_customers AS (
    SELECT DISTINCT customer_id FROM customer_cleaned WHERE customer_id IS NOT NULL
)
SELECT k.customer_id, count(DISTINCT l.order_id) AS orders,
       CAST(sum(coalesce(l.gross_amount, 0) - coalesce(l.discount_amount, 0)) AS DECIMAL(38,2)) AS revenue,
       min(l.order_day) AS first_order_date, max(l.order_day) AS last_order_date
FROM lines l LEFT JOIN known_customers k ON l.customer_id = k.customer_id
GROUP BY k.customer_id
