-- Lines, revenue and discount per known promotion, and for lines with none.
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
           CAST(order_date AS DATE) AS order_day, promo_code, channel_code,
           TRY_CAST(quantity AS DECIMAL(18,2)) AS quantity, TRY_CAST(gross_amount AS DECIMAL(18,2)) AS gross_amount,
           TRY_CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
           TRY_CAST(tax_amount AS DECIMAL(18,2)) AS tax_amount, TRY_CAST(net_amount AS DECIMAL(18,2)) AS net_amount
    FROM silver_orders
),
promo_t AS (
    SELECT upper(nullif(trim(promo_code), '')) AS promo_code,
           nullif(trim(promo_name), '') AS promo_name,
           upper(nullif(trim(discount_type), '')) AS discount_type,
           nullif(trim(discount_value), '') AS dv, nullif(trim(start_date), '') AS sd,
           nullif(trim(end_date), '') AS ed, lower(nullif(trim(is_active), '')) AS fl,
           nullif(trim(source_system), '') AS source_system, load_time
    FROM promo_feed
), promo_cleaned AS (
    SELECT promo_code, promo_name, discount_type,
           CASE WHEN regexp_full_match(dv, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(dv AS DECIMAL(10,2)) END AS discount_value,
           CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ed, '%Y-%m-%d') AS DATE) END AS end_date,
           CASE WHEN fl IN ('true','t','yes','y','1') THEN TRUE WHEN fl IN ('false','f','no','n','0') THEN FALSE END AS is_active,
           source_system, load_time
    FROM promo_t
), promo_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY promo_code
        ORDER BY load_time DESC, promo_code DESC NULLS LAST, promo_name DESC NULLS LAST, discount_type DESC NULLS LAST,
                 CAST(discount_value AS VARCHAR) DESC NULLS LAST, CAST(start_date AS VARCHAR) DESC NULLS LAST,
                 CAST(end_date AS VARCHAR) DESC NULLS LAST, CAST(is_active AS VARCHAR) DESC NULLS LAST,
                 source_system DESC NULLS LAST) AS rn
    FROM promo_cleaned WHERE promo_code IS NOT NULL
),
silver_promotions AS (
    SELECT promo_code, promo_name, discount_type, discount_value, start_date, end_date, is_active, source_system,
       load_time AS bronze_load_time, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_time
FROM promo_ranked WHERE rn = 1
)
SELECT p.promo_code, count(*) AS lines,
       CAST(sum(coalesce(l.gross_amount, 0) - coalesce(l.discount_amount, 0)) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(l.discount_amount) AS DECIMAL(38,2)) AS discount,
       CASE WHEN sum(l.discount_amount) <> 0
            THEN CAST(sum(coalesce(l.gross_amount, 0) - coalesce(l.discount_amount, 0)) AS DOUBLE)
                 / CAST(sum(l.discount_amount) AS DOUBLE) END AS revenue_per_discount
FROM lines l LEFT JOIN silver_promotions p ON l.promo_code = p.promo_code
GROUP BY p.promo_code
