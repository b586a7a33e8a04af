-- Silver orders: validated lines, values kept as trimmed text, latest row per order line.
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
)
SELECT order_id, order_line_id, order_date, customer_id, product_id, channel_code, promo_code, quantity, unit_price,
       gross_amount, discount_amount, tax_amount, net_amount, payment_status, source_system,
       TIMESTAMP '2026-06-01 00:00:00' AS created_timestamp, TIMESTAMP '2026-06-01 00:00:00' AS updated_timestamp
FROM ranked WHERE rn = 1
