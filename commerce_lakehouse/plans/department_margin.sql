-- Revenue, cost, margin and margin rate per department (through each category's parent).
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
           CAST(order_date AS DATE) AS order_day, promo_code, channel_code, product_id,
           TRY_CAST(quantity AS DECIMAL(18,2)) AS quantity, TRY_CAST(gross_amount AS DECIMAL(18,2)) AS gross_amount,
           TRY_CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
           TRY_CAST(tax_amount AS DECIMAL(18,2)) AS tax_amount, TRY_CAST(net_amount AS DECIMAL(18,2)) AS net_amount
    FROM silver_orders
),
product_cleaned AS (
    SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(sku), '') AS sku,
           nullif(trim(product_name), '') AS product_name, nullif(trim(brand), '') AS brand,
           nullif(trim(department_id), '') AS department_id, nullif(trim(department_name), '') AS department_name,
           nullif(trim(category_id), '') AS category_id, nullif(trim(category_name), '') AS category_name,
           nullif(trim(supplier_id), '') AS supplier_id, nullif(trim(supplier_name), '') AS supplier_name,
           CASE WHEN regexp_full_match(trim(unit_cost), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(unit_cost) AS DECIMAL(10,2)) END AS unit_cost,
           CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
           CASE WHEN lower(trim(is_active)) IN ('true','t','yes','y','1') THEN TRUE
                WHEN lower(trim(is_active)) IN ('false','f','no','n','0') THEN FALSE END AS is_active,
           nullif(trim(source_system), '') AS source_system, load_time
    FROM product_feed
), product_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_time DESC, product_id DESC NULLS LAST, sku DESC NULLS LAST, product_name DESC NULLS LAST,
                 brand DESC NULLS LAST, department_id DESC NULLS LAST, department_name DESC NULLS LAST,
                 category_id DESC NULLS LAST, category_name DESC NULLS LAST, supplier_id DESC NULLS LAST,
                 supplier_name DESC NULLS LAST, CAST(unit_cost AS VARCHAR) DESC NULLS LAST,
                 CAST(unit_price AS VARCHAR) DESC NULLS LAST, CAST(is_active AS VARCHAR) DESC NULLS LAST,
                 source_system DESC NULLS LAST) AS rn
    FROM product_cleaned WHERE product_id IS NOT NULL
),
silver_products AS (
    SELECT product_id, sku, product_name, brand, department_id, department_name, category_id, category_name,
       supplier_id, supplier_name, unit_cost, unit_price, is_active, source_system,
       load_time AS bronze_load_time, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_time
FROM product_ranked WHERE rn = 1
),
categories AS (
    SELECT category_id,
           first(department_id ORDER BY bronze_load_time DESC, department_id DESC) FILTER (WHERE department_id IS NOT NULL)
               AS parent_department
    FROM silver_products WHERE category_id IS NOT NULL GROUP BY category_id
), departments AS (
    SELECT department_id,
           first(department_name ORDER BY bronze_load_time DESC, department_name DESC)
               FILTER (WHERE department_name IS NOT NULL) AS department_name
    FROM silver_products WHERE department_id IS NOT NULL GROUP BY department_id
), placed AS (
    SELECT d.department_id, d.department_name,
           coalesce(l.gross_amount, 0) - coalesce(l.discount_amount, 0) AS revenue,
           coalesce(l.quantity * CAST(p.unit_cost AS DECIMAL(18,2)), 0) AS cost
    FROM lines l
    LEFT JOIN silver_products p ON l.product_id = p.product_id
    LEFT JOIN categories c ON p.category_id = c.category_id
    LEFT JOIN departments d ON c.parent_department = d.department_id
), grouped AS (
    SELECT department_id, max(department_name) AS department_name, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(cost) AS DECIMAL(38,4)) AS cost
    FROM placed GROUP BY department_id
)
SELECT department_id, department_name, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_rate
FROM grouped
