-- Silver shipments: typed date, whole quantity and days, cost to the cent, latest row per shipment and product.
WITH t AS (
    SELECT nullif(trim(shipment_id), '') AS shipment_id, nullif(trim(order_id), '') AS order_id,
           nullif(trim(shipment_date), '') AS sdate, nullif(trim(customer_id), '') AS customer_id,
           nullif(trim(product_id), '') AS product_id,
           upper(nullif(trim(shipping_method_code), '')) AS shipping_method_code,
           nullif(trim(shipped_qty), '') AS qty, nullif(trim(shipping_cost), '') AS cost,
           nullif(trim(delivery_days), '') AS days, nullif(trim(source_system), '') AS source_system, load_time
    FROM shipment_feed
), valid AS (
    SELECT shipment_id, order_id, CAST(try_strptime(sdate, '%Y-%m-%d') AS DATE) AS shipment_date, customer_id,
           product_id, shipping_method_code,
           TRY_CAST(qty AS DECIMAL(10,0)) AS shipped_qty, TRY_CAST(cost AS DECIMAL(10,2)) AS shipping_cost,
           TRY_CAST(days AS DECIMAL(10,0)) AS delivery_days, source_system, load_time
    FROM t
    WHERE shipment_id IS NOT NULL AND product_id IS NOT NULL
      AND (sdate IS NULL OR coalesce(regexp_full_match(sdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sdate, '%Y-%m-%d') IS NOT NULL, FALSE))
      AND (qty IS NULL OR regexp_full_match(qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (cost IS NULL OR regexp_full_match(cost, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (days IS NULL OR regexp_full_match(days, '[+-]?[0-9]+([.][0-9]+)?'))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY shipment_id, product_id
        ORDER BY load_time DESC, shipment_id DESC NULLS LAST, order_id DESC NULLS LAST,
                 CAST(shipment_date AS VARCHAR) DESC NULLS LAST, customer_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, shipping_method_code DESC NULLS LAST,
                 CAST(shipped_qty AS VARCHAR) DESC NULLS LAST, CAST(shipping_cost AS VARCHAR) DESC NULLS LAST,
                 CAST(delivery_days AS VARCHAR) DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM valid
)
SELECT shipment_id, order_id, shipment_date, customer_id, product_id, shipping_method_code, shipped_qty, shipping_cost,
       delivery_days, source_system, load_time AS bronze_load_time, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_time
FROM ranked WHERE rn = 1
