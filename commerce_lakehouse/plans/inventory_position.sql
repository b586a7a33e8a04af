-- Stock per month from each known product's last snapshot in the month.
WITH t AS (
    SELECT nullif(trim(snapshot_date), '') AS snapshot_date, nullif(trim(product_id), '') AS product_id,
           nullif(trim(on_hand_qty), '') AS on_hand_qty, nullif(trim(reserved_qty), '') AS reserved_qty,
           nullif(trim(available_qty), '') AS available_qty, nullif(trim(unit_cost), '') AS unit_cost,
           nullif(trim(inventory_value), '') AS inventory_value, nullif(trim(source_system), '') AS source_system,
           load_time
    FROM inventory_feed
), valid AS (
    SELECT * FROM t
    WHERE coalesce(regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL, FALSE)
      AND product_id IS NOT NULL
      AND (on_hand_qty IS NULL OR regexp_full_match(on_hand_qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (reserved_qty IS NULL OR regexp_full_match(reserved_qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (available_qty IS NULL OR regexp_full_match(available_qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (unit_cost IS NULL OR regexp_full_match(unit_cost, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (inventory_value IS NULL OR regexp_full_match(inventory_value, '[+-]?[0-9]+([.][0-9]+)?'))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date, product_id
        ORDER BY load_time DESC, snapshot_date DESC NULLS LAST, product_id DESC NULLS LAST,
                 on_hand_qty DESC NULLS LAST, reserved_qty DESC NULLS LAST, available_qty DESC NULLS LAST,
                 unit_cost DESC NULLS LAST, inventory_value DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM valid
),
silver_inventory AS (
    SELECT snapshot_date, product_id, on_hand_qty, reserved_qty, available_qty, unit_cost, inventory_value, source_system,
       TIMESTAMP '2026-06-01 00:00:00' AS created_timestamp, TIMESTAMP '2026-06-01 00:00:00' AS updated_timestamp
FROM ranked WHERE rn = 1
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
snapshots AS (
    SELECT i.product_id, CAST(i.snapshot_date AS DATE) AS snapshot_day,
           TRY_CAST(i.on_hand_qty AS DECIMAL(18,2)) AS on_hand_qty, TRY_CAST(i.reserved_qty AS DECIMAL(18,2)) AS reserved_qty,
           TRY_CAST(i.available_qty AS DECIMAL(18,2)) AS available_qty,
           TRY_CAST(i.inventory_value AS DECIMAL(18,2)) AS inventory_value
    FROM silver_inventory i JOIN silver_products p ON i.product_id = p.product_id
), last_in_month AS (
    SELECT *, CAST(date_trunc('month', snapshot_day) AS DATE) AS period_start,
           row_number() OVER (PARTITION BY product_id, date_trunc('month', snapshot_day) ORDER BY snapshot_day DESC) AS rn
    FROM snapshots
)
SELECT period_start, count(*) AS products, CAST(sum(on_hand_qty) AS DECIMAL(38,2)) AS on_hand_qty,
       CAST(sum(reserved_qty) AS DECIMAL(38,2)) AS reserved_qty, CAST(sum(available_qty) AS DECIMAL(38,2)) AS available_qty,
       CAST(sum(inventory_value) AS DECIMAL(38,2)) AS inventory_value
FROM last_in_month WHERE rn = 1 GROUP BY period_start
