-- Silver products: plain-decimal cost and price, yes/no flag, latest row per product id.
WITH cleaned AS (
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
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_time DESC, product_id DESC NULLS LAST, sku DESC NULLS LAST, product_name DESC NULLS LAST,
                 brand DESC NULLS LAST, department_id DESC NULLS LAST, department_name DESC NULLS LAST,
                 category_id DESC NULLS LAST, category_name DESC NULLS LAST, supplier_id DESC NULLS LAST,
                 supplier_name DESC NULLS LAST, CAST(unit_cost AS VARCHAR) DESC NULLS LAST,
                 CAST(unit_price AS VARCHAR) DESC NULLS LAST, CAST(is_active AS VARCHAR) DESC NULLS LAST,
                 source_system DESC NULLS LAST) AS rn
    FROM cleaned WHERE product_id IS NOT NULL
)
SELECT product_id, sku, product_name, brand, department_id, department_name, category_id, category_name,
       supplier_id, supplier_name, unit_cost, unit_price, is_active, source_system,
       load_time AS bronze_load_time, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_time
FROM ranked WHERE rn = 1
