-- Silver shipping methods: latest row per upper-cased method code.
WITH cleaned AS (
    SELECT upper(nullif(trim(shipping_method_code), '')) AS shipping_method_code,
           nullif(trim(shipping_method_name), '') AS shipping_method_name,
           upper(nullif(trim(shipping_type), '')) AS shipping_type,
           nullif(trim(source_system), '') AS source_system, load_time
    FROM ship_method_feed
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY shipping_method_code
        ORDER BY load_time DESC, shipping_method_code DESC NULLS LAST, shipping_method_name DESC NULLS LAST,
                 shipping_type DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM cleaned WHERE shipping_method_code IS NOT NULL
)
SELECT shipping_method_code, shipping_method_name, shipping_type, source_system,
       load_time AS bronze_load_time, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_time
FROM ranked WHERE rn = 1
