-- Silver promotions: typed value, strict dates, yes/no flag, latest row per code.
WITH t AS (
    SELECT upper(nullif(trim(promo_code), '')) AS promo_code,
           nullif(trim(promo_name), '') AS promo_name,
           upper(nullif(trim(discount_type), '')) AS discount_type,
           nullif(trim(discount_value), '') AS dv, nullif(trim(start_date), '') AS sd,
           nullif(trim(end_date), '') AS ed, lower(nullif(trim(is_active), '')) AS fl,
           nullif(trim(source_system), '') AS source_system, load_time
    FROM promo_feed
), cleaned AS (
    SELECT promo_code, promo_name, discount_type,
           CASE WHEN regexp_full_match(dv, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(dv AS DECIMAL(10,2)) END AS discount_value,
           CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ed, '%Y-%m-%d') AS DATE) END AS end_date,
           CASE WHEN fl IN ('true','t','yes','y','1') THEN TRUE WHEN fl IN ('false','f','no','n','0') THEN FALSE END AS is_active,
           source_system, load_time
    FROM t
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY promo_code
        ORDER BY load_time DESC, promo_code DESC NULLS LAST, promo_name DESC NULLS LAST, discount_type DESC NULLS LAST,
                 CAST(discount_value AS VARCHAR) DESC NULLS LAST, CAST(start_date AS VARCHAR) DESC NULLS LAST,
                 CAST(end_date AS VARCHAR) DESC NULLS LAST, CAST(is_active AS VARCHAR) DESC NULLS LAST,
                 source_system DESC NULLS LAST) AS rn
    FROM cleaned WHERE promo_code IS NOT NULL
)
SELECT promo_code, promo_name, discount_type, discount_value, start_date, end_date, is_active, source_system,
       load_time AS bronze_load_time, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_time
FROM ranked WHERE rn = 1
