-- Silver reviews: fields of every valid review document, latest copy per review id.
WITH docs AS (
    SELECT raw_data, nullif(trim(source_system), '') AS source_system, load_ts
    FROM review_docs
    WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
), fields AS (
    SELECT nullif(trim(json_extract_string(raw_data, '$.review_id')), '') AS review_id,
           CASE WHEN json_type(raw_data, '$.order_id') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(raw_data, '$.order_id') AS DECIMAL(38,0)) END AS order_id,
           nullif(trim(json_extract_string(raw_data, '$.customer_id')), '') AS customer_id,
           nullif(trim(json_extract_string(raw_data, '$.review_date')), '') AS rd,
           json_type(raw_data, '$.rating') AS rating_type,
           trim(json_extract_string(raw_data, '$.rating')) AS rating_text,
           nullif(trim(json_extract_string(raw_data, '$.review_text')), '') AS review_text,
           source_system, load_ts
    FROM docs
), typed AS (
    SELECT review_id, order_id, customer_id,
           CASE WHEN date_ok THEN CAST(try_strptime(rd, '%Y-%m-%d') AS DATE) END AS review_date,
           CASE WHEN rating_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(rating_text AS BIGINT)
                WHEN rating_type = 'VARCHAR' AND regexp_full_match(rating_text, '[0-9]+') THEN TRY_CAST(rating_text AS BIGINT)
           END AS rating,
           review_text, source_system, load_ts
    FROM (SELECT *, regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS date_ok FROM fields)
    WHERE review_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY load_ts DESC, review_id DESC NULLS LAST, CAST(order_id AS VARCHAR) DESC NULLS LAST,
                 customer_id DESC NULLS LAST, CAST(review_date AS VARCHAR) DESC NULLS LAST,
                 CAST(rating AS VARCHAR) DESC NULLS LAST, review_text DESC NULLS LAST,
                 source_system DESC NULLS LAST) AS rn
    FROM typed
)
SELECT review_id, order_id, customer_id, review_date, rating, review_text, source_system,
       TIMESTAMP '2026-06-01 00:00:00' AS created_timestamp, TIMESTAMP '2026-06-01 00:00:00' AS updated_timestamp
FROM ranked WHERE rn = 1
