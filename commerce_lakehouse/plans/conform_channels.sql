-- Silver channels: latest row per upper-cased code (then highest file row number).
WITH cleaned AS (
    SELECT upper(nullif(trim(channel_code), '')) AS channel_code,
           nullif(trim(channel_name), '') AS channel_name,
           upper(nullif(trim(channel_type), '')) AS channel_type,
           nullif(trim(source_system), '') AS source_system,
           file_row_number, load_time
    FROM channel_feed
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY channel_code
        ORDER BY load_time DESC, file_row_number DESC NULLS LAST,
                 channel_code DESC NULLS LAST, channel_name DESC NULLS LAST, channel_type DESC NULLS LAST,
                 source_system DESC NULLS LAST, CAST(file_row_number AS VARCHAR) DESC NULLS LAST) AS rn
    FROM cleaned WHERE channel_code IS NOT NULL
)
SELECT channel_code, channel_name, channel_type, TRUE AS is_active, source_system, file_row_number,
       TIMESTAMP '2026-06-01 00:00:00' AS created_timestamp, TIMESTAMP '2026-06-01 00:00:00' AS updated_timestamp
FROM ranked WHERE rn = 1
