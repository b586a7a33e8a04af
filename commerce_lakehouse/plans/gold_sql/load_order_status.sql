-- Every sales line with its latest status message. Flags are spelled in many ways.
WITH messages AS (
    SELECT nullif(trim(order_id), '') AS order_id, nullif(trim(order_line_id), '') AS order_line_nk,
           upper(nullif(trim(order_status), '')) AS order_status,
           CASE WHEN lower(trim(return_flag)) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(return_flag)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS return_flag,
           load_time
    FROM order_status_feed
), latest AS (
    SELECT * FROM messages WHERE order_id IS NOT NULL AND order_line_nk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_line_nk
                               ORDER BY load_time DESC, order_status DESC NULLS LAST, return_flag DESC NULLS LAST) = 1
)
SELECT f.order_id, f.order_line_nk, m.order_status, f.payment_status, m.return_flag
FROM fact_sales f LEFT JOIN latest m ON f.order_id = m.order_id AND f.order_line_nk = m.order_line_nk
