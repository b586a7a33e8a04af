WITH lines AS (SELECT order_id, order_line_id AS order_line_nk, order_date::date AS order_date, customer_id FROM silver_orders)
SELECT l.*, v.customer_key, v.effective_from, v.customer_status, v.geography_key, c.customer_status AS current_status FROM lines l
LEFT JOIN LATERAL (SELECT * FROM dim_customer d WHERE d.customer_id = l.customer_id AND d.effective_from < l.order_date + INTERVAL 1 DAY
  ORDER BY effective_from DESC, customer_key DESC LIMIT 1) v ON true
LEFT JOIN dim_customer c ON c.customer_id = l.customer_id AND c.is_current
