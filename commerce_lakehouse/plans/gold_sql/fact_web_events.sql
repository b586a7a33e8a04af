SELECT row_number() OVER (ORDER BY event_id) AS web_event_key, event_id, strftime(event_ts, '%Y%m%d')::bigint AS event_date_key, customer_key, product_key,
  event_type, e.city, order_id, source_system, created_ts, updated_ts
FROM silver_web_events e LEFT JOIN (SELECT * FROM dim_customer WHERE is_current) USING (customer_id) LEFT JOIN dim_product USING (product_id)
