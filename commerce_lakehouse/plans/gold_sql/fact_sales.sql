SELECT row_number() OVER (ORDER BY order_id, order_line_id) AS sales_key, order_id, order_line_id AS order_line_nk,
  strftime(order_date::date, '%Y%m%d')::bigint AS order_date_key, customer_key, product_key, channel_key, promotion_key,
  quantity::decimal(18,2) AS quantity, o.unit_price::decimal(18,2) AS unit_price, p.unit_cost::decimal(18,2) AS unit_cost,
  gross_amount::decimal(18,2) AS gross_amount, discount_amount::decimal(18,2) AS discount_amount, tax_amount::decimal(18,2) AS tax_amount,
  net_amount::decimal(18,2) AS net_amount, NULL AS order_status, payment_status, NULL AS return_flag
FROM silver_orders o LEFT JOIN (SELECT * FROM dim_customer WHERE is_current) c USING (customer_id) LEFT JOIN dim_product p USING (product_id)
LEFT JOIN dim_channel USING (channel_code) LEFT JOIN dim_promotion USING (promo_code)
