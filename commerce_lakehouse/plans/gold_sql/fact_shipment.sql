SELECT row_number() OVER (ORDER BY shipment_id, product_id) AS shipment_key, shipment_id, order_id, strftime(shipment_date, '%Y%m%d')::bigint AS shipment_date_key,
  customer_key, product_key, shipping_method_key, shipped_qty::decimal(18,2) AS shipped_qty, shipping_cost::decimal(18,2) AS shipping_cost, delivery_days::bigint AS delivery_days
FROM silver_shipments LEFT JOIN (SELECT * FROM dim_customer WHERE is_current) USING (customer_id) LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_shipping_method USING (shipping_method_code)
