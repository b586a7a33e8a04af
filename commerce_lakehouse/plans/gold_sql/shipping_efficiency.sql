SELECT CASE grouping(shipping_method_code, product_id) WHEN 0 THEN 'method_product' WHEN 1 THEN 'method' WHEN 2 THEN 'product' ELSE 'all' END AS level,
  shipping_method_code, p.product_id, count(DISTINCT shipment_id) AS shipments, count(DISTINCT customer_key) AS customers, sum(shipped_qty) AS quantity,
  sum(shipping_cost)::double / nullif(sum(shipped_qty), 0)::double AS cost_per_unit, avg(delivery_days) AS mean_delivery_days
FROM (SELECT * EXCLUDE (product_id) FROM fact_shipment) LEFT JOIN dim_shipping_method USING (shipping_method_key) LEFT JOIN dim_product p USING (product_key)
GROUP BY CUBE (shipping_method_code, p.product_id)
