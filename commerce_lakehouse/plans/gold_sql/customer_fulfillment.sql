WITH sold AS (SELECT customer_id, sum(quantity) AS ordered_qty FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY 1),
sent AS (SELECT customer_id, sum(shipped_qty) AS q, avg(delivery_days) AS a, max(delivery_days) AS m FROM fact_shipment JOIN dim_customer USING (customer_key) GROUP BY 1)
SELECT customer_id, ordered_qty, coalesce(q, 0) AS shipped_qty, coalesce(q, 0)::double / nullif(ordered_qty, 0)::double AS fill_rate, a AS mean_delivery_days, m AS max_delivery_days
FROM sold LEFT JOIN sent USING (customer_id)
