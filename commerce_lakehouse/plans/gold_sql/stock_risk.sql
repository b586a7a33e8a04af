WITH latest AS (
  SELECT product_key, max(snapshot_date_key) AS k FROM fact_inventory WHERE snapshot_date_key <= 20241231 AND product_key IS NOT NULL GROUP BY 1),
sold AS (SELECT product_key, sum(quantity)::double / 28 AS rate FROM fact_sales WHERE order_date_key > 20241203 AND order_date_key <= 20241231 GROUP BY 1),
state AS (
  SELECT p.product_id, strptime(lpad(k::varchar, 8, '0'), '%Y%m%d')::date AS snapshot_date, available_qty, coalesce(rate, 0) AS daily_rate FROM latest l
  JOIN fact_inventory i ON i.product_key = l.product_key AND i.snapshot_date_key = l.k JOIN dim_product p ON p.product_key = l.product_key LEFT JOIN sold s ON s.product_key = l.product_key)
SELECT *, available_qty::double / nullif(daily_rate, 0) AS cover_days,
  CASE WHEN available_qty IS NULL OR available_qty <= 0 THEN 'stockout' WHEN daily_rate = 0 OR available_qty::double > 90 * daily_rate THEN 'overstock' ELSE 'ok' END AS status
FROM state
