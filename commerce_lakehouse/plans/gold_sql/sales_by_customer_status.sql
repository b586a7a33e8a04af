WITH places AS (
  SELECT c.*, g.city, g.postal_code, s.state_code, n.country_code FROM dim_customer c
  LEFT JOIN dim_geography g USING (geography_key) LEFT JOIN dim_state s USING (state_key) LEFT JOIN dim_country n USING (country_key)),
lines AS (
  SELECT f.*, coalesce(gross_amount,0)-coalesce(discount_amount,0) AS revenue, p.* EXCLUDE (customer_key) FROM fact_sales f LEFT JOIN places p ON f.customer_key = p.customer_key)
SELECT customer_status, count(DISTINCT customer_id) AS buyers, sum(revenue) AS revenue, sum(revenue)::double / count(DISTINCT order_id) AS avg_order_value
FROM lines GROUP BY 1
