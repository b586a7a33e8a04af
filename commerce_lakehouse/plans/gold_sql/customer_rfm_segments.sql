WITH buyers AS (
  SELECT customer_id, max(order_date_key) AS last, count(DISTINCT order_id) AS frequency, sum(coalesce(gross_amount,0)-coalesce(discount_amount,0)) AS monetary
  FROM fact_sales JOIN dim_customer USING (customer_key) WHERE order_date_key <= 20250101 GROUP BY 1),
scores AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS r, 1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m FROM buyers)
SELECT customer_id, DATE '2025-01-01' - strptime(lpad(last::varchar, 8, '0'), '%Y%m%d')::date AS recency_days, coalesce(frequency, 0) AS frequency, coalesce(monetary, 0) AS monetary,
  r AS recency_score, f AS frequency_score, m AS monetary_score, r::varchar || f::varchar || m::varchar AS segment
FROM (SELECT customer_id FROM dim_customer WHERE is_current) LEFT JOIN scores USING (customer_id)
