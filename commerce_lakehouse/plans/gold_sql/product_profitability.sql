WITH lines AS (
  SELECT brand, product_id, quantity, coalesce(gross_amount,0)-coalesce(discount_amount,0) AS revenue, coalesce(quantity * f.unit_cost, 0) AS cost FROM fact_sales f LEFT JOIN dim_product p USING (product_key)),
products AS (SELECT brand, product_id, sum(quantity) AS quantity, sum(revenue) AS revenue, sum(revenue) - sum(cost) AS margin FROM lines GROUP BY 1, 2)
SELECT 'product' AS level, *, rank() OVER (PARTITION BY brand ORDER BY revenue DESC) AS rank_in_brand FROM products
UNION ALL SELECT 'brand', brand, NULL, sum(quantity), sum(revenue), sum(margin), NULL FROM products GROUP BY brand
