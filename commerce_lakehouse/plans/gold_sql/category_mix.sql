WITH sums AS (
  SELECT d.department_id, category_id, category_name, sum(coalesce(gross_amount,0)-coalesce(discount_amount,0)) AS revenue, sum(quantity) AS q, sum(discount_amount) AS d, sum(gross_amount) AS g
  FROM fact_sales LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_category USING (category_key) LEFT JOIN dim_department d USING (department_key) GROUP BY 1, 2, 3)
SELECT department_id, category_id, category_name, revenue,
  revenue::double / nullif(sum(revenue) OVER (PARTITION BY department_id), 0)::double AS share_of_department,
  revenue::double / nullif(q, 0)::double AS avg_selling_price, d::double / nullif(g, 0)::double AS discount_rate
FROM sums
