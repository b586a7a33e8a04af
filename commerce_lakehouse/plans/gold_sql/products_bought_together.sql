WITH bought AS (SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_key)),
own AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b, p.n * (SELECT count(DISTINCT order_id) FROM bought)::double / (a.n * b.n) AS lift
FROM pairs p JOIN own a ON a.product_id = product_a JOIN own b ON b.product_id = product_b
