-- Sales lines and returns per product, then per category; lines without a product form NULL groups.
WITH lines AS (
    SELECT c.category_id, p.product_id, s.return_flag,
           coalesce(f.gross_amount, 0) - coalesce(f.discount_amount, 0) AS revenue
    FROM fact_sales f
    LEFT JOIN silver_order_status s ON f.order_id = s.order_id AND f.order_line_nk = s.order_line_id
    LEFT JOIN dim_product p ON f.product_key = p.product_key
    LEFT JOIN dim_category c ON p.category_key = c.category_key
), placed AS (
    SELECT 'product' AS level, * FROM lines
    UNION ALL SELECT 'category', category_id, NULL, return_flag, revenue FROM lines
)
SELECT level, category_id, product_id, count(*) AS lines, count(return_flag) AS known_lines,
       count(*) FILTER (return_flag) AS returned_lines,
       count(*) FILTER (return_flag) / nullif(count(return_flag), 0) AS return_rate,
       coalesce(sum(revenue) FILTER (return_flag), 0) AS returned_revenue
FROM placed GROUP BY level, category_id, product_id
