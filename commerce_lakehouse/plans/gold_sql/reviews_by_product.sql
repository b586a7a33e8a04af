-- Each product's rating by the reviews of the orders that held it.
WITH held AS (
    SELECT DISTINCT CASE WHEN f.order_id LIKE 'LEG-%' THEN substr(f.order_id, 5) ELSE f.order_id END AS digits, p.product_id
    FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
), belongs AS (
    SELECT h.product_id, r.*, count(*) OVER (PARTITION BY r.review_id) AS products
    FROM fact_customer_review r JOIN held h ON CAST(r.order_id AS VARCHAR) = h.digits
)
SELECT product_id, count(*) AS reviews, count(*) FILTER (products = 1) AS single_product_reviews, avg(rating) AS avg_rating,
       avg(sentiment_score) AS avg_score, (count(*) FILTER (sentiment_label = 'NEGATIVE')) / count(*) AS negative_share,
       count(*) FILTER (escalation_required) AS escalations
FROM belongs GROUP BY product_id
