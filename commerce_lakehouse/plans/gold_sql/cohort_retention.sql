-- Per month of first purchase, how many customers bought in each month from then on.
WITH bought AS (
    SELECT DISTINCT c.customer_id, date_trunc('month', strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d'))::DATE AS month
    FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
), placed AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM bought
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(*) AS customers,
       max(cohort_size) AS cohort_size, count(*) / max(cohort_size) AS retention
FROM placed JOIN sizes USING (cohort_month) GROUP BY ALL
