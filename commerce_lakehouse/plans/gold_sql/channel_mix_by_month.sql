SELECT date_trunc('month', strptime(lpad(order_date_key::varchar, 8, '0'), '%Y%m%d')::date)::date AS month, channel_code, sum(coalesce(gross_amount,0)-coalesce(discount_amount,0)) AS revenue,
  sum(coalesce(gross_amount,0)-coalesce(discount_amount,0))::double / nullif(sum(sum(coalesce(gross_amount,0)-coalesce(discount_amount,0))) OVER (PARTITION BY date_trunc('month', strptime(lpad(order_date_key::varchar, 8, '0'), '%Y%m%d')::date)), 0)::double AS share_of_month
FROM fact_sales LEFT JOIN dim_channel USING (channel_key) GROUP BY date_trunc('month', strptime(lpad(order_date_key::varchar, 8, '0'), '%Y%m%d')::date), channel_code
