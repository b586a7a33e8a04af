WITH sales AS (SELECT product_key, sum(coalesce(gross_amount,0)-coalesce(discount_amount,0)) AS revenue, sum(coalesce(quantity * unit_cost, 0)) AS cogs FROM fact_sales GROUP BY 1),
stock AS (SELECT product_key, arg_max_null(inventory_value, snapshot_date_key) AS value FROM fact_inventory WHERE product_key IS NOT NULL GROUP BY 1)
SELECT supplier_id, supplier_name, count(*) AS products, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs,
  coalesce(sum(revenue), 0) - coalesce(sum(cogs), 0) AS margin, sum(value)::double / (SELECT sum(value) FROM stock)::double AS stock_share
FROM dim_product LEFT JOIN dim_supplier USING (supplier_key) LEFT JOIN sales USING (product_key) LEFT JOIN stock USING (product_key) GROUP BY 1, 2
