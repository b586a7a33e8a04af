SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_id AS product_nk, sku, product_name, brand, category_key, supplier_key,
  unit_cost::decimal(18,2) AS unit_cost, unit_price::decimal(18,2) AS unit_price, is_active, NULL AS product_description, NULL AS product_weight, NULL AS product_color, NULL AS product_size
FROM silver_products LEFT JOIN dim_category USING (category_id) LEFT JOIN dim_supplier USING (supplier_id)
