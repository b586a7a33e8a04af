SELECT row_number() OVER (ORDER BY snapshot_date, product_id) AS inventory_key, strftime(snapshot_date::date, '%Y%m%d')::bigint AS snapshot_date_key, product_key,
  on_hand_qty::decimal(18,2) AS on_hand_qty, reserved_qty::decimal(18,2) AS reserved_qty, available_qty::decimal(18,2) AS available_qty,
  i.unit_cost::decimal(18,2) AS unit_cost, inventory_value::decimal(18,2) AS inventory_value
FROM silver_inventory i LEFT JOIN dim_product p USING (product_id)
