-- Silver inventory: validated snapshots kept as text, latest row per product and day.
WITH t AS (
    SELECT nullif(trim(snapshot_date), '') AS snapshot_date, nullif(trim(product_id), '') AS product_id,
           nullif(trim(on_hand_qty), '') AS on_hand_qty, nullif(trim(reserved_qty), '') AS reserved_qty,
           nullif(trim(available_qty), '') AS available_qty, nullif(trim(unit_cost), '') AS unit_cost,
           nullif(trim(inventory_value), '') AS inventory_value, nullif(trim(source_system), '') AS source_system,
           load_time
    FROM inventory_feed
), valid AS (
    SELECT * FROM t
    WHERE coalesce(regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL, FALSE)
      AND product_id IS NOT NULL
      AND (on_hand_qty IS NULL OR regexp_full_match(on_hand_qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (reserved_qty IS NULL OR regexp_full_match(reserved_qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (available_qty IS NULL OR regexp_full_match(available_qty, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (unit_cost IS NULL OR regexp_full_match(unit_cost, '[+-]?[0-9]+([.][0-9]+)?'))
      AND (inventory_value IS NULL OR regexp_full_match(inventory_value, '[+-]?[0-9]+([.][0-9]+)?'))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date, product_id
        ORDER BY load_time DESC, snapshot_date DESC NULLS LAST, product_id DESC NULLS LAST,
                 on_hand_qty DESC NULLS LAST, reserved_qty DESC NULLS LAST, available_qty DESC NULLS LAST,
                 unit_cost DESC NULLS LAST, inventory_value DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM valid
)
SELECT snapshot_date, product_id, on_hand_qty, reserved_qty, available_qty, unit_cost, inventory_value, source_system,
       TIMESTAMP '2026-06-01 00:00:00' AS created_timestamp, TIMESTAMP '2026-06-01 00:00:00' AS updated_timestamp
FROM ranked WHERE rn = 1
