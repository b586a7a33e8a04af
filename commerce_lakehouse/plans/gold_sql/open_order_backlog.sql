-- Products ordered by the end of 2024 and not fully shipped by then.
WITH ordered AS (
    SELECT o.order_id, o.product_id, sum(coalesce(f.quantity, 0)) AS ordered_qty,
           min(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d'))::DATE AS waiting_since
    FROM fact_sales f
    JOIN silver_orders o ON f.order_id = o.order_id AND f.order_line_nk = o.order_line_id
    LEFT JOIN silver_order_status s ON o.order_id = s.order_id AND o.order_line_id = s.order_line_id
    WHERE f.order_date_key <= 20241231 AND o.product_id IS NOT NULL AND s.order_status IS DISTINCT FROM 'CANCELLED'
    GROUP BY ALL
), shipped AS (
    SELECT order_id, product_id, sum(coalesce(shipped_qty, 0)) AS shipped_qty
    FROM silver_shipments WHERE shipment_date IS NULL OR shipment_date <= DATE '2024-12-31' GROUP BY ALL
)
SELECT order_id, product_id, ordered_qty, coalesce(shipped_qty, 0) AS shipped_qty, ordered_qty - coalesce(shipped_qty, 0) AS open_qty,
       waiting_since, date_diff('day', waiting_since, DATE '2024-12-31') AS days_waiting
FROM ordered LEFT JOIN shipped USING (order_id, product_id)
WHERE ordered_qty > coalesce(shipped_qty, 0)
