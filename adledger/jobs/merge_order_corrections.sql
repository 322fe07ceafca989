WITH batch AS (
    SELECT * EXCLUDE (line_id) FROM exported_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) = 1
)
SELECT *, 'replaced' AS action FROM batch SEMI JOIN crm_orders_data USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN crm_orders_data USING (order_id)
UNION ALL
SELECT * EXCLUDE (received_at), 'kept' FROM crm_orders_data ANTI JOIN batch USING (order_id)
