-- uses: winning_updates
SELECT *, 'unchanged' AS action, NULL::TIMESTAMPTZ AS updated_at
FROM raw_orders ANTI JOIN winning_updates USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status, order_timestamp,
       if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted'), updated_at
FROM winning_updates
WHERE NOT is_deleted
