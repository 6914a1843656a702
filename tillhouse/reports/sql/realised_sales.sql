-- uses: stg_orders, stg_order_items
SELECT *, strftime(order_date, '%Y-%m') AS order_month
FROM stg_order_items JOIN stg_orders USING (order_id)
WHERE order_status IN ('completed', 'shipped')
