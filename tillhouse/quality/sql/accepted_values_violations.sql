-- uses: stg_orders, stg_payments
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, order_status AS found_value, count(*) AS n_records
FROM stg_orders WHERE order_status NOT IN ('completed', 'shipped', 'cancelled', 'returned') GROUP BY order_status
UNION ALL
SELECT 'stg_payments', 'payment_status', payment_status, count(*)
FROM stg_payments WHERE payment_status NOT IN ('success', 'refunded') GROUP BY payment_status
