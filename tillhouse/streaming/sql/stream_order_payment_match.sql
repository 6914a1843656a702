-- uses: stg_orders, stg_payments
SELECT stg_orders.order_id, order_timestamp, payment_id, payment_timestamp, payment_amount AS amount
FROM stg_orders
LEFT JOIN (FROM stg_payments WHERE payment_status = 'success') AS paid
    ON stg_orders.order_id = paid.order_id
   AND epoch_us(payment_timestamp) - epoch_us(order_timestamp) BETWEEN -2 * 3600000000 AND 24 * 3600000000
WHERE order_status IN ('completed', 'shipped') AND order_timestamp IS NOT NULL
