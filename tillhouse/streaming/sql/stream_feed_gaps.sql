SELECT table_name, lag(moment) OVER (PARTITION BY table_name ORDER BY moment) AS gap_start, moment AS gap_end,
       epoch_us(gap_end) - epoch_us(gap_start) AS gap_microseconds
FROM (
    SELECT 'raw_orders', order_timestamp FROM raw_orders
    UNION SELECT 'raw_payments', payment_timestamp FROM raw_payments
) AS feeds(table_name, moment)
QUALIFY gap_microseconds > 6 * 3600000000
