-- uses: stg_payments
WITH charges AS (
    SELECT order_id, payment_method, payment_amount AS amount, payment_id, min(payment_timestamp) AS payment_timestamp
    FROM stg_payments
    WHERE payment_status = 'success' AND COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
       epoch_us(payment_timestamp) - epoch_us(lag(payment_timestamp) OVER alike) AS gap_microseconds
FROM charges
WINDOW alike AS (PARTITION BY order_id, payment_method, amount ORDER BY payment_timestamp, payment_id)
QUALIFY gap_microseconds <= 600000000
