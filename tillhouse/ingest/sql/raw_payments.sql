-- uses: current_records
-- Stands in for the input table of this name in the statements that follow it.
SELECT document ->> 'payment_id' AS payment_id,
       document ->> 'order_id' AS order_id,
       document ->> 'payment_method' AS payment_method,
       try_cast(document ->> 'amount' AS DECIMAL(28, 9)) AS amount,
       document ->> 'payment_status' AS payment_status,
       try_cast(document ->> 'payment_timestamp' AS TIMESTAMPTZ) AS payment_timestamp
FROM current_records
WHERE target_table = 'raw_payments'
