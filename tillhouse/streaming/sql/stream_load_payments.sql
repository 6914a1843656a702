-- uses: good_records
SELECT document ->> 'payment_id' AS payment_id,
       document ->> 'order_id' AS order_id,
       document ->> 'payment_method' AS payment_method,
       try_cast(document ->> 'amount' AS DECIMAL(28, 9)) AS amount,
       document ->> 'payment_status' AS payment_status,
       try_cast(document ->> 'payment_timestamp' AS TIMESTAMPTZ) AS payment_timestamp,
       load_id,
       record_id
FROM good_records
WHERE target_table = 'raw_payments'
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY load_id DESC, record_id DESC) = 1
