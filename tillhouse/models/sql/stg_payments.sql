SELECT payment_id,
       order_id,
       lower(trim(payment_method, $white_space)) AS payment_method,
       amount AS payment_amount,
       lower(trim(payment_status, $white_space)) AS payment_status,
       payment_timestamp,
       timezone('UTC', payment_timestamp)::DATE AS payment_date
FROM raw_payments
