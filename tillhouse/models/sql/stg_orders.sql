SELECT * REPLACE (lower(trim(order_status, $white_space)) AS order_status),
       timezone('UTC', order_timestamp)::DATE AS order_date
FROM raw_orders
