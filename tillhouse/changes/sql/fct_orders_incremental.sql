-- uses: orders_upsert, order_totals
SELECT order_id, customer_id, order_status, timezone('UTC', order_timestamp)::DATE AS order_date, order_timestamp,
       ifnull(lines, 0) AS total_items_count,
       ifnull(units, 0)::BIGINT AS total_units_count,
       ifnull(gross, 0) AS gross_order_amount,
       ifnull(paid, 0) AS total_paid_amount,
       ifnull(refunded, 0) AS total_refunded_amount,
       if(order_status IN ('completed', 'shipped'), gross_order_amount - total_refunded_amount, 0) AS net_order_revenue,
       total_paid_amount > 0 AS is_paid
FROM (SELECT * REPLACE (lower(trim(order_status, $white_space)) AS order_status) FROM orders_upsert)
LEFT JOIN order_totals USING (order_id)
