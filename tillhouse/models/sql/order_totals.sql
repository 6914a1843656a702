-- uses: stg_order_items, stg_payments
SELECT order_id,
       count(order_item_id) AS lines,
       sum(quantity) AS units,
       sum(line_total) AS gross,
       sum(payment_amount) FILTER (payment_status = 'success') AS paid,
       sum(payment_amount) FILTER (payment_status = 'refunded') AS refunded
FROM (FROM stg_order_items UNION ALL BY NAME FROM stg_payments)
GROUP BY order_id
