WITH headers AS (
    FROM (SELECT DISTINCT * FROM raw_orders WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), lines AS (
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_item_id) = 1
), payments AS (
    FROM (SELECT DISTINCT * FROM raw_payments WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
), sold AS (
    SELECT order_id, sum(quantity * unit_price) AS gross FROM lines GROUP BY order_id
), refunds AS (
    SELECT order_id, sum(amount) AS refunded
    FROM payments WHERE lower(trim(payment_status, $white_space)) = 'refunded' GROUP BY order_id
)
SELECT timezone('UTC', order_timestamp)::DATE AS order_date,
       count(*) AS total_orders,
       sum(ifnull(gross, 0)) AS total_gross_revenue,
       sum(if(lower(trim(order_status, $white_space)) IN ('completed', 'shipped'),
              ifnull(gross, 0) - ifnull(refunded, 0), 0)) AS total_net_revenue
FROM headers LEFT JOIN sold USING (order_id) LEFT JOIN refunds USING (order_id)
GROUP BY order_date
