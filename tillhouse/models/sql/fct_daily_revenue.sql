-- uses: fct_orders
-- Whole thousandths of the quotient are enough to round it to cents exactly.
SELECT order_date,
       count(*) AS total_orders,
       count(*) FILTER (order_status IN ('completed', 'shipped')) AS completed_orders,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (order_status = 'returned') AS returned_orders,
       sum(gross_order_amount) AS total_gross_revenue,
       sum(net_order_revenue) AS total_net_revenue,
       round((trunc(total_net_revenue * 1000)::BIGINT // nullif(completed_orders, 0)) * 0.001, 2)::DECIMAL(38, 2)
           AS average_order_value
FROM fct_orders
GROUP BY order_date
