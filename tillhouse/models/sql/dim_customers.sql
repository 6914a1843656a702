-- uses: stg_customers, fct_orders
SELECT stg_customers.*, history.*,
       CASE WHEN lifetime_orders_count = 0 THEN 'Prospect'
            WHEN lifetime_net_spend < 150 THEN 'Occasional'
            WHEN lifetime_net_spend < 500 THEN 'Regular'
            ELSE 'VIP' END AS customer_tier
FROM stg_customers, LATERAL (
    SELECT min(order_date) AS first_order_date,
           max(order_date) AS most_recent_order_date,
           count(*) AS lifetime_orders_count,
           ifnull(sum(gross_order_amount), 0) AS lifetime_gross_spend,
           ifnull(sum(net_order_revenue), 0) AS lifetime_net_spend
    FROM fct_orders
    WHERE fct_orders.customer_id = stg_customers.customer_id
) AS history
