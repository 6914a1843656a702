-- uses: fct_orders
SELECT customer_id,
       count(*) AS lifetime_orders_count,
       sum(net_order_revenue) AS lifetime_net_spend,
       max(order_date) AS most_recent_order_date,
       if(lifetime_net_spend >= 500, 'VIP', if(lifetime_net_spend >= 150, 'Regular', 'Occasional')) AS customer_tier
FROM fct_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
