-- uses: fct_orders
WITH standings AS (
    SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS order_month,
           sum(net_order_revenue) OVER (PARTITION BY customer_id ORDER BY order_month) AS net_spend_to_date,
           if(net_spend_to_date >= 500, 'VIP', if(net_spend_to_date >= 150, 'Regular', 'Occasional')) AS to_tier
    FROM fct_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, order_month,
       lag(to_tier, 1, 'Prospect') OVER (PARTITION BY customer_id ORDER BY order_month) AS from_tier,
       to_tier, net_spend_to_date
FROM standings
QUALIFY from_tier <> to_tier
