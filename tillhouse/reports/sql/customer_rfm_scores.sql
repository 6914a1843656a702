-- uses: fct_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count, sum(net_order_revenue) AS net_spend
    FROM fct_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
