-- uses: fct_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM fct_orders
), daily AS (
    SELECT order_date, ifnull(sum(net_order_revenue), 0) AS net_revenue
    FROM calendar LEFT JOIN fct_orders USING (order_date) GROUP BY order_date
)
SELECT *,
       sum(net_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS net_7_days,
       sum(net_revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS net_28_days,
       sum(net_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS net_year_to_date,
       lag(net_revenue, 364) OVER (ORDER BY order_date) AS net_364_days_earlier
FROM daily
