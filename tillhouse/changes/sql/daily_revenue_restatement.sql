-- uses: fct_orders, fct_orders_incremental
SELECT order_date,
       count(*) FILTER (NOT is_after) AS orders_before,
       count(*) FILTER (is_after) AS orders_after,
       sum(if(is_after, 0, net_order_revenue)) AS net_before,
       sum(if(is_after, net_order_revenue, 0)) AS net_after,
       net_after - net_before AS net_change
FROM (SELECT *, false AS is_after FROM fct_orders UNION ALL SELECT *, true FROM fct_orders_incremental)
GROUP BY order_date
HAVING orders_before <> orders_after OR net_change <> 0
