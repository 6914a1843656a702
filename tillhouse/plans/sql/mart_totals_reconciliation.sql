-- uses: fct_orders, fct_daily_revenue, dim_customers, fct_customer_lifetime_value, fct_product_performance
WITH totals(table_name, gross_total, net_total) AS (
    SELECT 'fct_orders', ifnull(sum(gross_order_amount), 0), ifnull(sum(net_order_revenue), 0) FROM fct_orders
    UNION ALL
    SELECT 'fct_daily_revenue', ifnull(sum(total_gross_revenue), 0), ifnull(sum(total_net_revenue), 0)
    FROM fct_daily_revenue
    UNION ALL
    SELECT 'dim_customers', ifnull(sum(lifetime_gross_spend), 0), ifnull(sum(lifetime_net_spend), 0) FROM dim_customers
    UNION ALL
    SELECT 'fct_customer_lifetime_value', NULL, ifnull(sum(cohort_cumulative_revenue), 0)
    FROM fct_customer_lifetime_value
    UNION ALL
    SELECT 'fct_product_performance', ifnull(sum(total_gross_sales), 0), ifnull(sum(net_sales_amount), 0)
    FROM fct_product_performance
)
SELECT *,
       gross_total - (SELECT gross_total FROM totals WHERE table_name = 'fct_orders') AS gross_gap,
       net_total - (SELECT net_total FROM totals WHERE table_name = 'fct_orders') AS net_gap
FROM totals
