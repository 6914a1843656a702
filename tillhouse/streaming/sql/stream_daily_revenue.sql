-- uses: fct_daily_revenue
SELECT order_date, total_orders, completed_orders, total_gross_revenue, total_net_revenue FROM fct_daily_revenue
