-- uses: table_test_totals
SELECT domain, table_name, reason, row_count, tests_run, tests_failed
FROM (
    VALUES ('finance', 'fct_orders', 'selected'), ('finance', 'fct_daily_revenue', 'selected'),
           ('marketing', 'fct_orders', 'upstream'), ('marketing', 'dim_customers', 'selected'),
           ('marketing', 'fct_customer_lifetime_value', 'selected'),
           ('operations', 'dim_products', 'selected'), ('operations', 'fct_product_performance', 'selected')
) AS stored(domain, table_name, reason)
JOIN table_test_totals USING (table_name)
