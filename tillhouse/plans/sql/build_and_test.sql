-- uses: table_test_totals
WITH RECURSIVE edges(child, parent) AS (
    SELECT table_name, 'raw_' || table_name[5:] FROM table_test_totals WHERE table_name LIKE 'stg%'
    UNION ALL
    VALUES ('fct_orders', 'stg_orders'), ('fct_orders', 'stg_order_items'), ('fct_orders', 'stg_payments'),
           ('fct_daily_revenue', 'fct_orders'),
           ('dim_customers', 'stg_customers'), ('dim_customers', 'fct_orders'),
           ('fct_customer_lifetime_value', 'dim_customers'),
           ('dim_products', 'stg_products'),
           ('fct_product_performance', 'dim_products'), ('fct_product_performance', 'stg_order_items'),
           ('fct_product_performance', 'stg_orders')
), upstream(child, parent) AS (
    FROM edges UNION SELECT upstream.child, edges.parent FROM upstream JOIN edges ON upstream.parent = edges.child
), failing AS (
    SELECT child, parent FROM upstream JOIN table_test_totals ON parent = table_name WHERE tests_failed > 0
), blocked AS (
    SELECT child AS table_name, min(parent) AS blocked_by
    FROM failing WHERE parent NOT IN (SELECT child FROM failing) GROUP BY child
)
SELECT table_name,
       if(table_name LIKE 'raw%', 'source', if(blocked_by IS NULL, 'built', 'skipped')) AS build_status,
       if(blocked_by IS NULL, row_count, NULL) AS row_count,
       if(blocked_by IS NULL, tests_run, 0) AS tests_run,
       if(blocked_by IS NULL, tests_failed, 0) AS tests_failed,
       if(blocked_by IS NULL, failures, 0) AS failures,
       blocked_by
FROM table_test_totals LEFT JOIN blocked USING (table_name)
