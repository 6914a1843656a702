-- uses: raw_customers, raw_products, raw_orders, raw_order_items, raw_payments
-- uses: source_freshness, build_and_test, mart_totals_reconciliation
WITH widths(table_name, width) AS (
    VALUES ('raw_customers', 6), ('raw_products', 6), ('raw_orders', 4), ('raw_order_items', 5), ('raw_payments', 6),
           ('stg_customers', 6), ('stg_products', 8), ('stg_orders', 5), ('stg_order_items', 6), ('stg_payments', 7),
           ('fct_orders', 12), ('fct_daily_revenue', 8), ('dim_customers', 12), ('fct_customer_lifetime_value', 8),
           ('dim_products', 9), ('fct_product_performance', 11)
), limits(table_name, warn_days, error_days) AS (
    VALUES ('raw_customers', 7, 30), ('raw_products', 730, 1000), ('raw_orders', 2, 7), ('raw_payments', 2, 7)
), judged AS (
    SELECT DISTINCT table_name,
           epoch_us(TIMESTAMPTZ '2026-01-04 00:00:00+00') - epoch_us(max_loaded_at) AS age,
           CASE WHEN age <= warn_days * 86400000000 THEN 'pass'
                WHEN age <= error_days * 86400000000 THEN 'warn'
                ELSE 'error' END AS freshness_status
    FROM source_freshness JOIN limits USING (table_name)
), outcomes AS (
    SELECT *, build_status = 'source' OR (has_run AND build_status = 'built') AS is_present
    FROM (SELECT *, NOT EXISTS (FROM judged WHERE freshness_status = 'error') AS has_run FROM build_and_test)
)
SELECT table_name,
       CASE table_name[:3] WHEN 'raw' THEN 'raw' WHEN 'stg' THEN 'staging' ELSE 'marts' END AS layer,
       if(is_present, build_status, 'skipped') AS build_status,
       if(is_present, row_count, NULL) AS row_count,
       if(is_present, width, NULL) AS column_count,
       if(has_run, tests_run, 0) AS tests_run,
       if(has_run, tests_failed, 0) AS tests_failed,
       freshness_status,
       if(is_present, net_total, NULL) AS net_total
FROM outcomes
JOIN widths USING (table_name)
LEFT JOIN judged USING (table_name)
LEFT JOIN mart_totals_reconciliation USING (table_name)
