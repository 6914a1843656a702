-- uses: stg_customers, stg_products, stg_orders, stg_order_items, stg_payments, fct_orders, fct_daily_revenue
-- uses: dim_customers, fct_customer_lifetime_value, dim_products, fct_product_performance
-- Each tested column with all its values and the kinds of test on it.
SELECT table_name, column_name, ifnull(found, []) AS found, kinds
FROM (
    SELECT 'raw_customers', 'customer_id', list(customer_id), ['unique', 'not_null'] FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', list(product_id), ['unique', 'not_null'] FROM raw_products
    UNION ALL SELECT 'raw_orders', 'order_id', list(order_id), ['unique', 'not_null'] FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_item_id', list(order_item_id), ['unique', 'not_null']
              FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'payment_id', list(payment_id), ['unique', 'not_null'] FROM raw_payments
    UNION ALL SELECT 'stg_customers', 'customer_id', list(customer_id), ['unique', 'not_null'] FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_id', list(product_id), ['unique', 'not_null'] FROM stg_products
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id), ['unique', 'not_null'] FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', list(order_item_id), ['unique', 'not_null']
              FROM stg_order_items
    UNION ALL SELECT 'stg_payments', 'payment_id', list(payment_id), ['unique', 'not_null'] FROM stg_payments
    UNION ALL SELECT 'fct_orders', 'order_id', list(order_id), ['unique', 'not_null'] FROM fct_orders
    UNION ALL SELECT 'fct_orders', 'customer_id', list(customer_id), ['not_null'] FROM fct_orders
    UNION ALL SELECT 'fct_daily_revenue', 'order_date', list(order_date::TEXT), ['unique', 'not_null']
              FROM fct_daily_revenue
    UNION ALL SELECT 'dim_customers', 'customer_id', list(customer_id), ['unique', 'not_null'] FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_tier', list(customer_tier), ['accepted_values'] FROM dim_customers
    UNION ALL SELECT 'fct_customer_lifetime_value', 'signup_cohort_month', list(signup_cohort_month), ['not_null']
              FROM fct_customer_lifetime_value
    UNION ALL SELECT 'fct_customer_lifetime_value', 'country', list(country), ['not_null']
              FROM fct_customer_lifetime_value
    UNION ALL SELECT 'dim_products', 'product_id', list(product_id), ['unique', 'not_null'] FROM dim_products
    UNION ALL SELECT 'dim_products', 'margin_tier', list(margin_tier), ['accepted_values'] FROM dim_products
    UNION ALL SELECT 'fct_product_performance', 'product_id', list(product_id), ['unique', 'not_null']
              FROM fct_product_performance
) AS tested(table_name, column_name, found, kinds)
