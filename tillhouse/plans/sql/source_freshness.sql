WITH newest(table_name, max_loaded_at, warn_days, error_days) AS (
    SELECT 'raw_customers', max(signup_date), 7, 30 FROM raw_customers
    UNION ALL SELECT 'raw_products', max(created_at), 730, 1000 FROM raw_products
    UNION ALL SELECT 'raw_orders', max(order_timestamp), 2, 7 FROM raw_orders
    UNION ALL SELECT 'raw_payments', max(payment_timestamp), 2, 7 FROM raw_payments
), checks AS (
    SELECT *, unnest(['2026-01-03 00:00:00+00', '2026-01-06 00:00:00+00', '2026-01-12 00:00:00+00'])::TIMESTAMPTZ
               AS as_of
    FROM newest
)
SELECT table_name, as_of, max_loaded_at,
       epoch_us(as_of) - epoch_us(max_loaded_at) AS age_microseconds,
       CASE WHEN age_microseconds <= warn_days * 86400000000 THEN 'pass'
            WHEN age_microseconds <= error_days * 86400000000 THEN 'warn'
            ELSE 'error' END AS status
FROM checks
