-- uses: stg_customers
SELECT email, customer_id,
       first_value(customer_id) OVER (PARTITION BY email ORDER BY since NULLS LAST, customer_id)
           AS primary_customer_id,
       count(*) OVER (PARTITION BY email) AS account_count
FROM (SELECT email, customer_id, min(signup_date) AS since FROM stg_customers WHERE email <> '' GROUP BY ALL)
QUALIFY account_count > 1
