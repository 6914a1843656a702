-- uses: current_records
-- Stands in for the input table of this name in the statements that follow it.
SELECT document ->> 'customer_id' AS customer_id,
       document ->> 'first_name' AS first_name,
       document ->> 'last_name' AS last_name,
       document ->> 'email' AS email,
       document ->> 'country' AS country,
       try_cast(document ->> 'signup_date' AS TIMESTAMPTZ) AS signup_date
FROM current_records
WHERE target_table = 'raw_customers'
