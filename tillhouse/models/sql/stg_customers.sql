SELECT customer_id,
       trim(first_name, $white_space) AS first_name,
       trim(last_name, $white_space) AS last_name,
       lower(trim(email, $white_space)) AS email,
       upper(trim(country, $white_space)) AS country,
       signup_date
FROM raw_customers
