-- uses: fct_orders
WITH members AS (
    SELECT customer_id, timezone('UTC', min(signup_date))::DATE AS since,
           strftime(since, '%Y-%m') AS signup_cohort_month
    FROM raw_customers GROUP BY customer_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY signup_cohort_month) AS cohort_customers FROM members
), monthly AS (
    SELECT signup_cohort_month, date_diff('month', since, order_date)::INT AS month_number, cohort_customers,
           count(DISTINCT customer_id) AS active_buyers, sum(net_order_revenue) AS net_revenue
    FROM sized JOIN fct_orders USING (customer_id)
    WHERE month_number >= 0
    GROUP BY ALL
)
SELECT *, sum(net_revenue) OVER (PARTITION BY signup_cohort_month ORDER BY month_number) AS cumulative_revenue,
       round((trunc(cumulative_revenue * 1000)::BIGINT // cohort_customers) * 0.001, 2)::DECIMAL(38, 2)
           AS value_per_customer
FROM monthly
