-- uses: dim_customers
WITH cohorts AS (
    SELECT strftime(timezone('UTC', signup_date), '%Y-%m') AS signup_cohort_month,
           country,
           count(*) AS cohort_total_customers,
           count(*) FILTER (customer_tier <> 'Prospect') AS cohort_active_buyers_count,
           count(*) FILTER (lifetime_net_spend >= 500) AS cohort_vip_count,
           sum(lifetime_net_spend) AS cohort_cumulative_revenue,
           trunc(cohort_cumulative_revenue * 1000)::BIGINT AS thousandths
    FROM dim_customers
    GROUP BY signup_cohort_month, country
)
SELECT * EXCLUDE (thousandths),
       round((thousandths // cohort_total_customers) * 0.001, 2)::DECIMAL(38, 2) AS average_clv_per_registered_user,
       round((thousandths // nullif(cohort_active_buyers_count, 0)) * 0.001, 2)::DECIMAL(38, 2)
           AS average_clv_per_active_buyer
FROM cohorts
