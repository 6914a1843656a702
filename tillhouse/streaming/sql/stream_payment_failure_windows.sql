-- uses: stg_payments
SELECT time_bucket(INTERVAL 30 MINUTE, payment_timestamp - earlier) AS window_start,
       payment_method,
       count(*) AS attempts,
       count(*) FILTER (payment_status = 'failed') AS failed_attempts,
       failed_attempts / attempts AS failure_rate
FROM (SELECT *, unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS earlier FROM stg_payments)
WHERE payment_status IN ('success', 'failed') AND payment_timestamp IS NOT NULL
GROUP BY window_start, payment_method
HAVING failed_attempts > 0
