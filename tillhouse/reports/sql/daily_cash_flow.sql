-- uses: stg_payments
SELECT *, sum(net_cash) OVER (PARTITION BY payment_method ORDER BY payment_date) AS running_balance
FROM (
    SELECT payment_date, payment_method, count(*) AS payments,
           ifnull(sum(payment_amount) FILTER (payment_status = 'success'), 0) AS collected,
           ifnull(sum(payment_amount) FILTER (payment_status = 'refunded'), 0) AS refunded,
           collected - refunded AS net_cash
    FROM stg_payments
    WHERE payment_date IS NOT NULL
    GROUP BY payment_date, payment_method
)
