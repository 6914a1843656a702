-- uses: winning_updates
SELECT timezone('UTC', order_timestamp)::DATE AS order_date,
       lower(trim(order_status, $white_space)) AS order_status,
       count(*) AS order_count,
       max(updated_at) AS last_updated_at
FROM winning_updates
WHERE NOT is_deleted
GROUP BY ALL
