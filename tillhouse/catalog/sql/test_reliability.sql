WITH judged AS (
    SELECT DISTINCT run_results.*, status <> 'pass' AS is_bad
    FROM run_results JOIN manifest_nodes USING (node_id)
    WHERE resource_type = 'test' AND status IN ('pass', 'warn', 'fail')
), sequenced AS (
    SELECT *, is_bad <> lag(is_bad) OVER backwards AS is_flip, bool_and(is_bad) OVER backwards AS in_streak
    FROM judged
    WINDOW backwards AS (PARTITION BY node_id ORDER BY started_at DESC, result_id DESC)
)
SELECT node_id,
       count(*) AS executions,
       count(*) FILTER (is_bad) AS bad_executions,
       count(*) FILTER (is_flip) AS flips,
       count(*) FILTER (in_streak) AS current_bad_streak,
       min(started_at) FILTER (in_streak) AS bad_since,
       max(failures) AS max_failures
FROM sequenced
GROUP BY node_id
