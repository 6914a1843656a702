WITH builds AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY started_at DESC, result_id DESC) = 1 AS is_latest
    FROM (SELECT DISTINCT * FROM run_results) JOIN manifest_nodes USING (node_id)
    WHERE resource_type = 'model' AND status = 'success' AND duration_ms IS NOT NULL
)
SELECT node_id,
       max(run_id) FILTER (is_latest) AS latest_run_id,
       max(duration_ms) FILTER (is_latest) AS latest_ms,
       count(*) - 1 AS earlier_builds,
       median(duration_ms) FILTER (NOT is_latest) AS usual_ms,
       latest_ms / usual_ms AS slowdown
FROM builds
GROUP BY node_id
HAVING earlier_builds >= 3 AND usual_ms > 0 AND latest_ms >= 2 * usual_ms
