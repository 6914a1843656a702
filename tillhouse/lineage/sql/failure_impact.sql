-- uses: ancestors, latest_results
WITH suspects(ancestor_id) AS (
    SELECT node_id FROM latest_results WHERE status = 'error'
    UNION
    SELECT parent_id FROM named_parents JOIN latest_results USING (node_id)
    WHERE resource_type = 'test' AND status IN ('fail', 'error')
), with_self AS (
    FROM ancestors WHERE node_id <> ancestor_id UNION ALL SELECT node_id, node_id, 0 FROM declared_tables
)
SELECT node_id, count(*) AS cause_count, first(ancestor_id ORDER BY hops, ancestor_id) AS nearest_cause,
       min(hops) AS hops
FROM with_self JOIN suspects USING (ancestor_id)
GROUP BY node_id
