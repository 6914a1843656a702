-- uses: blocked_nodes
WITH RECURSIVE own AS (
    SELECT node_id, ifnull(first(duration_ms ORDER BY started_at DESC, result_id DESC), 0) AS own_ms
    FROM declared_tables
    ANTI JOIN blocked_nodes USING (node_id)
    LEFT JOIN (FROM run_results WHERE status = 'success' AND duration_ms IS NOT NULL) USING (node_id)
    GROUP BY node_id
), walks(node_id, own_ms, finish_ms, critical_parent) AS (
    SELECT node_id, own_ms, own_ms, NULL::TEXT FROM own ANTI JOIN declared_edges USING (node_id)
    UNION
    SELECT own.node_id, own.own_ms, finish_ms + own.own_ms, parent_id
    FROM own JOIN declared_edges USING (node_id) JOIN walks ON walks.node_id = parent_id
)
SELECT DISTINCT ON (node_id) * FROM walks ORDER BY node_id, finish_ms DESC, critical_parent
