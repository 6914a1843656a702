-- uses: blocked_nodes
WITH RECURSIVE walks(node_id, steps) AS (
    SELECT node_id, 0 FROM declared_tables ANTI JOIN declared_edges USING (node_id)
    UNION
    SELECT edge.node_id, steps + 1
    FROM walks JOIN (FROM declared_edges ANTI JOIN blocked_nodes USING (node_id)) AS edge ON walks.node_id = parent_id
)
SELECT node_id, project, count(steps) = 0 AS blocked, max(steps) AS depth
FROM declared_tables LEFT JOIN walks USING (node_id)
GROUP BY node_id, project
