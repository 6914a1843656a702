-- uses: declared_edges
-- Breadth first. A node on a cycle is among its own ancestors.
WITH RECURSIVE found(node_id, ancestor_id, hops) USING KEY (node_id, ancestor_id) AS (
    SELECT node_id, parent_id, 1 FROM declared_edges
    UNION ALL
    SELECT DISTINCT found.node_id, parent_id, hops + 1
    FROM found JOIN declared_edges ON ancestor_id = declared_edges.node_id
    WHERE NOT EXISTS (FROM recurring.found AS seen WHERE seen.node_id = found.node_id AND seen.ancestor_id = parent_id)
)
FROM found
