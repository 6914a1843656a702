-- uses: ancestors
SELECT ancestors.node_id, ancestor_id AS upstream_id, resource_type AS upstream_type, hops
FROM ancestors JOIN manifest_nodes ON ancestor_id = manifest_nodes.node_id
WHERE ancestors.node_id <> ancestor_id
