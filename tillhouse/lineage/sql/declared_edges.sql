-- uses: declared_tables, named_parents
SELECT parent_id, node_id
FROM named_parents
WHERE resource_type IN ('source', 'model') AND parent_id IN (SELECT node_id FROM declared_tables)
