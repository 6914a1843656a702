-- uses: declared_tables, named_parents
SELECT node_id, 'unknown_dependency' AS problem, parent_id AS detail
FROM named_parents WHERE parent_id NOT IN (SELECT node_id FROM manifest_nodes)
UNION
SELECT node_id, 'test_without_subject', ''
FROM manifest_nodes ANTI JOIN named_parents USING (node_id) WHERE resource_type = 'test'
UNION
SELECT node_id, 'no_relation', '' FROM declared_tables WHERE relation_name IS NULL
UNION
SELECT node_id, 'shared_relation', relation_name
FROM declared_tables QUALIFY count(relation_name) OVER (PARTITION BY relation_name) > 1
UNION
SELECT node_id, 'untyped_columns', relation_name
FROM declared_tables ANTI JOIN warehouse_tables USING (relation_name) WHERE relation_name IS NOT NULL
UNION
SELECT node_id, 'unknown_node', '' FROM run_results ANTI JOIN manifest_nodes USING (node_id)
