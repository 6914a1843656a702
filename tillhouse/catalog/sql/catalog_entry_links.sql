-- uses: declared_tables, named_parents
SELECT child.node_id AS from_entry, if(child.resource_type = 'test', 'tests', 'depends_on') AS link_type,
       parent.node_id AS to_entry, child.project <> parent.project AS cross_project
FROM named_parents AS child JOIN manifest_nodes AS parent ON child.parent_id = parent.node_id
WHERE child.resource_type IN ('model', 'test')
UNION ALL
SELECT node_id, 'physical', relation_name, false FROM declared_tables JOIN warehouse_tables USING (relation_name)
