SELECT DISTINCT *
FROM (SELECT node_id, project, resource_type, test_kind, test_column, unnest(depends_on) AS parent_id
      FROM manifest_nodes)
WHERE parent_id IS NOT NULL
