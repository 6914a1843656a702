WITH observed AS (
    SELECT node_id AS entry_id, resource_type AS entry_type, description, materialized,
           list_sort(list_distinct(ifnull(tags, []))) AS tags
    FROM manifest_nodes
), stored AS (
    SELECT * REPLACE (list_sort(list_distinct(ifnull(tags, []))) AS tags) FROM catalog_entries
), unchanged AS (
    SELECT entry_id, true AS is_same FROM (FROM observed INTERSECT SELECT * EXCLUDE (imported_at) FROM stored)
)
SELECT entry_id, if(is_same, 'unchanged', if(stored.entry_id IS NULL, 'inserted', 'updated')) AS action,
       observed.* EXCLUDE (entry_id), if(is_same, imported_at, TIMESTAMPTZ '2026-01-04 00:00:00+00') AS imported_at
FROM observed LEFT JOIN stored USING (entry_id) LEFT JOIN unchanged USING (entry_id)
UNION ALL BY NAME
SELECT *, 'deleted' AS action FROM stored ANTI JOIN observed USING (entry_id)
