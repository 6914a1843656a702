-- uses: declared_tables
WITH stored AS (
    FROM declared_tables JOIN warehouse_tables USING (relation_name)
), documented AS (
    SELECT DISTINCT node_id, lower(item.name) AS column_name, relation_name
    FROM (SELECT *, unnest(doc_columns) AS item FROM stored) WHERE item.name IS NOT NULL
), physical AS (
    SELECT node_id, lower(item.name) AS column_name, relation_name, min(item.data_type) AS data_type
    FROM (SELECT *, unnest(physical_columns) AS item FROM stored) WHERE item.name IS NOT NULL GROUP BY ALL
)
SELECT *, 'missing_in_warehouse' AS drift FROM documented ANTI JOIN physical USING (node_id, column_name)
UNION ALL BY NAME
SELECT *, 'undocumented' AS drift FROM physical ANTI JOIN documented USING (node_id, column_name)
