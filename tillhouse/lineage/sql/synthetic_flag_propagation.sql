-- uses: ancestors
WITH documented AS (
    SELECT node_id, lower(item.name) AS column_name, bool_or(item.is_synthetic IS TRUE) AS is_flagged
    FROM (SELECT node_id, unnest(doc_columns) AS item FROM declared_tables)
    GROUP BY ALL
)
SELECT DISTINCT ON (heir.node_id, heir.column_name) heir.node_id, heir.column_name, ancestor_id AS origin_id, hops
FROM documented AS heir
JOIN ancestors USING (node_id)
JOIN documented AS origin ON origin.node_id = ancestor_id AND origin.column_name = heir.column_name
WHERE origin.is_flagged AND NOT heir.is_flagged
ORDER BY heir.node_id, heir.column_name, hops, ancestor_id
