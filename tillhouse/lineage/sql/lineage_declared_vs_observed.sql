-- uses: named_parents, sightings
WITH declared AS (
    SELECT parent.relation_name AS source_relation, child.relation_name AS target_relation
    FROM named_parents
    JOIN manifest_nodes AS child USING (node_id)
    JOIN manifest_nodes AS parent ON parent_id = parent.node_id
    WHERE child.resource_type = 'model'
)
SELECT source_relation, target_relation,
       CASE count(event_id) WHEN 0 THEN 'declared_only' WHEN count(*) THEN 'observed_only' ELSE 'both' END AS agreement,
       count(event_id) AS event_count,
       max(event_time) AS last_seen
FROM (FROM declared UNION ALL BY NAME FROM sightings)
WHERE source_relation <> target_relation
GROUP BY source_relation, target_relation
