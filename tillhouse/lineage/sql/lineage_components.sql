-- uses: observed_edges
WITH RECURSIVE relations AS (
    FROM (SELECT target_relation AS name FROM lineage_events UNION SELECT unnest(source_relations) FROM lineage_events)
    WHERE name IS NOT NULL
), links AS (
    FROM observed_edges UNION SELECT dst, src FROM observed_edges
), lowest(name, label) USING KEY (name) AS (
    SELECT name, name FROM relations
    UNION ALL
    SELECT dst, min(lowest.label)
    FROM lowest JOIN links ON lowest.name = src JOIN recurring.lowest AS held ON held.name = dst
    WHERE lowest.label < held.label
    GROUP BY dst
)
SELECT name AS relation_name, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM lowest
