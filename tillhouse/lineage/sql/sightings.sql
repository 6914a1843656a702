SELECT DISTINCT *
FROM (SELECT unnest(source_relations) AS source_relation, * EXCLUDE (source_relations) FROM lineage_events)
WHERE source_relation IS NOT NULL AND target_relation IS NOT NULL
