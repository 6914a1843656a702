-- uses: sightings
SELECT source_relation, target_relation, count(*) AS event_count, min(event_time) AS first_seen,
       max(event_time) AS last_seen, first(run_id ORDER BY event_time DESC, event_id DESC) AS last_run_id
FROM sightings
GROUP BY source_relation, target_relation
