-- uses: sightings
SELECT DISTINCT source_relation AS src, target_relation AS dst FROM sightings WHERE src <> dst
