-- uses: ancestors
SELECT DISTINCT node_id FROM ancestors WHERE ancestor_id IN (SELECT node_id FROM ancestors WHERE node_id = ancestor_id)
