-- uses: catalog_sync_full, latest_results
SELECT entry_id, if(action = 'deleted', 'kept', action) AS action, entry_type, description, materialized, tags,
       status AS last_status, started_at AS last_run_at
FROM catalog_sync_full LEFT JOIN latest_results ON entry_id = node_id AND catalog_sync_full.action <> 'deleted'
