SELECT DISTINCT ON (node_id) * FROM run_results ORDER BY node_id, started_at DESC, result_id DESC
