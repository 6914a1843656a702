-- uses: declared_tables, named_parents, latest_results
WITH tests AS (
    SELECT parent_id, status AS outcome
    FROM named_parents LEFT JOIN latest_results USING (node_id) WHERE resource_type = 'test'
), entries AS (
    SELECT *, epoch_us(started_at) - epoch_us(max_loaded_at) AS age
    FROM declared_tables LEFT JOIN latest_results USING (node_id) LEFT JOIN warehouse_tables USING (relation_name)
)
SELECT node_id AS entry_id, resource_type AS entry_type, relation_name, row_count, size_bytes,
       if(table_type IS NULL, NULL, ifnull(list_count(physical_columns), 0))::INT AS column_count,
       status AS last_status,
       (SELECT count(*) FROM tests WHERE parent_id = node_id) AS tests_declared,
       (SELECT count(*) FROM tests WHERE parent_id = node_id AND outcome = 'pass') AS tests_passed,
       (SELECT count(*) FROM tests WHERE parent_id = node_id AND outcome = 'warn') AS tests_warned,
       (SELECT count(*) FROM tests WHERE parent_id = node_id AND outcome IN ('fail', 'error')) AS tests_failed,
       CASE WHEN resource_type <> 'source' OR status IS NULL OR ifnull(warn_after_days, error_after_days) IS NULL
                THEN NULL
            WHEN age IS NULL OR age > error_after_days::HUGEINT * 86400000000 THEN 'error'
            WHEN age > warn_after_days::HUGEINT * 86400000000 THEN 'warn'
            ELSE 'pass' END AS freshness_status
FROM entries
