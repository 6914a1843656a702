WITH probes AS (
    SELECT node_id, started_at, epoch_us(started_at) - epoch_us(max_loaded_at) AS age,
           CASE WHEN result_id IS NULL THEN NULL
                WHEN age IS NULL OR age > error_after_days::HUGEINT * 86400000000 THEN 'error'
                WHEN age > warn_after_days::HUGEINT * 86400000000 THEN 'warn'
                ELSE 'pass' END AS verdict
    FROM manifest_nodes LEFT JOIN (SELECT DISTINCT * FROM run_results) USING (node_id)
    WHERE resource_type = 'source' AND ifnull(warn_after_days, error_after_days) IS NOT NULL
)
SELECT node_id,
       count(verdict) AS probes,
       count(*) FILTER (verdict = 'pass') AS passes,
       count(*) FILTER (verdict = 'warn') AS warnings,
       count(*) FILTER (verdict = 'error') AS errors,
       max(age) AS worst_age_microseconds,
       max(started_at) FILTER (verdict <> 'pass') AS last_breach_at
FROM probes
GROUP BY node_id
