-- uses: raw_rows
SELECT table_name, column_name, key_value, count(*) AS n_records, count(DISTINCT record) AS distinct_versions
FROM raw_rows
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
