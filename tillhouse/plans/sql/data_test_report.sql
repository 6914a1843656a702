-- uses: tested_columns
WITH tallies AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (SELECT table_name, column_name, unnest(found) AS value FROM tested_columns)
    GROUP BY ALL
), rules AS (
    SELECT table_name, column_name, unnest(kinds) AS test_kind,
           if(column_name = 'customer_tier', ['VIP', 'Regular', 'Occasional', 'Prospect'],
              ['High Margin', 'Medium Margin', 'Standard Margin']) AS accepted
    FROM tested_columns
)
SELECT table_name, column_name, test_kind,
       ifnull(sum(CASE WHEN test_kind = 'not_null' AND value IS NULL THEN n
                       WHEN test_kind = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
                       WHEN test_kind = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1 END), 0)::BIGINT
           AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM rules LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name, test_kind
