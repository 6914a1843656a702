-- uses: data_test_report
SELECT table_name,
       any_value(len(found)) AS row_count,
       count(*) AS tests_run,
       count(*) FILTER (failures > 0) AS tests_failed,
       sum(failures)::BIGINT AS failures
FROM data_test_report JOIN tested_columns USING (table_name, column_name)
GROUP BY table_name
