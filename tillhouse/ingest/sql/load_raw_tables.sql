-- uses: load_rejected_records
WITH loads AS (
    SELECT load_id, target_table, count(*) AS records, count(reason) AS bad_records
    FROM load_records LEFT JOIN load_rejected_records USING (record_id, load_id, target_table)
    GROUP BY ALL
), accepted AS (
    SELECT load_id AS accepted_id, target_table AS target, records AS size FROM loads WHERE bad_records = 0
)
SELECT *,
       CASE WHEN bad_records > 0 THEN 'rejected'
            WHEN EXISTS (FROM accepted WHERE target = target_table AND accepted_id > load_id) THEN 'replaced'
            ELSE 'current' END AS outcome,
       ifnull((SELECT arg_max(size, accepted_id)
               FROM accepted WHERE target = target_table AND accepted_id <= load_id), 0)
           AS table_rows
FROM loads
