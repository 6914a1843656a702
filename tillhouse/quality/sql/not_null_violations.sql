-- uses: raw_rows
SELECT table_name, key_value,
       array_to_string([name FOR name IN json_keys(record) IF json_type(record, '$.' || name) = 'NULL'], ',')
           AS null_columns
FROM raw_rows
WHERE null_columns <> ''
