-- uses: raw_layouts, raw_rows
WITH cells AS (
    SELECT table_name, name, record, json_extract_string(record, '$.' || name) AS value,
           CASE WHEN name IN ('quantity', 'price', 'cost', 'unit_price', 'amount') THEN 'number'
                WHEN name IN ('signup_date', 'created_at', 'order_timestamp', 'payment_timestamp') THEN 'time'
                ELSE 'text' END AS kind
    FROM (SELECT table_name, unnest(names) AS name FROM raw_layouts) LEFT JOIN raw_rows USING (table_name)
)
SELECT table_name, name AS column_name,
       count(record) AS row_count,
       count(record) - count(value) AS null_count,
       if(kind = 'text', count(*) FILTER (trim(value, $white_space) = ''), NULL) AS empty_count,
       if(kind = 'text', count(*) FILTER (trim(value, $white_space) <> value), NULL) AS padded_count,
       if(kind = 'text', max(length(value)), NULL)::INT AS max_length,
       min(if(kind = 'number', value, NULL)::DECIMAL(28, 9)) AS min_number,
       max(if(kind = 'number', value, NULL)::DECIMAL(28, 9)) AS max_number,
       min(if(kind = 'time', value, NULL)::TIMESTAMPTZ) AS min_time,
       max(if(kind = 'time', value, NULL)::TIMESTAMPTZ) AS max_time
FROM cells
GROUP BY table_name, name, kind
