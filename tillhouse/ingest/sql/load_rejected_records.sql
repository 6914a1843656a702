-- uses: raw_layouts
WITH documents AS (
    SELECT *, try_cast(payload AS JSON) AS document FROM load_records LEFT JOIN raw_layouts ON target_table = table_name
), fields AS (
    SELECT record_id, name, position, ifnull(json_type(document, '$.' || name), 'NULL') AS kind,
           json_extract_string(document, '$.' || name) AS value
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS position FROM documents)
), faults AS (
    SELECT record_id,
           arg_min(name, position) FILTER (kind = 'NULL') AS missing,
           arg_min(name, position) FILTER (NOT CASE
               WHEN name = 'quantity' THEN kind IN ('BIGINT', 'UBIGINT')
               WHEN name IN ('price', 'cost', 'unit_price', 'amount') THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               WHEN name IN ('signup_date', 'created_at', 'order_timestamp', 'payment_timestamp')
                   THEN regexp_full_match(value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                        AND try_cast(value AS TIMESTAMPTZ) IS NOT NULL
               ELSE kind = 'VARCHAR' END) AS mistyped
    FROM fields
    GROUP BY record_id
)
SELECT record_id, load_id, target_table,
       CASE WHEN names IS NULL THEN 'unknown_table'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN missing IS NOT NULL THEN 'missing_value'
            WHEN mistyped IS NOT NULL THEN 'wrong_type' END AS reason,
       if(json_type(document) = 'OBJECT', ifnull(missing, mistyped), NULL) AS column_name
FROM documents LEFT JOIN faults USING (record_id)
WHERE reason IS NOT NULL
