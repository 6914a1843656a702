-- uses: declared_tables, named_parents
WITH tests AS (
    FROM named_parents WHERE resource_type = 'test'
), keys AS (
    SELECT parent_id, test_column FROM tests WHERE test_kind = 'unique' AND test_column IS NOT NULL
    INTERSECT
    SELECT parent_id, test_column FROM tests WHERE test_kind = 'not_null'
)
SELECT project,
       count(*) AS table_count,
       count(*) FILTER (trim(description, $white_space) <> '') AS described_tables,
       count(*) FILTER (node_id IN (SELECT parent_id FROM tests)) AS tested_tables,
       count(*) FILTER (node_id IN (SELECT parent_id FROM keys)) AS key_tested_tables,
       ifnull(sum(list_count(doc_columns)), 0)::BIGINT AS listed_columns,
       ifnull(sum(len([1 FOR item IN doc_columns IF trim(item.description, $white_space) <> ''])), 0)::BIGINT
           AS described_columns,
       round((100000 * tested_tables // table_count) * 0.001, 2)::DECIMAL(38, 2) AS tested_percentage
FROM declared_tables
GROUP BY project
