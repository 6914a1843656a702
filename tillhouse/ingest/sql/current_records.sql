-- uses: good_records, load_raw_tables
FROM good_records SEMI JOIN (FROM load_raw_tables WHERE outcome = 'current') USING (load_id, target_table)
