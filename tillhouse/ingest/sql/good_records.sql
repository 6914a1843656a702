-- uses: load_rejected_records
SELECT *, try_cast(payload AS JSON) AS document FROM load_records ANTI JOIN load_rejected_records USING (record_id)
