-- The records without any fault.
FROM csv_fields ANTI JOIN csv_faults USING (record_id)
