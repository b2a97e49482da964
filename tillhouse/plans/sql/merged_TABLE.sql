-- Silver after each run of merging above the mark, without and with (screened) a quarantine.
WITH offered AS (
    SELECT screened, run_no AS taken_by, b.* EXCLUDE (screened), run_at AS processed_at
    FROM runs
    JOIN (SELECT false AS screened, * FROM bronze_$table UNION ALL SELECT true, * FROM sound_$table) b
      ON load_date <= last_load
), after_one AS (
    FROM offered WHERE taken_by = 1
), after_two AS (
    FROM after_one
    UNION ALL
    FROM offered o WHERE taken_by = 2 AND updated_timestamp > coalesce(
        (SELECT max(updated_timestamp) FROM after_one s WHERE s.screened = o.screened), TIMESTAMP '1900-01-01')
), after_three AS (
    FROM after_two
    UNION ALL
    FROM offered o WHERE taken_by = 3 AND updated_timestamp > coalesce(
        (SELECT max(updated_timestamp) FROM after_two s WHERE s.screened = o.screened), TIMESTAMP '1900-01-01')
)
SELECT run_no, t.* EXCLUDE (taken_by)
FROM runs JOIN after_three t ON taken_by <= run_no
QUALIFY row_number() OVER (
    PARTITION BY screened, run_no, $key, CASE WHEN $key IS NULL THEN change_id END
    ORDER BY taken_by DESC, updated_timestamp DESC NULLS LAST, change_id DESC) = 1
