-- The current rows that are not flagged inactive.
FROM current_$table WHERE upper(trim(is_active, ' ')) IS DISTINCT FROM 'N'
