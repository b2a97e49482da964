-- Each malformed record, and each value that breaks its declaration.
WITH cells AS (
    SELECT record_id, source_table, string_split(unnest(declarations), ':') AS declaration, unnest(f) AS raw_value
    FROM csv_fields WHERE NOT malformed
), judged AS (
    SELECT record_id, source_table, declaration[1] AS column_name,
           CASE declaration[2]
               WHEN 'int' THEN if(regexp_full_match(raw_value, '-?[0-9]+')
                                  AND try_cast(raw_value AS BIGINT) IS NOT NULL, NULL, 'bad_integer')
               WHEN 'price' THEN if(regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
                                    AND abs(try_cast(raw_value AS DECIMAL(38,2))) < 1e8, NULL, 'bad_decimal')
               WHEN 'amount' THEN if(regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
                                     AND abs(try_cast(raw_value AS DECIMAL(38,2))) < 1e10, NULL, 'bad_decimal')
               WHEN 'time' THEN if(length(raw_value) = 19 AND try_cast(raw_value AS TIMESTAMP)::VARCHAR = raw_value,
                                   NULL, 'bad_timestamp')
               ELSE if(length(raw_value) <= declaration[2]::INT, NULL, 'too_long')
           END AS reason,
           raw_value
    FROM cells WHERE raw_value IS NOT NULL
)
FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT record_id, source_table, '*', 'malformed', record_text FROM csv_fields WHERE malformed
