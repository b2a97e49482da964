WITH calendar AS (
    SELECT source_table, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM all_changes GROUP BY source_table
), counted AS (
    SELECT source_table, load_date, count(change_id) AS row_count
    FROM calendar LEFT JOIN all_changes USING (source_table, load_date) GROUP BY ALL
)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
               WHEN row_count = 0 THEN 'missed'
               WHEN row_count * 2 < baseline THEN 'low'
               WHEN row_count > baseline * 2 THEN 'high'
               ELSE 'normal' END AS status
FROM (SELECT *, if(count(*) OVER w = 28, median(row_count) OVER w, NULL) AS baseline FROM counted
      WINDOW w AS (PARTITION BY source_table ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
