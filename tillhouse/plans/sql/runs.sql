-- The three runs: their stamps and the last load that each sees.
SELECT run_no, run_date, run_date + TIME '11:00' AS run_at, last_load
FROM (VALUES (1, DATE '2026-05-01', DATE '2026-05-01'),
             (2, DATE '2026-06-01', DATE '2026-06-01'),
             (3, DATE '2026-07-01', DATE 'infinity')) AS t(run_no, run_date, last_load)
