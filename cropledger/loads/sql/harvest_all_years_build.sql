-- uses: inbound_history_append, clean_harvest
SELECT * EXCLUDE (outcome, loading_datetime), '2023' AS sheet, loading_datetime
FROM inbound_history_append
WHERE outcome = 'passed' AND year(harvest_date) < 2024
UNION ALL
SELECT *, if(year(harvest_date) = 2024, '2024', '2025'), TIMESTAMP '2025-07-01 01:00:00'
FROM clean_harvest
WHERE year(harvest_date) >= 2024
